"""URL filter: allow and block rules first, then a logistic regression on
hashed character n-grams of host and path.

Everything runs as DataFrame expressions and Spark ML on the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.session import table

# Rules as (verdict, host with its subdomains, start of the path).  The longest fitting rule decides.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Labelled hosts the model learns from: unwanted kinds of site, then ordinary ones.
BLOCKED_HOSTS = (
    "adult-videos.example", "www.adult-pics.example", "free-adult-chat.example", "xxx-movies.example", "porn-tube.example",
    "sexcams.example", "m.adult.example", "blog.adult-dating.example", "adult-escort.example", "ads.example",
    "www.ad-tracker.example", "ads-server.example", "tracking-ads.example", "m.ads-click.example", "popup-ads.example",
    "blog.ads-network.example", "track-pixel.example", "click-track.example", "casino-bonus.example", "www.online-casino.example",
    "poker-betting.example", "blog.casino-win.example", "free-spins-casino.example", "bet-jackpot.example", "cheap-pills.example",
    "viagra-pharmacy.example", "m.spam-offers.example", "warez-crack.example", "malware-download.example", "phishing-login.example",
)
ALLOWED_HOSTS = (
    "www.library.example", "news.example", "blog.garden.example", "www.university.example", "weather.example", "m.recipes.example",
    "history-museum.example", "docs.programming.example", "www.travel.example", "blog.teacher.example", "theatre.example",
    "m.forest.example", "www.science.example", "city-council.example", "books.example", "www.health-service.example",
    "m.brother.example", "blog.gardening.example", "school.example", "www.astronomy.example", "football.example",
    "cooking.example", "blog.music.example", "www.mountains.example", "encyclopedia.example", "m.history.example",
    "www.economy.example", "poetry.example", "blog.painting.example", "railway-times.example",
    "station.example", "m.nation.example", "www.another.example", "the-other-side.example", "blog.thinking.example",
    "mother-earth.example", "northern-lights.example", "www.invention.example", "reading-room.example", "m.southern.example",
)
# Each host is seen with each of these prefixes, endings and paths, so that they speak for neither side.
PREFIXES = ("", "www.", "m.", "blog.")
ENDINGS = ("", ".com", ".net", ".org")
PATHS = ("/", "/en/1200", "/fr/331/", "/de/4598.html", "/es/7067", "/articles/2020/")

FEATURES = 1 << 16
NGRAM_SIZES = (3, 4, 5)


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, in lower
    case for A-Z; empty for null or a URL without `://`."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fits(host: Column, path: Column, rule: tuple[str, str, str]) -> Column:
    _, domain, start = rule
    return ((host == domain) | host.endswith("." + domain)) & path.startswith(start)


def ngrams(text: Column, sizes: tuple[int, ...] = NGRAM_SIZES) -> Column:
    """All character n-grams of the text, repeats included."""
    found = [
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1))), lambda i, n=n: F.substring(text, i, F.lit(n)))
        for n in sizes
    ]
    return F.concat(*found)


def _hashed(df: DataFrame) -> DataFrame:
    parts = F.concat(F.transform(ngrams(F.concat(F.lit("^"), F.col("host"), F.lit("$"))), lambda g: F.concat(F.lit("h"), g)),
                     F.transform(ngrams(F.concat(F.lit("^"), F.col("path"), F.lit("$"))), lambda g: F.concat(F.lit("p"), g)))
    return HashingTF(inputCol="_ngrams", outputCol="_features", numFeatures=FEATURES, binary=True).transform(df.withColumn("_ngrams", parts))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled URLs: url, label (1 blocks)."""
    hosts = F.array(*[F.struct(F.lit(h).alias("host"), F.lit(label).alias("label"))
                      for hosts, label in ((BLOCKED_HOSTS, 1.0), (ALLOWED_HOSTS, 0.0)) for h in hosts])
    found = spark.range(1).select(F.inline(hosts)).withColumn("host", F.regexp_replace("host", r"^(www|m|blog)\.", ""))
    for name, values in (("prefix", PREFIXES), ("ending", ENDINGS), ("path", PATHS)):
        found = found.withColumn(name, F.explode(F.lit(list(values))))
    return found.select(F.concat(F.lit("https://"), "prefix", "host", "ending", "path").alias("url"), "label")


def judge_urls(urls: DataFrame, labelled: DataFrame, rules=RULES) -> DataFrame:
    """urls with host, path, rule, verdict and block_probability.

    rule names the longest rule that fits the URL (`org/`, with a tie going to
    the one listed first) or is null; then the model decides, blocking at a
    probability of 0.5 or more.  A null URL, or one without `://`, has an empty
    host and path and is judged by the model like any other.  labelled holds
    url and label (1 blocks, 0 allows) and should be small: it is read once per
    training step.  Input columns of the same names as the results are replaced.
    """
    train = _hashed(labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("label").cast("double").alias("label")))
    model = LogisticRegression(featuresCol="_features", labelCol="label", predictionCol="_label", probabilityCol="_p", rawPredictionCol="_raw",
                               regParam=0.01, maxIter=50).fit(train)
    out = _hashed(urls.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url"))))
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in reversed(ordered):
        fits = _fits(F.col("host"), F.col("path"), r)
        rule, ruled = F.when(fits, r[1] + r[2]).otherwise(rule), F.when(fits, r[0]).otherwise(ruled)
    out = model.transform(out).withColumn("block_probability", vector_to_array("_p")[1])
    return (
        out.withColumn("rule", rule)
        .withColumn("verdict", F.coalesce(ruled, F.when(F.col("block_probability") >= 0.5, "block").otherwise("allow")))
        .drop("_ngrams", "_features", "_raw", "_p", "_label")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every crawled page's URL."""
    return judge_urls(table(spark, tables_dir, "pages", "page_id", "url"), labelled_urls(spark)).select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )
