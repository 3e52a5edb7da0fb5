"""Ledger quality reports: column profile, failed and off-list categories,
repeated content and merchant labelling consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import is_label, merchant_key
from ledgerflow.schema import ERROR_PREFIX, LEDGER_COLUMNS


def ledger_profile(ledger: DataFrame) -> DataFrame:
    """Row, null and exact distinct counts for each of the nine ledger columns,
    computed in one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in LEDGER_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"d_{c}"))
    one = ledger.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column"), F.col(f"n_{c}").alias("nulls"), F.col(f"d_{c}").alias("distinct"))
                for c in LEDGER_COLUMNS
            ]
        )
    ).alias("s")
    return one.select("rows", stacked).select(
        "s.column", "rows", F.col("s.nulls").cast("bigint").alias("nulls"), F.col("s.distinct").cast("bigint").alias("distinct")
    )


def _is_error(c):
    return F.coalesce(c.startswith(ERROR_PREFIX), F.lit(False))


def category_error_rate(ledger: DataFrame) -> DataFrame:
    """Per statement label: rows whose category failed, is off the list, or is missing."""
    cat = F.col("Category")
    off = cat.isNotNull() & ~_is_error(cat) & ~is_label(cat)
    return ledger.groupBy("MonthYear").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_is_error(cat)).alias("errors"),
        F.count_if(off).alias("off_list"),
        F.count_if(cat.isNull()).alias("missing"),
    ).withColumn("error_share", F.col("errors") / F.col("rows"))


def off_vocabulary_categories(ledger: DataFrame) -> DataFrame:
    cat = F.col("Category")
    return (
        ledger.filter(cat.isNotNull() & ~is_label(cat) & ~_is_error(cat))
        .groupBy("Category")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def repeated_ingests(ledger: DataFrame) -> DataFrame:
    """Ledger content stored more than once (as a re-run ingest leaves it); nothing
    is removed, since identical purchases are real."""
    return (
        ledger.groupBy(*LEDGER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("txn_id").alias("first_txn_id"))
        .filter(F.col("copies") > 1)
        .select("first_txn_id", "copies", "MonthYear", "AccountName", "Date", "Description", "Amount")
    )


def merchant_category_mix(ledger: DataFrame) -> DataFrame:
    """For each merchant, how its rows split across stored categories."""
    rows = ledger.filter(F.col("Description").isNotNull())
    per = rows.groupBy(merchant_key(F.col("Description")).alias("merchant"), "Category").agg(
        F.count(F.lit(1)).alias("rows")
    )
    total = F.sum("rows").over(Window.partitionBy("merchant"))
    return per.withColumn("share", F.col("rows") / total)


# -- reference SQL (DuckDB), an independent statement of the results above --------

_LABELS_SQL = ", ".join("'" + lab + "'" for lab in __import__("ledgerflow.schema", fromlist=["LABELS"]).LABELS)
_WS_SQL = r"[\s\x{0b}\x{85}\p{Z}]"

LEDGER_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(DISTINCT {c}) AS \"distinct\" FROM ledger_rows"
    for c in LEDGER_COLUMNS
)

CATEGORY_ERROR_RATE_SQL = f"""
SELECT MonthYear, count(*) AS rows,
       count(*) FILTER (WHERE starts_with(Category, 'Error: ')) AS errors,
       count(*) FILTER (WHERE Category IS NOT NULL AND NOT starts_with(Category, 'Error: ') AND Category NOT IN ({_LABELS_SQL})) AS off_list,
       count(*) FILTER (WHERE Category IS NULL) AS missing,
       count(*) FILTER (WHERE starts_with(Category, 'Error: ')) / count(*) AS error_share
FROM ledger_rows GROUP BY MonthYear"""

OFF_VOCABULARY_CATEGORIES_SQL = f"""
SELECT Category, count(*) AS rows FROM ledger_rows
WHERE Category IS NOT NULL AND Category NOT IN ({_LABELS_SQL}) AND NOT starts_with(Category, 'Error: ')
GROUP BY Category"""

REPEATED_INGESTS_SQL = """
SELECT min(txn_id) AS first_txn_id, count(*) AS copies, MonthYear, AccountName, Date, Description, Amount
FROM ledger_rows
GROUP BY MonthYear, Date, Description, SubDescription, TransactionType, Amount, AccountType, AccountName, Category
HAVING count(*) > 1"""

MERCHANT_CATEGORY_MIX_SQL = f"""
WITH m AS (SELECT lower(regexp_replace(regexp_replace(Description, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'), '{_WS_SQL}+', ' ', 'g')) AS merchant,
                  Category, count(*) AS rows
           FROM ledger_rows WHERE Description IS NOT NULL GROUP BY 1, 2)
SELECT merchant, Category, rows, rows / sum(rows) OVER (PARTITION BY merchant) AS share FROM m"""
