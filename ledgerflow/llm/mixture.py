"""How much of each source a training mix takes, and which documents it repeats.

Every source gets a share of the mix by its weight, but is repeated at most a
given number of times.  What a source at that limit can't take is shared out
again among the others by weight, until every source stays within its limit.

A source that is to be taken 1.4 times has all documents taken once, and then
documents in a random order, fixed by a seed, until the other 0.4 is full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.session import numbered_rows, stored, table

# Ranges of the random order, by which the end of a source's last repetition is found.
RANGES = 4096


def word_count(text: Column) -> Column:
    """How many words a text has, as ASCII white space separates them; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, epochs: int) -> DataFrame:
    """sources (size, weight, ...) with `target`, by capped water-filling.

    The targets add up to the total of all sizes.  In each step the sources that
    would be repeated more than `epochs` times are held there, and the rest of the
    total is shared by weight.  A step costs one aggregate; only its sums are fetched.
    """
    limit = F.col("size") * epochs
    total = sources.agg(F.sum("size")).first()[0] or 0
    level = 0.0
    while True:
        # The level is what one unit of weight gets; it never falls from step to step.
        held = limit < F.lit(level) * F.col("weight") if level else F.lit(False)
        sums = sources.agg(F.sum(F.when(held, limit)).alias("held"), F.sum(F.when(~held, F.col("weight"))).alias("weight")).first()
        if not sums["weight"]:
            return sources.withColumn("target", limit.cast("double"))
        new = (total - (sums["held"] or 0)) / sums["weight"]
        if new <= level or not total:
            return sources.withColumn("target", F.least(limit.cast("double"), F.lit(level) * F.col("weight")))
        level = new


def mix_documents(docs: DataFrame, weights: DataFrame, epochs: int = 3, seed: int = 12) -> DataFrame:
    """doc_id, size, source_size, target and taken for every row of docs (doc_id, source, size).

    weights has `source` and `weight` (above 0) for each source; null is a source like
    any other.  target is how many words the mix wants of the document's source, and
    taken how many it takes of the document: its size times the repetitions.  One
    document of each source may be cut, so that the source's words add up to its
    target, rounded.  The same input and seed give the same result in every run.

    A null size counts as 0.  A source without a weight is an error.  Rows that repeat
    a doc_id count one by one.  An empty table gives an empty result.  Other columns
    are ignored, whatever their names.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    docs = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), order.alias("_order"))
    docs = docs.withColumn("_range", F.expr(f"shiftrightunsigned(_order, {64 - RANGES.bit_length() + 1})").cast("int"))
    ranges = stored(docs.groupBy("source", "_range").agg(F.sum("size").alias("words"), F.count("*").alias("rows")), "ranges")
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("size"))
    weighed = stored(sizes.join(weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight")), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"), "sources")
    if not weighed.where("weight is null or weight <= 0").isEmpty():
        raise ValueError("every source needs a weight above 0")
    wanted = source_targets(weighed, epochs).withColumn("_whole", F.when(F.col("size") > 0, F.expr("cast(round(target) as bigint) div size")).otherwise(0))
    wanted = wanted.withColumn("_rest", F.round("target").cast("bigint") - F.col("_whole") * F.col("size")).withColumnsRenamed({"size": "source_size", "source": "_source"})

    # The range of the random order in which each source's last, partial repetition ends.
    same = F.col("source").eqNullSafe(F.col("_source"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("_range")) - F.col("words")
    ends = ranges.withColumn("_before", before).join(wanted, same).where("_before <= _rest and _rest < _before + words")
    plan = wanted.join(ends.select(F.col("source").alias("_key"), F.col("_range").alias("_end"), "_before"), F.col("_source").eqNullSafe(F.col("_key")), "left").drop("_key")
    plan = stored(plan.select("_source", "source_size", "target", "_whole", "_rest", F.coalesce("_end", F.lit(-1)).alias("_end"), "_before"), "plan")

    placed = docs.join(plan, same)
    full = placed.where("_range != _end").withColumn("_part", F.when(F.col("_range") < F.col("_end"), F.col("size")).otherwise(0))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    last = placed.where("_range = _end").withColumn("_part", F.greatest(F.lit(0), F.least("size", F.col("_rest") - F.col("_before") - so_far)))
    return full.unionByName(last).select("doc_id", "size", "source_size", "target", (F.col("_whole") * F.col("size") + F.col("_part")).alias("taken"))


def cycled_weights(docs: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """source and weight: the sources in code-point order, null last, take the weights in turn."""
    sources = numbered_rows(docs.select("source").distinct(), [F.col("source").asc_nulls_last()], "sources")
    return sources.select("source", F.element_at(F.lit(list(weights)), (F.col("row") % len(weights)).cast("int") + 1).alias("weight"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix as large as all documents, from sources weighted 1, 2, 3, 1, ... and repeated up to 3 times."""
    docs = stored(table(spark, tables_dir, "documents", "doc_id", "source", "text").select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mix_documents(docs, cycled_weights(docs, (1, 2, 3)), epochs=3)
