"""Sharding by a Hilbert curve over several metadata columns.

Each column is cut into ranges of about equal row counts.  The cells of this
grid are visited along a Hilbert curve, rows are sorted by their cell's place
on it, and the sorted rows are cut into shards of equal row counts.  A shard
then covers a compact region of the grid, so a filter on any of the columns
can skip most shards by their minimum and maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.session import numbered_rows, table


def hilbert_places(dimensions: int, bits: int) -> list[int]:
    """The place on the curve of every grid cell, with cells numbered row by
    row.  Neighbours on the curve are neighbours in the grid."""
    places = []
    for cell in range(1 << (dimensions * bits)):
        x = [(cell >> (bits * (dimensions - 1 - d))) & ((1 << bits) - 1) for d in range(dimensions)]
        side = 1 << (bits - 1)
        while side > 1:  # undo the turns of the sub-cubes, largest first
            low = side - 1
            for d in range(dimensions):
                if x[d] & side:
                    x[0] ^= low
                else:
                    swap = (x[0] ^ x[d]) & low
                    x[0] ^= swap
                    x[d] ^= swap
            side >>= 1
        for d in range(1, dimensions):  # Gray code across the dimensions
            x[d] ^= x[d - 1]
        flip = 0
        side = 1 << (bits - 1)
        while side > 1:
            if x[-1] & side:
                flip ^= side - 1
            side >>= 1
        place = 0
        for b in range(bits - 1, -1, -1):
            for v in x:
                place = place << 1 | ((v ^ flip) >> b & 1)
        places.append(place)
    return places


def _as_number(df: DataFrame, name: str) -> Column:
    """A number that orders rows as the column does; text goes by its first
    seven bytes."""
    if dict(df.dtypes)[name] == "string":
        return F.conv(F.rpad(F.substring(F.hex(F.encode(name, "UTF-8")), 1, 14), 14, "0"), 16, 10).cast("double")
    return F.col(name).cast("double")


def hilbert_shards(df: DataFrame, columns: list[str], shards: int, tie_order: list[str], bits: int = 4) -> DataFrame:
    """df with `curve` (place on the curve), `shard` (0 to shards - 1) and `slot`
    (gapless position in the shard, from 0).

    Shard sizes differ by one row at most, whatever the data's skew: rows of one
    cell are split by tie_order, which should end in a unique column.  Equal
    rows get slots in any order.  A null counts as the smallest value.  An empty
    table gives an empty result.  Columns named curve, shard or slot in the
    input are replaced.
    """
    numbers = [f"_n{i}" for i in range(len(columns))]
    df = df.withColumns({n: _as_number(df, c) for n, c in zip(numbers, columns)})
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    cell = F.lit(0)
    for name, cuts in zip(numbers, df.approxQuantile(numbers, steps, 0.01)):
        level = F.lit(0)
        for cut in sorted(set(cuts)):
            level += F.coalesce((F.col(name) > cut).cast("int"), F.lit(0))
        cell = cell * (1 << bits) + level
    curve = F.element_at(F.lit(hilbert_places(len(columns), bits)), cell + 1)
    placed = df.withColumn("curve", curve).drop(*numbers)
    rows = numbered_rows(placed, ["curve", *tie_order], "hilbert")
    total = rows.count()
    shard = F.expr(f"row * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return rows.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("row") - first).drop("row")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard with its rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards by language, source and text size."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 8
    docs = table(spark, tables_dir, "documents", "doc_id", "lang", "source", "text").select(
        "doc_id", "lang", "source", size.alias("size"), F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32")
    )
    return hilbert_shards(docs, ["lang", "source", "size"], 24, ["text_crc32", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )
