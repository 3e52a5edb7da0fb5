"""Work tables and input columns that the training-data operators share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.runtime import new_work_dir

# The folder of each work table that this process wrote.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """df written once to the shared folder and read back.

    This cuts its lineage: a lost executor or a second use costs a re-read, not
    a recomputation."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    free_shuffles(spark)
    found = spark.read.schema(df.schema).parquet(path)
    _folders[found] = path
    return found


def discard(*tables: DataFrame) -> None:
    """Delete work tables that `stored` returned, once nothing reads them any more."""
    for done in tables:
        spark, path = done.sparkSession, done.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(done))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps, which it only does
    when the driver collects its garbage."""
    spark.sparkContext._jvm.System.gc()


def table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of an exported table; only these are read."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*columns)


def widened(df: DataFrame, columns: str) -> StructType:
    """The schema of df with more columns, given as DDL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])


def partitions(spark: SparkSession) -> int:
    """How many parts a shuffle has in this session, which grows with the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def numbered_rows(df: DataFrame, order: list, purpose: str) -> DataFrame:
    """df with `row`, its gapless position from 0 in the given order.

    Rows are sorted by ranges across the cluster and stored once with their
    place in their range.  Only one count per range is gathered to add up the
    ranges before, so no task ever sees all rows.
    """
    placed = stored(
        df.repartitionByRange(partitions(df.sparkSession), *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))),
        purpose,
    )
    before, total = {}, 0
    for part, n in sorted((r["_part"], r["n"]) for r in placed.groupBy("_part").agg(F.count("*").alias("n")).collect()):
        before[part] = total
        total += n
    starts = [before.get(p, 0) for p in range(max(before, default=0) + 1)]
    start = F.element_at(F.lit(starts).cast("array<bigint>"), F.col("_part") + 1)
    return placed.withColumn("row", start + F.col("_place")).drop("_part", "_place")
