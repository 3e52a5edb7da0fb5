"""Continuous ingest of statement files as they land.

The landing area holds three Parquet folders: `files` (one row per landed
statement file, with the `arrival` it came in), and `lines` and `replies`
partitioned by `arrival`.  A file's lines and replies land before its file
row, so when the stream sees a file row everything it needs is there.

Each micro-batch validates its files, sends problem files to the
quarantine folder and appends the categorised rows of good files to the
ledger.  Both writes are idempotent per batch: the quarantine write
overwrites the batch's own folder, and the ledger stores a commit id only
once, with the whole batch or not at all.  With the checkpoint this gives
each file's rows exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.categorize import with_categories
from ledgerflow.operators.statements import StatementSet
from ledgerflow.plans.ledger import Ledger

LANDED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("byte_length", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("arrival", T.LongType()),
    ]
)


def ingest_batch(
    spark: SparkSession,
    files: DataFrame,
    landing_dir: str,
    ledger: Ledger,
    quarantine_dir: str,
    commit_id: str,
) -> None:
    """Ingest one batch of landed files (skipping files with problems), unless it is stored already."""
    if ledger.has_commit(commit_id):
        return
    arrivals = [r["arrival"] for r in files.select("arrival").distinct().collect()]
    if not arrivals:
        return
    files = files.drop("arrival")
    lines = spark.read.parquet(f"{landing_dir}/lines").filter(F.col("arrival").isin(arrivals)).drop("arrival")
    replies = spark.read.parquet(f"{landing_dir}/replies").filter(F.col("arrival").isin(arrivals)).drop("arrival")
    st = StatementSet(files, lines).materialize()
    st.problem_table().withColumn("commit_id", F.lit(commit_id)).write.mode("overwrite").parquet(
        f"{quarantine_dir}/commit={commit_id}"
    )
    rows = with_categories(st.normalized(), replies)
    ledger.append(rows.withColumn("ingest_run", F.lit(commit_id.rpartition(".")[0])), commit_id)


def start_ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    ledger: Ledger,
    quarantine_dir: str,
    checkpoint_dir: str,
    stream_name: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; with available_now it processes what has landed
    and stops."""
    ledger.create()
    landed = (
        spark.readStream.schema(LANDED_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{landing_dir}/files")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch.sparkSession, batch, landing_dir, ledger, quarantine_dir, f"{stream_name}.{batch_id}")

    writer = landed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
