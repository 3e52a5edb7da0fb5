"""Running monthly card-debit spending per statement label, kept up to date
as normalised statement rows stream in.

The running totals live in Spark's state store under the checkpoint, so a
restart continues from the last committed batch.  No label is ever closed:
a late file simply updates its label's total.  Each batch writes the full
(small) table of totals, one row per label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.reports import card_debits
from ledgerflow.schema import NORMALIZED_SCHEMA


def running_totals(rows: DataFrame) -> DataFrame:
    return card_debits(rows).groupBy("MonthYear").agg(F.sum(F.abs("Amount")).alias("total_exact"))


def start_monthly_expense_stream(
    spark: SparkSession,
    rows_dir: str,
    totals_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    rows = spark.readStream.schema(NORMALIZED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(rows_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("MonthYear", F.col("total_exact").cast("double").alias("Total_Expense")).write.mode(
            "overwrite"
        ).parquet(totals_dir)

    writer = (
        running_totals(rows)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
