"""Streaming ingest and running totals equal their batch counterparts, and a
restart from the checkpoint neither loses nor repeats a file."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from datasets import data_dir
from ledgerflow.operators.reports import monthly_expense
from ledgerflow.operators.statements import normalize_statements
from ledgerflow.operators.categorize import with_categories
from ledgerflow.plans import ingest
from ledgerflow.plans.ingest import ingest_statements, recorded_replies
from ledgerflow.plans.ledger import Ledger
from ledgerflow.runtime import new_work_dir
from ledgerflow.schema import INGESTED_SCHEMA
from ledgerflow.sources import tables as T
from ledgerflow.streaming.expense_stream import start_monthly_expense_stream
from ledgerflow.streaming.ingest_stream import start_ingest_stream

WAVES = 4


def tables():
    return os.path.join(data_dir(), "sf0.001")


def land(spark, landing, files, lines, replies, waves):
    order = Window.orderBy("received_at", "file_id")
    files = files.withColumn("arrival", F.ntile(WAVES).over(order).cast("bigint"))
    ids = files.select("file_id", "arrival")
    lines.join(ids, "file_id").write.mode("append").partitionBy("arrival").parquet(f"{landing}/lines")
    replies.join(ids, "file_id").write.mode("append").partitionBy("arrival").parquet(f"{landing}/replies")
    for w in waves:
        files.filter(F.col("arrival") == w).coalesce(1).write.mode("append").parquet(f"{landing}/files")


def test_stream_ingest_equals_batch_and_survives_restart(spark):
    files, lines = T.statement_files(spark, tables()), T.statement_lines(spark, tables())
    replies = T.category_replies(spark, tables())
    landing = new_work_dir(spark, "landing")
    ledger = Ledger.in_work_dir(spark)
    checkpoint = new_work_dir(spark, "checkpoint")
    quarantine = new_work_dir(spark, "quarantine")
    cols = [f.name for f in INGESTED_SCHEMA.fields]

    # First half of the files land, the stream runs and stops.
    land(spark, landing, files, lines, replies, waves=[1, 2])
    start_ingest_stream(spark, landing, ledger, quarantine, checkpoint, "s").awaitTermination()
    half = ledger.table().count()
    # The stream restarts on the same checkpoint with nothing new: no repeats.
    start_ingest_stream(spark, landing, ledger, quarantine, checkpoint, "s").awaitTermination()
    assert ledger.table().count() == half
    # The rest lands, including late files; the restarted stream picks them up.
    order = Window.orderBy("received_at", "file_id")
    rest = files.withColumn("arrival", F.ntile(WAVES).over(order).cast("bigint")).filter(F.col("arrival") > 2)
    rest.coalesce(1).write.mode("append").parquet(f"{landing}/files")
    start_ingest_stream(spark, landing, ledger, quarantine, checkpoint, "s").awaitTermination()

    streamed = ledger.table().select(*cols)
    batch = ingest_statements(
        spark, files, lines, recorded_replies(replies), Ledger.in_work_dir(spark), skip_bad_files=True
    ).appended
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    problems = spark.read.parquet(quarantine).select("file_id").distinct().count()
    assert problems > 0


def test_a_restarted_ingest_moves_only_what_is_not_stored_yet(spark, monkeypatch):
    files, lines, replies = (t(spark, tables()) for t in (T.statement_files, T.statement_lines, T.category_replies))
    early = files.filter("file_id % 2 = 0")
    ledger, moved = Ledger.in_work_dir(spark), []

    def watched(rows, replies):
        moved.append([{r.file_id for r in t.select("file_id").distinct().collect()} for t in (rows, replies)])
        return with_categories(rows, replies)

    monkeypatch.setattr(ingest, "with_categories", watched)
    first = ingest_statements(spark, early, lines, recorded_replies(replies), ledger, run_id="again", skip_bad_files=True).appended
    stored = {r.file_id for r in first.select("file_id").distinct().collect()}
    second = ingest_statements(spark, files, lines, recorded_replies(replies), ledger, run_id="again", skip_bad_files=True).appended
    added = {r.file_id for r in second.select("file_id").distinct().collect()}
    assert stored and added and not stored & added
    assert moved[0][0] == stored and moved[0][1] <= stored
    assert moved[1][0] == added and moved[1][1] <= added


def test_running_totals_equal_batch_totals(spark):
    files, lines = T.statement_files(spark, tables()), T.statement_lines(spark, tables())
    rows = normalize_statements(files, lines)
    order = Window.orderBy("received_at", "file_id")
    waves = files.withColumn("arrival", F.ntile(WAVES).over(order)).select("file_id", "arrival")
    staged = rows.join(waves, "file_id")
    rows_dir = new_work_dir(spark, "rows")
    for w in range(1, WAVES + 1):
        staged.filter(F.col("arrival") == w).drop("arrival").write.mode("append").parquet(rows_dir)
    totals_dir = new_work_dir(spark, "totals")
    start_monthly_expense_stream(spark, rows_dir, totals_dir, new_work_dir(spark, "checkpoint")).awaitTermination()
    streamed = spark.read.parquet(totals_dir)
    expected = monthly_expense(rows)
    assert streamed.exceptAll(expected).count() == 0 and expected.exceptAll(streamed).count() == 0
