"""Ingest a landing folder again and again, moving stored files out of it.

Before a run stores its rows it writes down which files they come from, under the
name of the commit.  Once the commit is in the ledger, those files move below the
processed folder.  A run that stopped between the two is completed by the next one:
if the ledger has the commit, the files are moved before anything is read, and if
not, they are simply read again.  So each file is stored once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.ingest import Categorizer, IngestResult, ingest_statements
from ledgerflow.plans.ledger import Ledger
from ledgerflow.schema import SOURCES
from ledgerflow.sources.landing import read_landing
from ledgerflow.sources.storage import Storage, open_store


def _move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move each file that is still as it was read; a repeated task finds the others gone."""
    for batch in batches:
        moved = []
        for row in batch.to_pylist():
            store, source = open_store(row["source"])
            _, target = open_store(row["target"])
            found = store.get_file_info(source)
            same = found.type == fs.FileType.File and (found.size, found.mtime_ns // 1000) == (row["byte_length"], row["changed"])
            if same:
                store.create_dir(target.rpartition("/")[0])
                store.move(source, target)
            moved.append(same)
        yield pa.RecordBatch.from_arrays([pa.array(moved, pa.bool_())], ["moved"])


def finish_moves(spark: SparkSession, processed: str, ledger: Ledger) -> None:
    """Move the files of all commits that are in the ledger, and drop the plans of those that are not."""
    storage = Storage(spark, processed)
    for commit in storage.names(f"{processed}/_planned"):
        plan = f"{processed}/_planned/{commit}"
        stored = ledger.has_commit(commit)
        if stored:
            files = spark.read.parquet(plan)
            files.repartition(spark.sparkContext.defaultParallelism).mapInArrow(_move_files, "moved boolean").write.format("noop").mode("overwrite").save()
        storage.move(plan, f"{processed}/_{'moved' if stored else 'dropped'}/{commit}")


def ingest_and_set_aside(
    spark: SparkSession,
    landing: str,
    processed: str,
    categorize: Categorizer,
    ledger: Ledger,
    skip_bad_files: bool = True,
    sources=SOURCES,
) -> IngestResult:
    """Store the accepted files of a landing folder and move them to
    `processed`/<commit>/<folder>/<name>, content unchanged.

    All other files stay in place, and are looked at again by the next run.  A file that
    was replaced since it was read stays too.  Both folders must be in one store."""
    processed = Storage(spark, processed).full_path(processed).rstrip("/")
    root = Storage(spark, landing).full_path(landing).rstrip("/")
    ledger.create()
    finish_moves(spark, processed, ledger)
    files, lines = read_landing(spark, root, sources)

    def plan_moves(commit: str, accepted: DataFrame) -> None:
        name = F.concat_ws("/", "folder", "file_name")
        plan = files.join(accepted, "file_id", "left_semi").select(
            "file_id", F.concat(F.lit(f"{root}/"), name).alias("source"), F.concat(F.lit(f"{processed}/{commit}/"), name).alias("target"),
            "byte_length", F.unix_micros("received_at").alias("changed"),
        )
        staged = f"{processed}/_written/{commit}"
        plan.write.parquet(staged)
        Storage(spark, processed).move(staged, f"{processed}/_planned/{commit}")

    result = ingest_statements(
        spark, files, lines, categorize, ledger, run_id=uuid.uuid4().hex, skip_bad_files=skip_bad_files,
        sources=sources, need_files=False, before_commit=plan_moves,
    )
    finish_moves(spark, processed, ledger)
    return result


def file_states(files: DataFrame, ledger: Ledger, runs: list[IngestResult], sources=SOURCES) -> DataFrame:
    """What became of each file (file_id, folder, ...) in a series of runs.

    state is 'processed' for stored files, with the number of the run (from 1) and of
    their ledger lines, 'problem' for files with a problem, 'skipped' for other files in
    the source folders, and 'not listed' for files elsewhere."""
    spark = ledger.spark
    numbers = spark.createDataFrame([(r.run_id, i) for i, r in enumerate(runs, 1)], "ingest_run string, run int")
    stored = ledger.table().join(F.broadcast(numbers), "ingest_run").groupBy("file_id").agg(F.min("run").alias("run"), F.count("*").alias("lines"))
    problems = runs[0].problems.select("file_id")
    for run in runs[1:]:
        problems = problems.union(run.problems.select("file_id"))
    state = (
        F.when(F.col("run").isNotNull(), "processed")
        .when(F.col("bad"), "problem")
        .when(F.col("folder").isin(*sources), "skipped")
        .otherwise("not listed")
    )
    found = files.join(stored, "file_id", "left").join(problems.distinct().withColumn("bad", F.lit(True)), "file_id", "left")
    return found.withColumns({"state": state, "lines": F.coalesce("lines", F.lit(0))}).drop("bad")
