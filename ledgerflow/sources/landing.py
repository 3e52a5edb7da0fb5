"""Read a landing area of statement CSV exports into the statement tables.

The landing root holds one folder per source (debit_accounts,
credit_accounts).  This reader lists the regular files directly inside each
folder, whatever their names, and reads those whose name ends in '.csv'.  It
returns the same two tables an export job produces:

* files: file_id, folder, file_name, byte_length, header, received_at
* lines: file_id, line_no, fields

so every statement operator runs unchanged on real folders.

Cells are separated by commas.  A cell may stand in double quotes, where a
doubled quote means one quote, and commas and line breaks belong to the cell.
Records may have any number of cells, and each keeps all of its own.  A byte-order
mark and empty lines are skipped; bytes that are no UTF-8 become U+FFFD.

Tasks list the folders and read the files.  A large file is read in parts by many
tasks, though a quoted line break can hide anywhere: for each part, one task finds
out where its first record begins if the part starts inside quotes, and where if it
doesn't, and what that means for the next part.  Listing and records are stored once
in the work folder: files that land or go meanwhile change nothing.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.runtime import new_work_dir
from ledgerflow.schema import SOURCES
from ledgerflow.sources.storage import Storage, open_store

_LISTED = "folder string, file_name string, path string, byte_length bigint, received_at timestamp"
_PARTS = "file_id bigint, path string, part int, first bigint, last bigint"
_RECORDS = "file_id bigint, part int, line_no bigint, fields array<string>"
# A task passes records on in batches of about this many characters.
_BATCH = 4 << 20
# Files are read in parts of about this size.
PART_BYTES = 64 << 20
# The rest of a quoted cell, and a quoted cell: their last group is empty if the text ends first.
_REST = re.compile(rb'(?:[^"]++|"")*+("|\Z)')
_QUOTED = re.compile(rb'(?:^|(?<=[,\r\n]))"(?:[^"]++|"")*+("|\Z)')


def list_landing(spark: SparkSession, root: str, sources=SOURCES) -> DataFrame:
    """The files directly inside each source folder below root; a missing folder has none."""
    root = Storage(spark, root).full_path(root).rstrip("/")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column("folder").to_pylist():
                store, path = open_store(f"{root}/{folder}")
                found = [f for f in store.get_file_info(fs.FileSelector(path, allow_not_found=True)) if f.type == fs.FileType.File]
                names = [f.base_name for f in found]
                times = pa.array([f.mtime_ns // 1000 for f in found], pa.timestamp("us", "UTC"))
                columns = [[folder] * len(found), names, [f"{root}/{folder}/{n}" for n in names], [f.size for f in found]]
                kinds = [pa.string(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns, kinds), times], ["folder", "file_name", "path", "byte_length", "received_at"])

    folders = spark.createDataFrame([(s,) for s in sources], "folder string").repartition(len(sources), "folder")
    return folders.mapInArrow(listed, _LISTED).withColumn("file_id", F.xxhash64(F.concat_ws("/", "folder", "file_name")))


def first_record(text: bytes, inside: bool) -> tuple[int | None, bool]:
    """Where the first record of some whole lines begins, and whether they end inside quotes,
    given whether they start there."""
    first, at, closed = None if inside else 0, 0, True
    if inside:
        rest = _REST.match(text)
        at, closed = rest.end(), bool(rest[1])
    for cell in _QUOTED.finditer(text, at) if closed else ():
        if first is None:
            first = text.find(b"\n", at, cell.start()) + 1 or None
        at, closed = cell.end(), bool(cell[1])
    if first is None and closed:
        first = text.find(b"\n", at) + 1 or None
    return (None if first == len(text) else first), not closed


def _line_start(file: pa.NativeFile, at: int) -> int:
    """The first place from `at` on where a line begins, or the file's end."""
    if at == 0:
        return 0
    place = at - 1
    file.seek(place)
    while chunk := file.read(1 << 16):
        if (found := chunk.find(b"\n")) >= 0:
            return place + found + 1
        place += len(chunk)
    return place


def _look_at_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part of a file, first_record() of its lines for either way it can start."""
    for batch in batches:
        for row in batch.to_pylist():
            store, path = open_store(row["path"])
            with store.open_input_file(path) as file:
                begin, end = _line_start(file, row["part"] * row["size"]), _line_start(file, (row["part"] + 1) * row["size"])
                file.seek(begin)
                text = file.read(end - begin)
            if begin == 0 and text.startswith(b"\xef\xbb\xbf"):  # a byte-order mark is no part of the first cell
                begin, text = 3, text[3:]
            for inside in (False, True):
                first, row[f"ends_{inside}"] = first_record(text, inside)
                row[f"first_{inside}"] = None if first is None else begin + first
            yield pa.RecordBatch.from_pylist([row], pa.schema(_LOOKED_AT))


_LOOKED_AT = [
    ("file_id", pa.int64()), ("path", pa.string()), ("byte_length", pa.int64()), ("size", pa.int64()), ("part", pa.int32()),
    ("first_False", pa.int64()), ("ends_False", pa.bool_()), ("first_True", pa.int64()), ("ends_True", pa.bool_()),
]


def _linked(parts: pd.DataFrame) -> pd.DataFrame:
    """The parts of one file from record to record, now that each one's start is known."""
    inside, firsts = False, []
    for part in parts.sort_values("part").to_dict("records"):
        first = part[f"first_{inside}"]
        if not pd.isna(first):
            firsts.append(int(first))
        inside = part[f"ends_{inside}"]
    bounds = [*firsts, parts["byte_length"].iloc[0]]
    return pd.DataFrame({"file_id": parts["file_id"].iloc[0], "path": parts["path"].iloc[0], "part": range(len(firsts)), "first": bounds[:-1], "last": bounds[1:]})


def _parts(statements: DataFrame, size: int) -> DataFrame:
    """What each task reads: whole files, and the parts of files over `size` bytes."""
    whole = statements.filter(F.col("byte_length").between(1, size))
    whole = whole.select("file_id", "path", F.lit(0).alias("part"), F.lit(0).cast("bigint").alias("first"), F.col("byte_length").alias("last"))
    cut = statements.filter(F.col("byte_length") > size).select(
        "file_id", "path", "byte_length", F.lit(size).cast("bigint").alias("size"), F.explode(F.expr(f"sequence(0, cast((byte_length - 1) div {size} as int))")).alias("part")
    )
    looked_at = "file_id bigint, path string, byte_length bigint, size bigint, part int, first_False bigint, ends_False boolean, first_True bigint, ends_True boolean"
    tasks = statements.sparkSession.sparkContext.defaultParallelism
    looked = cut.repartition(tasks, "file_id", "part").mapInArrow(_look_at_parts, looked_at)
    return whole.unionByName(looked.groupBy("file_id").applyInPandas(_linked, _PARTS))


def read_records(path: str, first: int, last: int) -> Iterator[list[str]]:
    """The records between two places of a CSV file."""
    csv.field_size_limit(sys.maxsize)
    store, path = open_store(path)
    with store.open_input_file(path) as file:
        stream = io.BufferedReader(file.get_stream(first, last - first))
        text = io.TextIOWrapper(stream, encoding="utf-8" if first else "utf-8-sig", errors="replace", newline="")
        yield from filter(None, csv.reader(text))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def packed(row: dict, start: int, found: list) -> pa.RecordBatch:
        same = [[row["file_id"]] * len(found), [row["part"]] * len(found), range(start, start + len(found)), found]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.string())]
        return pa.RecordBatch.from_arrays([*map(pa.array, same, kinds)], ["file_id", "part", "line_no", "fields"])

    for batch in batches:
        for row in batch.to_pylist():
            start, found, size = 0, [], 0
            for record in read_records(row["path"], row["first"], row["last"]):
                found.append(record)
                size += sum(map(len, record)) + 8 * len(record)
                if size > _BATCH:
                    yield packed(row, start, found)
                    start, found, size = start + len(found), [], 0
            yield packed(row, start, found)


def read_landing(
    spark: SparkSession, root: str, sources=SOURCES, work_dir: str | None = None, part_bytes: int = PART_BYTES
) -> tuple[DataFrame, DataFrame]:
    """(files, lines) tables of the statement folders below `root`.

    A file without any record has a null header, and so has one that is no CSV file."""
    work_dir = work_dir or new_work_dir(spark, "landing")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    listing = kept(list_landing(spark, root, sources), "files")
    statements = listing.filter(F.col("file_name").endswith(".csv"))
    size = statements.agg(F.sum("byte_length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, size // part_bytes + 1)
    parts = kept(_parts(statements, part_bytes), "parts")
    records = kept(parts.repartition(tasks).mapInArrow(_records, _RECORDS), "parsed")
    # Lines are numbered within their part so far; only parts of large files have some before them.
    in_file = Window.partitionBy("file_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = records.groupBy("file_id", "part").agg(F.count(F.lit(1)).alias("n")).withColumn("before", F.sum("n").over(in_file))
    before = kept(before.filter("part > 0").select("file_id", "part", "before"), "lines_before")
    numbered = records.join(before, ["file_id", "part"], "left")
    numbered = numbered.select("file_id", (F.col("line_no") + F.coalesce("before", F.lit(0))).alias("line_no"), "fields")
    headers = numbered.filter(F.col("line_no") == 0).select("file_id", F.col("fields").alias("header"))
    files = listing.join(headers, "file_id", "left").select("file_id", "folder", "file_name", "byte_length", "header", "received_at")
    return files, numbered.filter(F.col("line_no") > 0)
