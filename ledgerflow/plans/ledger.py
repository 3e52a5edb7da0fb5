"""The ledger: a Parquet table of stored transactions.

It has no key: appends keep every duplicate, because two identical purchases
are both real.  Each batch is one folder, `ingest_commit=<id>`, with a folder
for each AccountType in it, so card reports skip the chequing files and a
commit is looked up by its partition.

A batch is written out of sight and then published by renaming its folder.
Until then no reader sees any of it, and a batch whose folder exists is never
stored again, so a job that stopped can simply be repeated.  A change to stored
rows writes only the partitions that it touches.  It is decided by one rename
as well; if the job stops after that, the next one to open the ledger finishes
the change.  Replaced files are moved below `_replaced` and stay there until
someone deletes them.

The table's columns are stored with it, so that a new session with an empty
catalog finds the ones that were added.  One job may write at a time, and the
store must rename folders in one step, as HDFS and mounted disks do.
"""

from __future__ import annotations

import json
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.runtime import new_work_dir
from ledgerflow.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from ledgerflow.sources.storage import Storage

COMMIT = "ingest_commit"
PARTITIONS = (COMMIT, "AccountType")
# Columns beyond the nine ledger columns: a row id for rows that have one, and
# where an ingested row came from.
LINEAGE = (
    T.StructField("txn_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("ingest_run", T.StringType()),
)
_NAME = re.compile(r"[A-Za-z0-9_-]+(\.[A-Za-z0-9_-]+)*")


def _folder_value(name: str) -> str | None:
    value = unquote(name.partition("=")[2])
    return None if value == "__HIVE_DEFAULT_PARTITION__" else value


class Ledger:
    """A ledger table by catalog name, stored at `location`."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = location.rstrip("/")
        self.storage = Storage(spark, self.location)

    @classmethod
    def in_work_dir(cls, spark: SparkSession, purpose: str = "ledger") -> "Ledger":
        """A new, empty ledger with a unique name below the shared folder."""
        suffix = uuid.uuid4().hex[:12]
        return cls(spark, f"{purpose}_{suffix}", new_work_dir(spark, purpose))

    # -- the table and its columns ----------------------------------------------------

    def create(self) -> "Ledger":
        """Open the table, creating it if it is absent.

        Stored rows and columns are found whatever this session's catalog knows, and a
        change that an earlier job decided on but did not finish is finished first."""
        for change in self.storage.names(f"{self.location}/_changes"):
            self._finish(change)
        schema = self._stored_schema()
        if schema is None:
            schema = T.StructType([*(f for f in LEDGER_SCHEMA.fields if f.name not in PARTITIONS), *LINEAGE])
            self._store_schema(schema)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}, {COMMIT} STRING, AccountType STRING) "
            f"USING parquet PARTITIONED BY ({', '.join(PARTITIONS)}) LOCATION '{self.location}'"
        )
        for field in schema.fields:
            if field.name not in self.columns:
                self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS (`{field.name}` {field.dataType.simpleString()})")
        self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        return self

    def _stored_schema(self) -> T.StructType | None:
        versions = self.storage.names(f"{self.location}/_schema")
        return T.StructType.fromJson(json.loads(self.storage.read(f"{self.location}/_schema/{versions[-1]}"))) if versions else None

    def _store_schema(self, schema: T.StructType) -> None:
        version = len(self.storage.names(f"{self.location}/_schema"))
        self.storage.write_new(f"{self.location}/_schema/{version:06d}", schema.json())

    def add_column(self, name: str, ddl_type: str = "STRING") -> None:
        """Add a nullable column in place; a no-op when it already exists.
        Existing files are not touched: they read the new column as null."""
        if name not in self.columns:
            self._store_schema(T.StructType([*self._stored_schema().fields, *T.StructType.fromDDL(f"`{name}` {ddl_type}").fields]))
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS (`{name}` {ddl_type})")

    def table(self) -> DataFrame:
        """The current content.  The cached file listing is refreshed first,
        since appends may come from another session (a streaming batch)."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    @property
    def columns(self) -> list:
        return self.table().columns

    def scan(self, extra=()) -> DataFrame:
        """Every row, in ledger column order (the partition columns are stored last)."""
        t = self.table()
        return t.select("txn_id", *LEDGER_COLUMNS, *[c for c in extra if c in t.columns])

    # -- batches ------------------------------------------------------------------------

    def commits(self, run_id: str) -> list[str]:
        """The commits of a run: those named by it and a number."""
        names = [_folder_value(n) for n in self.storage.names(self.location) if n.startswith(f"{COMMIT}={run_id}.")]
        return [n for n in names if n.removeprefix(f"{run_id}.").isdigit()]

    def has_commit(self, commit_id: str) -> bool:
        return self.storage.exists(f"{self.location}/{COMMIT}={commit_id}")

    def append(self, rows: DataFrame, commit_id: str | None = None) -> bool:
        """Store a batch; all of it becomes visible at once, or none.

        A batch whose commit_id is stored already is left out, and the result is false.
        Columns that the rows lack are stored as null, columns unknown to the ledger are
        not stored."""
        commit_id = commit_id or uuid.uuid4().hex
        if not _NAME.fullmatch(commit_id):
            raise ValueError(f"a commit id holds letters, digits, '_', '-' and single points, not {commit_id!r}")
        target = f"{self.location}/{COMMIT}={commit_id}"
        new = not self.storage.exists(target)
        if new:
            staged = f"{self.location}/_staged/{uuid.uuid4().hex}"
            self._write(rows, staged, ["AccountType"])
            self.storage.move(staged, target)
        self._show([(commit_id, _folder_value(n)) for n in self.storage.names(target) if n.startswith("AccountType=")])
        return new

    def _write(self, rows: DataFrame, path: str, partitions: list[str]) -> None:
        stored = [f for f in self.table().schema.fields if f.name in rows.columns and f.name not in PARTITIONS]
        rows.select(*[F.col(f.name).cast(f.dataType) for f in stored], *partitions).write.partitionBy(*partitions).parquet(path)

    def _show(self, partitions: list[tuple]) -> None:
        """Have the catalog list stored partitions, in one step."""
        if any(account is None for _, account in partitions):
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        elif partitions:
            quoted = [account.replace("\\", "\\\\").replace("'", "\\'") for _, account in partitions]
            specs = " ".join(f"PARTITION ({COMMIT}='{commit}', AccountType='{account}')" for (commit, _), account in zip(partitions, quoted))
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")

    def committed_files(self, run_id: str) -> DataFrame:
        """Ids of the files that a run has stored so far; only its own commits are read."""
        return self.table().filter(F.col(COMMIT).isin(self.commits(run_id))).select("file_id").distinct()

    # -- changes to stored rows ---------------------------------------------------------

    def rewrite(self, rows: DataFrame, touched: DataFrame | None = None) -> None:
        """Replace stored rows by rows, which are computed from table().

        touched holds the rows that differ; partitions without any stay as they are.
        Without it, everything is replaced."""
        missing = [c for c in self.columns if c not in rows.columns]
        if missing:
            raise ValueError(f"the new rows lack the stored columns {', '.join(missing)}")
        if touched is None and rows.isEmpty() and not self.table().isEmpty():
            raise RuntimeError(f"refusing to replace the rows stored at {self.location} with none; use delete() for that")
        self._replace(rows, self.table() if touched is None else touched)

    def delete(self, where: Column) -> None:
        """Delete the rows for which where is true (not those where it is null)."""
        gone = F.coalesce(where, F.lit(False))
        self._replace(self.table().filter(~gone), self.table().filter(gone))

    def _replace(self, rows: DataFrame, changed: DataFrame) -> None:
        # One row for each touched partition.
        touched = [tuple(r) for r in changed.select(*PARTITIONS).distinct().collect()]
        if not touched:
            return
        inside = F.lit(False)
        for account in {a for _, a in touched}:
            inside |= F.col("AccountType").eqNullSafe(F.lit(account)) & F.col(COMMIT).isin([c for c, a in touched if a == account])
        change = uuid.uuid4().hex
        staged = f"{self.location}/_staged/{change}"
        self._write(rows.filter(inside), staged, list(PARTITIONS))
        folders = [
            f"{COMMIT}={commit}/{name}"
            for commit in sorted({c for c, _ in touched})
            for name in self.storage.names(f"{self.location}/{COMMIT}={commit}")
            if name.startswith("AccountType=") and (commit, _folder_value(name)) in touched
        ]
        self.storage.write_new(f"{staged}/_replaces", json.dumps(folders))
        self.storage.move(staged, f"{self.location}/_changes/{change}")
        self._finish(change)

    def _finish(self, change: str) -> None:
        """Put the new partitions of a decided change in place of the old ones.  Each step
        is skipped if it is done, so this can be repeated from any point."""
        new, old = f"{self.location}/_changes/{change}", f"{self.location}/_replaced/{change}"
        for folder in json.loads(self.storage.read(f"{new}/_replaces")):
            if not self.storage.exists(f"{old}/{folder}"):
                self.storage.move(f"{self.location}/{folder}", f"{old}/{folder}")
            if self.storage.exists(f"{new}/{folder}"):
                self.storage.move(f"{new}/{folder}", f"{self.location}/{folder}")
        self.storage.move(new, f"{old}/_change")


def seed_ledger(ledger: Ledger, rows: DataFrame) -> Ledger:
    """Create the ledger and load existing rows into it."""
    ledger.create()
    ledger.append(rows)
    return ledger
