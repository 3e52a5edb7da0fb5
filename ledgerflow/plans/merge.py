"""Load statements under a key, so that nothing is stored twice.

A statement is often exported more than once: `Card_1_020124.csv`, then
`Card_1_020124 (1).csv`.  Two equal rows of different exports are then one
transaction, while two equal rows of one export are two purchases.  So a
transaction's key is made of its statement, its content, and how many equal rows
stand before it in its export.  Loading an export again finds all keys stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.statements import STATEMENT_FACTS_SQL, StatementSet
from ledgerflow.plans.ingest import Categorizer
from ledgerflow.plans.ledger import Ledger
from ledgerflow.schema import NORMALIZED_COLUMNS

KEY = "transaction_key"
_COPY_MARKS = r"( \([0-9]+\))+\.csv$"


def statement_transactions(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The accepted statement rows with `occurrence` (from 1, among equal rows of a file)
    and their key; of each transaction the row of the export received first."""
    exports = files.select("file_id", F.regexp_replace("file_name", _COPY_MARKS, ".csv").alias("statement"), "received_at")
    rows = StatementSet(files, lines).normalized().join(exports, "file_id")
    # A JSON text tells null from '' and keeps the fields apart.
    content = F.to_json(F.struct("folder", "statement", *NORMALIZED_COLUMNS), {"ignoreNullFields": "false"})
    # Both windows below use this one shuffle.
    rows = rows.withColumn("content", F.sha2(content, 256)).repartition("content")
    rows = rows.withColumn("occurrence", F.row_number().over(Window.partitionBy("content", "file_id").orderBy("line_no")))
    first = Window.partitionBy("content", "occurrence").orderBy("received_at", "file_id")
    kept = rows.withColumn("_place", F.row_number().over(first)).filter("_place = 1")
    return kept.select("file_id", "line_no", "occurrence", *NORMALIZED_COLUMNS, F.concat_ws(":", "content", "occurrence").alias(KEY))


def merge_statements_once(ledger: Ledger, files: DataFrame, lines: DataFrame, categorize: Categorizer | None = None, commit_id: str | None = None) -> DataFrame:
    """Add the transactions whose key the ledger lacks, in one commit.

    Returns all transactions that the ledger holds under a key."""
    ledger.create()
    ledger.add_column("occurrence", "INT")
    ledger.add_column(KEY, "STRING")
    new = statement_transactions(files, lines).join(ledger.table().select(KEY), KEY, "left_anti")
    ledger.append(categorize(new) if categorize else new, commit_id)
    return ledger.table().filter(F.col(KEY).isNotNull()).select("file_id", "line_no", "occurrence", *NORMALIZED_COLUMNS)


# -- reference SQL (DuckDB) -------------------------------------------------------------

_CONTENT = ", ".join(NORMALIZED_COLUMNS)

MERGE_STATEMENTS_ONCE_SQL = STATEMENT_FACTS_SQL + rf""",
numbered AS (
  SELECT norm.*, f.received_at, regexp_replace(f.file_name, '( \([0-9]+\))+\.csv$', '.csv') AS statement,
    row_number() OVER (PARTITION BY file_id, {_CONTENT} ORDER BY line_no) AS occurrence
  FROM norm JOIN statement_files f USING (file_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY folder, statement, occurrence, {_CONTENT} ORDER BY received_at, file_id) AS place
  FROM numbered)
SELECT file_id, line_no, occurrence, {_CONTENT} FROM ranked WHERE place = 1"""
