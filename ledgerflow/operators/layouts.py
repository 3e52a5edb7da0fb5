"""Statement manifest and header layouts.

A statement file's layout is its header: which position holds the label
column, which are dropped, and which five are bound to the ledger names.
All of this is per file and computed on the (small) file table; the lines
only ever join to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.files import account_name, account_type, is_csv_name, relative_path
from ledgerflow.schema import (
    CANONICAL_COLUMNS,
    CARD_LAYOUT_COLUMN,
    CHEQUING,
    CHEQUING_LAYOUT_COLUMN,
    LABEL_COLUMN,
    SOURCES,
)


def with_account(files: DataFrame) -> DataFrame:
    """Add path, AccountType and AccountName to a file table."""
    path = relative_path(F.col("folder"), F.col("file_name"))
    return files.withColumn("path", path).withColumns(
        {"AccountType": account_type(F.col("path")), "AccountName": account_name(F.col("file_name"))}
    )


def account_types(files: DataFrame) -> DataFrame:
    return with_account(files).select("file_id", "AccountType")


def account_names(files: DataFrame) -> DataFrame:
    return with_account(files).select("file_id", "AccountName")


def statement_manifest(files: DataFrame, sources=SOURCES) -> DataFrame:
    """Files directly inside one of the statement folders, whatever their name.

    Keeps every column of the file table and adds source, path, length and
    is_csv, plus the account fields."""
    listed = files.filter(F.col("folder").isin(*sources))
    return (
        with_account(listed)
        .withColumn("source", F.col("folder"))
        .withColumn("length", F.col("byte_length"))
        .withColumn("is_csv", is_csv_name(F.col("file_name")))
    )


def list_statement_files(files: DataFrame, sources=SOURCES) -> DataFrame:
    return statement_manifest(files, sources).select("file_id", "source", "path", "length")


def csv_file_filter(files: DataFrame, sources=SOURCES) -> DataFrame:
    """Every listed file with is_csv telling whether it is loaded or skipped."""
    return statement_manifest(files, sources).select("file_id", "path", "is_csv")


def skipped_files(files: DataFrame, sources=SOURCES) -> DataFrame:
    """Listed files that are not loaded because their name does not end in .csv."""
    return csv_file_filter(files, sources).filter(~F.col("is_csv"))


def source_check(spark: SparkSession, files: DataFrame, sources=SOURCES) -> DataFrame:
    """One row per expected source with its file count; ok is false for an empty one."""
    counts = statement_manifest(files, sources).groupBy("source").agg(F.count(F.lit(1)).alias("files"))
    expected = spark.createDataFrame([(s,) for s in sources], "source string")
    # counts holds at most one row per expected source.
    return (
        expected.join(F.broadcast(counts), "source", "left")
        .select("source", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"))
        .withColumn("ok", F.col("files") > 0)
    )


def _drop_name(acct_type: Column) -> Column:
    return F.when(acct_type == CHEQUING, F.lit(CHEQUING_LAYOUT_COLUMN)).otherwise(F.lit(CARD_LAYOUT_COLUMN))


def kept_positions(header: Column, acct_type: Column) -> Column:
    """1-based header positions left after dropping the label column and the
    account-specific layout column (exact, case-sensitive names)."""
    drop = _drop_name(acct_type)
    n = F.size(header)
    return F.when(
        n > 0,
        F.filter(
            F.sequence(F.lit(1), n),
            lambda i: ~(F.element_at(header, i).eqNullSafe(LABEL_COLUMN) | F.element_at(header, i).eqNullSafe(drop)),
        ),
    ).otherwise(F.array().cast("array<int>"))


def file_layouts(files: DataFrame) -> DataFrame:
    """Per file with a header: the positions of the label, the kept columns and
    the status column, and whether the layout can be bound."""
    f = with_account(files).filter(F.col("header").isNotNull())
    kept_idx = kept_positions(F.col("header"), F.col("AccountType"))
    return (
        f.withColumn("kept_idx", kept_idx)
        .withColumns(
            {
                "n_header": F.size("header"),
                "filter_pos": F.array_position("header", LABEL_COLUMN).cast("int"),
                "status_pos": F.array_position("header", CARD_LAYOUT_COLUMN).cast("int"),
                "kept": F.transform("kept_idx", lambda i: F.element_at(F.col("header"), i)),
                "kept_count": F.size("kept_idx"),
            }
        )
        .withColumn("usable", (F.col("kept_count") == 5) & (F.col("filter_pos") > 0))
        .withColumns(
            {
                f"{name}_pos": F.when(F.col("kept_count") == 5, F.element_at("kept_idx", i + 1))
                for i, name in enumerate(CANONICAL_COLUMNS)
            }
        )
    )


def drop_layout_columns(files: DataFrame) -> DataFrame:
    return file_layouts(files).select("file_id", "kept", "kept_count")


def canonical_columns(files: DataFrame) -> DataFrame:
    """One row per (file, position) binding a kept raw name to a ledger name."""
    targets = F.array(*[F.lit(c) for c in CANONICAL_COLUMNS])
    return (
        file_layouts(files)
        .filter(F.col("kept_count") == 5)
        .select("file_id", F.posexplode("kept").alias("p", "source_column"))
        .select(
            "file_id",
            (F.col("p") + 1).cast("int").alias("position"),
            "source_column",
            F.element_at(targets, F.col("p") + 1).alias("target_column"),
        )
    )


def header_layouts(files: DataFrame, sources=SOURCES) -> DataFrame:
    """Distinct (AccountType, header) layouts of the loadable CSV statements, so
    each layout is bound once."""
    csv = statement_manifest(files, sources).filter(F.col("is_csv") & F.col("header").isNotNull())
    return (
        file_layouts(csv.select("file_id", "folder", "file_name", "header"))
        .groupBy("AccountType", "header")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.first("kept_count").cast("int").alias("kept_count"),
            F.first("usable").alias("usable"),
        )
    )


# -- reference SQL (DuckDB), an independent statement of the results above --------

_LISTED_SQL = """
WITH m AS (
  SELECT file_id, folder AS source, folder || '/' || file_name AS path, byte_length AS length,
         coalesce(suffix(file_name, '.csv'), false) AS is_csv, header,
         CASE WHEN contains(folder || '/' || file_name, 'debit_accounts') THEN 'Chequing' ELSE 'Credit Card' END AS AccountType
  FROM statement_files WHERE folder IN ('debit_accounts', 'credit_accounts'))
"""

LIST_STATEMENT_FILES_SQL = _LISTED_SQL + "SELECT file_id, source, path, length FROM m"

CSV_FILE_FILTER_SQL = _LISTED_SQL + "SELECT file_id, path, is_csv FROM m"

SOURCE_CHECK_SQL = _LISTED_SQL + """
SELECT s.source, count(m.file_id) AS files, count(m.file_id) > 0 AS ok
FROM (VALUES ('debit_accounts'), ('credit_accounts')) s(source) LEFT JOIN m USING (source)
GROUP BY s.source"""

ACCOUNT_TYPE_SQL = """
SELECT file_id, CASE WHEN contains(folder || '/' || file_name, 'debit_accounts') THEN 'Chequing' ELSE 'Credit Card' END AS AccountType
FROM statement_files"""

ACCOUNT_NAME_SQL = """
SELECT file_id, CASE WHEN regexp_matches(file_name, '_[0-9]') THEN regexp_extract(file_name, '(?s)^(.*?)_[0-9]', 1) END AS AccountName
FROM statement_files"""

_KEPT_SQL = """
WITH k AS (
  SELECT file_id, list_filter(header, lambda x: x IS DISTINCT FROM 'Filter' AND x IS DISTINCT FROM
      (CASE WHEN contains(folder || '/' || file_name, 'debit_accounts') THEN 'Balance' ELSE 'Status' END)) AS kept
  FROM statement_files WHERE header IS NOT NULL)
"""

DROP_LAYOUT_COLUMNS_SQL = _KEPT_SQL + "SELECT file_id, kept, CAST(len(kept) AS INTEGER) AS kept_count FROM k"

CANONICAL_COLUMNS_SQL = _KEPT_SQL + """
SELECT file_id, CAST(p AS INTEGER) AS position, kept[p] AS source_column,
       ['Date', 'Description', 'SubDescription', 'TransactionType', 'Amount'][p] AS target_column
FROM k, range(1, 6) t(p) WHERE len(kept) = 5"""

HEADER_LAYOUTS_SQL = _LISTED_SQL + """
SELECT AccountType, header, count(*) AS files,
       CAST(len(list_filter(header, lambda x: x IS DISTINCT FROM 'Filter' AND x IS DISTINCT FROM
           (CASE WHEN AccountType = 'Chequing' THEN 'Balance' ELSE 'Status' END))) AS INTEGER) AS kept_count,
       len(list_filter(header, lambda x: x IS DISTINCT FROM 'Filter' AND x IS DISTINCT FROM
           (CASE WHEN AccountType = 'Chequing' THEN 'Balance' ELSE 'Status' END))) = 5
         AND list_contains(header, 'Filter') AS usable
FROM m WHERE is_csv AND header IS NOT NULL
GROUP BY AccountType, header"""
