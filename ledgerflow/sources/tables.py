"""Readers for the statement and ledger tables a landing area exports as Parquet.

Each reader selects only the columns its callers use, so the Parquet scan
prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATEMENT_FILES = "statement_files"
STATEMENT_LINES = "statement_lines"
CATEGORY_REPLIES = "category_replies"
LEDGER_ROWS = "ledger_rows"
CATEGORY_CORRECTIONS = "category_corrections"
CATEGORY_RULES = "category_rules"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def statement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file found under the landing root."""
    return read_table(spark, tables_dir, STATEMENT_FILES).select(
        "file_id", "folder", "file_name", "byte_length", "header", "received_at"
    )


def statement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per data line of a file: its position and its cells as text."""
    return read_table(spark, tables_dir, STATEMENT_LINES).select("file_id", "line_no", "fields")


def category_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATEGORY_REPLIES).select("file_id", "line_no", "reply", "error", "replied_at")


def ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LEDGER_ROWS)


def category_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATEGORY_CORRECTIONS).select("correction_id", "txn_id", "category", "corrected_at")


def category_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATEGORY_RULES).select("rule_id", "priority", "keyword", "field", "category")
