"""Chequing and card transactions in tables of their own.

Chequing statements carry a running balance that a common table has no place for.
Here it is kept, with each statement's opening and closing balance beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.audits import chequing_lines, statement_balances
from ledgerflow.operators.statements import StatementSet
from ledgerflow.schema import CREDIT_CARD, NORMALIZED_COLUMNS


@dataclass
class AccountTables:
    """What write_account_tables stored."""

    chequing: DataFrame
    cards: DataFrame
    balances: DataFrame


def write_account_tables(files: DataFrame, lines: DataFrame, path: str) -> AccountTables:
    """Write the accepted statements as Parquet below path: `chequing` transactions with
    their Balance, `cards` transactions, and `balances` with a row per chequing statement."""
    spark = files.sparkSession
    st = StatementSet(files, lines).materialize()
    columns = ["file_id", "line_no", *NORMALIZED_COLUMNS]
    chequing_lines(st).select(*columns, "Balance").write.parquet(f"{path}/chequing")
    st.normalized().filter(F.col("AccountType") == CREDIT_CARD).select(*columns).write.parquet(f"{path}/cards")
    chequing = spark.read.parquet(f"{path}/chequing")
    statement_balances(chequing).write.parquet(f"{path}/balances")
    return AccountTables(chequing, spark.read.parquet(f"{path}/cards"), spark.read.parquet(f"{path}/balances"))
