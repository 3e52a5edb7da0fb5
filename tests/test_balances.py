"""Chequing balances in both line orders, on statements made up for the test."""

from decimal import Decimal

import pytest
from ledgerflow.plans.account_tables import write_account_tables
from ledgerflow.runtime import new_work_dir

HEADER = ["Filter", "Date", "Description", "Detail", "Type", "Amount", "Balance"]
# (type, amount, balance), oldest first, from an opening balance of 100.
GOOD = [("Credit", "50", "150"), ("Debit", "-20.5", "129.50"), ("Adjustment", "3", "129.50"), ("Debit", "9.5", "120"), ("Credit", "", "120")]


def statement(rows):
    return [[("May 2024" if i == 0 else ""), "2024-05-01", "x", "", *row] for i, row in enumerate(rows)]


CASES = {
    "oldest": (GOOD, ("oldest first", 0, Decimal(100), Decimal(120), True)),
    "newest": (GOOD[::-1], ("newest first", 0, Decimal(100), Decimal(120), True)),
    "wrong": ([*GOOD[:3], ("Debit", "9.5", "121"), ("Credit", "1", "122")], ("oldest first", 1, None, None, False)),
    "gap": ([GOOD[0], ("Debit", "-20.5", "n.a."), GOOD[2]], ("oldest first", 2, None, None, False)),
    "single": ([("Debit", "1", "-1")], ("oldest first", 0, Decimal(0), Decimal(-1), True)),
    "blank": ([("Debit", "1", "")], ("oldest first", 0, None, None, False)),
}


def test_statements_in_either_order(spark):
    files = [(i, "debit_accounts", f"{n}_1.csv", 9, HEADER, None) for i, n in enumerate(CASES)]
    files.append((50, "credit_accounts", "card_1.csv", 9, HEADER[:-1], None))
    files = spark.createDataFrame(files, "file_id bigint, folder string, file_name string, byte_length bigint, header array<string>, received_at timestamp")
    lines = [(i, k, r) for i, (rows, _) in enumerate(CASES.values()) for k, r in enumerate(statement(rows), 1)] + [(50, 1, statement([("Debit", "1", "")])[0][:-1])]
    lines = spark.createDataFrame(lines, "file_id bigint, line_no bigint, fields array<string>")
    tables = write_account_tables(files, lines, new_work_dir(spark, "accounts"))
    got = {r.AccountName: (r.line_order, r.mismatches, r.opening, r.closing, r.reconciled) for r in tables.balances.collect()}
    assert got == {name: want for name, (_, want) in CASES.items()}
    assert tables.cards.count() == 1 and tables.chequing.count() == sum(len(rows) for rows, _ in CASES.values())
