"""The learned categoriser beats always answering the most common label on
held-out corrected rows, repeats its output, and only answers with labels;
the correction backlog it feeds equals a row-by-row filter of its scores."""

import datetime
import os
from decimal import Decimal

from pyspark.sql import functions as F

from datasets import data_dir
from ledgerflow.operators.categorize import winning_corrections
from ledgerflow.operators.learn import correction_backlog, train_categorizer
from ledgerflow.schema import LABELS
from ledgerflow.sources import tables as T


def test_held_out_accuracy_beats_majority(spark):
    tables = os.path.join(data_dir(), "sf0.01")
    ledger = T.ledger_rows(spark, tables)
    trained = train_categorizer(ledger, T.category_corrections(spark, tables))
    assert trained.test_rows > 0
    assert trained.accuracy >= trained.baseline
    first = trained.predict(ledger)
    assert first.count() == ledger.count()
    assert first.filter(~F.col("Category").isin(*LABELS)).count() == 0
    again = train_categorizer(ledger, T.category_corrections(spark, tables)).predict(ledger)
    assert first.exceptAll(again).count() == 0


def _backlog_by_brute_force(ledger, corrections, min_confidence=0.9):
    """Score every ledger row, then filter on the driver, row by row."""
    trained = train_categorizer(ledger, corrections)
    reviewed = {r["txn_id"] for r in winning_corrections(corrections).collect()}
    rows = trained.score(ledger).collect()
    return sorted(
        (r["txn_id"], r["predicted"], round(r["confidence"], 9))
        for r in rows
        if r["txn_id"] not in reviewed and r["confidence"] >= min_confidence and r["Category"] != r["predicted"]
    )


def _backlog(ledger, corrections):
    got = correction_backlog(ledger, corrections).collect()
    return sorted((r["txn_id"], r["suggested"], round(r["confidence"], 9)) for r in got)


def test_correction_backlog_matches_brute_force(spark):
    for table_set in ("sf0.01", "odd"):
        tables = os.path.join(data_dir(), table_set)
        ledger = T.ledger_rows(spark, tables)
        corrections = T.category_corrections(spark, tables)
        got = _backlog(ledger, corrections)
        assert got == _backlog_by_brute_force(ledger, corrections)
        assert got, table_set


LEDGER_DDL = (
    "txn_id long, MonthYear string, Date string, Description string, SubDescription string, "
    "TransactionType string, Amount decimal(18,2), AccountType string, AccountName string, Category string"
)


def test_correction_backlog_on_built_rows(spark):
    # Made-up merchants: two clear groups of corrected rows teach the model.
    rows, fixes = [], []
    for i in range(60):
        rows.append((i, "May 2024", "2024-05-03", "GREEN LEAF MARKET", "food", "Debit", Decimal("12.50"), "Credit Card", "Visa", "Utilities"))
        fixes.append((i, i, "Groceries", datetime.datetime(2024, 6, 1)))
        rows.append((100 + i, "May 2024", "2024-05-04", "METRO TRANSIT PASS", "fare", "Debit", Decimal("3.25"), "Credit Card", "Visa", "Groceries"))
        fixes.append((100 + i, 100 + i, "Transportation", datetime.datetime(2024, 6, 1)))
    rows += [
        (500, "May 2024", "2024-05-05", "GREEN LEAF MARKET", "food", "Debit", Decimal("9.10"), "Credit Card", "Visa", "Shopping"),
        (501, "May 2024", "2024-05-05", "GREEN LEAF MARKET", "food", "Debit", Decimal("9.10"), "Credit Card", "Visa", None),
        (502, "May 2024", "2024-05-06", "METRO TRANSIT PASS", "fare", "Debit", Decimal("3.25"), "Credit Card", "Visa", "Transportation"),
        (503, "May 2024", "2024-05-06", "METRO TRANSIT PASS", "fare", "Debit", Decimal("3.25"), "Credit Card", "Visa", "Groceries"),
    ]
    # 503 disagrees with the model but a person has already corrected it.
    fixes.append((999, 503, "Groceries", datetime.datetime(2024, 6, 2)))
    ledger = spark.createDataFrame(rows, LEDGER_DDL)
    corrections = spark.createDataFrame(fixes, "correction_id long, txn_id long, category string, corrected_at timestamp")
    got = {r["txn_id"]: r["suggested"] for r in correction_backlog(ledger, corrections).collect()}
    assert got == {500: "Groceries", 501: "Groceries"}


def test_correction_backlog_without_corrections_is_empty(spark):
    ledger = T.ledger_rows(spark, os.path.join(data_dir(), "sf0.001"))
    none = spark.createDataFrame([], "correction_id long, txn_id long, category string, corrected_at timestamp")
    out = correction_backlog(ledger, none)
    assert out.count() == 0
    assert out.columns == ["txn_id", "MonthYear", "Description", "Category", "suggested", "confidence"]
