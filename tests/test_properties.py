"""Properties that hold whatever the data: sign flips, partitioning and input
order do not change results, and row counts are conserved."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from datasets import data_dir
from ledgerflow.operators.categorize import attach_model_replies
from ledgerflow.operators.reports import monthly_expense, scan_transactions
from ledgerflow.operators.statements import normalize_statements
from ledgerflow.sources import tables as T


def tables():
    return os.path.join(data_dir(), "sf0.001")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_flipping_signs_leaves_spending_unchanged(spark):
    ledger = T.ledger_rows(spark, tables())
    flipped = ledger.withColumn("Amount", -F.col("Amount"))
    assert same(monthly_expense(ledger), monthly_expense(flipped))


def test_scan_conserves_rows(spark):
    ledger = T.ledger_rows(spark, tables())
    assert scan_transactions(ledger).count() == ledger.count()


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=13), seed=st.integers(min_value=0, max_value=1000))
def test_normalisation_ignores_partitioning_and_order(spark, parts, seed):
    files, lines = T.statement_files(spark, tables()), T.statement_lines(spark, tables())
    base = normalize_statements(files, lines)
    shuffled = lines.orderBy(F.rand(seed)).repartition(parts)
    assert same(base, normalize_statements(files.repartition(parts), shuffled))


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=9), seed=st.integers(min_value=0, max_value=1000))
def test_reply_winner_ignores_order(spark, parts, seed):
    replies = T.category_replies(spark, tables())
    assert same(attach_model_replies(replies), attach_model_replies(replies.orderBy(F.rand(seed)).repartition(parts)))


def test_copies_of_a_line_count_once(spark):
    files, lines = T.statement_files(spark, tables()), T.statement_lines(spark, tables())
    assert same(normalize_statements(files, lines), normalize_statements(files, lines.unionAll(lines)))
