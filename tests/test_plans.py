"""Physical plan checks: pushdown to the scan, no Python in report plans,
partial aggregation, and the group limit before the top-k shuffle."""

import os

from datasets import data_dir
from ledgerflow.operators import reports, statements
from ledgerflow.operators.statements import normalize_statements
from ledgerflow.sources import tables as T


def formatted(df) -> str:
    from io import StringIO
    import contextlib

    buf = StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def ledger(spark):
    return T.ledger_rows(spark, os.path.join(data_dir(), "sf0.001"))


def test_card_filters_reach_the_scan(spark):
    text = formatted(reports.monthly_expense(ledger(spark)))
    assert "EqualTo(AccountType,Credit Card)" in text
    assert "EqualTo(TransactionType,Debit)" in text
    # Only the three columns the report needs are read.
    assert "ReadSchema: struct<MonthYear:string,TransactionType:string,Amount:decimal(18,2),AccountType:string>" in text


def test_reports_run_without_python(spark):
    for fn in (reports.monthly_expense_series, reports.top_merchants_by_month, reports.rolling_expense_3m):
        text = formatted(fn(ledger(spark)))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_aggregates_are_partial_and_hash_based(spark):
    text = formatted(reports.monthly_expense(ledger(spark)))
    assert text.count("HashAggregate") >= 2
    norm = formatted(normalize_statements(*[f(spark, os.path.join(data_dir(), "sf0.001")) for f in (T.statement_files, T.statement_lines)]))
    assert "SortAggregate" not in norm
    assert "SortMergeJoin" not in norm


def test_top_k_limits_rows_before_the_shuffle(spark):
    text = formatted(reports.largest_debits_per_month(ledger(spark)))
    assert "WindowGroupLimit" in text


def test_category_drift_reads_the_ledger_once(spark):
    from io import StringIO
    import contextlib

    df = reports.category_drift_by_month(ledger(spark))
    df.collect()
    buf = StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    final = buf.getvalue().split("== Initial Plan ==")[0]
    assert "== Final Plan ==" in final
    # The month totals reuse the shuffle of the per-category aggregate.
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final


def test_statement_jobs_scan_the_lines_as_often_as_they_must(spark):
    """Once where the header tells everything, twice where a label or a problem must be found first."""
    tables = [f(spark, os.path.join(data_dir(), "sf0.001")) for f in (T.statement_files, T.statement_lines)]
    scans = {f.__name__: formatted(f(*tables)).count("ReadSchema: struct<file_id:bigint,line_no:bigint,fields") for f in (
        statements.read_statements, statements.row_width_check, statements.amount_parse_check, statements.normalize_statements, statements.statement_month)}
    assert scans == {"read_statements": 1, "row_width_check": 1, "amount_parse_check": 1, "normalize_statements": 2, "statement_month": 1}
