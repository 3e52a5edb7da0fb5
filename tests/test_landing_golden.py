"""End-to-end run on a small landing area of statement CSV files written by the
test: read, check, normalise, ingest and report.  The statements are made up
for the test."""

import datetime
import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.reports import monthly_expense_series
from ledgerflow.operators.statements import StatementSet
from ledgerflow.plans.ingest import IngestError, ingest_statements
from ledgerflow.plans.ledger import Ledger
from ledgerflow.sources.landing import read_landing

STATEMENTS = {
    "debit_accounts/Daily_Chequing_1001_120124.csv": (
        "Filter,Date,Description,Sub-description,Type,Amount,Balance\n"
        '"November 2024, All transactions",2024-11-01,payroll deposit,Acme Ltd,Credit,2500.00,3100.00\n'
        ",2024-11-15,investment transfer,Index Fund,Debit,-1300,1800.00\n"
    ),
    "credit_accounts/Travel_Card_2002_120124.csv": (
        "Filter,Date,Description,Sub-description,Status,Type,Amount\n"
        '"November 2024, All transactions",2024-10-30,grocery market,,posted,Debit,54.20\n'
        ',2024-11-05,"cafe ""Luna"", downtown",Main St,posted,Debit,4.75\n'
        ',2024-11-05,"cafe ""Luna"", downtown",Main St,posted,Debit,4.75\n'
        ",2024-11-09,outlet store,refund,posted,Credit,-20.00\n"
        ",2024-11-20,transit pass,,pending,Debit,-36.30\n"
    ),
    "credit_accounts/Cash_2_Back_3003_010125.csv": (
        "Filter,Posted,Merchant,Detail,Kind,Value\n"
        "December 2024,2024-12-02,airline ticket,,Debit,410.10\n"
        '"April 1999, decoy",2024-12-03,cinema night,,debit,15.00\n'
        ",2024-12-04,pharmacy counter,N/A,Debit,\n"
    ),
    "credit_accounts/Travel_Card_2002_020125.csv": (
        "Filter,Date,Description,Sub-description,Status,Type,Amount\n"
        '"January 2025, All transactions",2025-01-07,music subscription,,posted,Debit,12.99\n'
    ),
    "credit_accounts/notes.txt": "not a statement\n",
}


def write_landing(files: dict) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
    return root


@pytest.fixture(scope="module")
def landing(spark):
    return read_landing(spark, write_landing(STATEMENTS))


def test_reads_files_and_lines(landing):
    files, lines = landing
    assert files.count() == 5
    assert lines.count() == 11
    quoted = lines.filter(F.array_contains("fields", 'cafe "Luna", downtown')).count()
    assert quoted == 2


def test_normalises_the_accepted_files(landing):
    files, lines = landing
    st = StatementSet(files, lines)
    assert st.problem_table().count() == 0
    rows = st.normalized()
    got = {
        (r["AccountType"], r["AccountName"], r["MonthYear"]): r["n"]
        for r in rows.groupBy("AccountType", "AccountName", "MonthYear").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert got == {
        ("Chequing", "Daily_Chequing", "November 2024"): 2,
        ("Credit Card", "Travel_Card", "November 2024"): 5,
        ("Credit Card", "Cash", "December 2024"): 3,
        ("Credit Card", "Travel_Card", "January 2025"): 1,
    }
    pharmacy = rows.filter(F.col("Description") == "pharmacy counter").first()
    assert pharmacy["SubDescription"] is None and pharmacy["Amount"] is None


def test_ingest_then_series(spark, landing):
    files, lines = landing
    ledger = Ledger.in_work_dir(spark)

    def fixed(rows):
        return rows.withColumn("Category", F.lit("Miscellaneous"))

    ingest_statements(spark, files, lines, fixed, ledger)
    series = monthly_expense_series(ledger.scan()).orderBy("position").collect()
    assert [(r["MonthYear"], r["Total_Expense"]) for r in series] == [
        (datetime.date(2024, 11, 1), pytest.approx(100.00)),
        (datetime.date(2024, 12, 1), pytest.approx(410.10)),
        (datetime.date(2025, 1, 1), pytest.approx(12.99)),
    ]
    # A second run appends every row again and doubles each total.
    ingest_statements(spark, files, lines, fixed, ledger)
    assert ledger.scan().count() == 22
    doubled = monthly_expense_series(ledger.scan()).orderBy("position").collect()
    assert doubled[0]["Total_Expense"] == pytest.approx(200.00)


def test_empty_source_stops_before_writing(spark):
    files, lines = read_landing(spark, write_landing({"credit_accounts/Card_1_0101.csv": STATEMENTS["credit_accounts/Travel_Card_2002_020125.csv"]}))
    ledger = Ledger.in_work_dir(spark)
    with pytest.raises(IngestError):
        ingest_statements(spark, files, lines, lambda r: r.withColumn("Category", F.lit(None).cast("string")), ledger)
    assert ledger.scan().count() == 0


def test_bad_file_stops_run_unless_skipped(spark):
    bad = dict(STATEMENTS)
    bad["credit_accounts/plain.csv"] = "Filter,Date,Description,Sub-description,Status,Type,Amount\nx,2024-01-01,a,b,posted,Debit,1\n"
    bad["credit_accounts/Money_1_0101.csv"] = "Filter,Date,Description,Sub-description,Status,Type,Amount\nJanuary 2024,2024-01-01,a,b,posted,Debit,\"1,234.50\"\n"
    files, lines = read_landing(spark, write_landing(bad))
    problems = {(r["file_name"], r["problem"]) for r in StatementSet(files, lines).problem_table().collect()}
    assert problems == {("plain.csv", "no account name"), ("Money_1_0101.csv", "bad amount")}
    cat = lambda r: r.withColumn("Category", F.lit(None).cast("string"))
    ledger = Ledger.in_work_dir(spark)
    with pytest.raises(IngestError):
        ingest_statements(spark, files, lines, cat, ledger)
    assert ledger.scan().count() == 0
    result = ingest_statements(spark, files, lines, cat, ledger, skip_bad_files=True)
    assert result.appended.count() == 11
    amounts = {r["Amount"] for r in result.appended.collect()}
    assert decimal.Decimal("-1300.00") in amounts
