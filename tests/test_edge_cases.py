"""Edge cases of statement files and ledger rows, each on small made-up input."""

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.reports import category_drift_by_month, monthly_expense, monthly_expense_series
from ledgerflow.operators.statements import StatementSet
from ledgerflow.schema import LEDGER_SCHEMA
from ledgerflow.sources.landing import read_landing
from test_landing_golden import write_landing

CARD_HEADER = "Filter,Date,Description,Sub-description,Status,Type,Amount\n"
GOOD_LINE = "\"March 2024, All transactions\",2024-03-02,corner store,,posted,Debit,5.00\n"


def problems_of(spark, files: dict) -> dict:
    f, l = read_landing(spark, write_landing(files))
    out = {}
    for r in StatementSet(f, l).problem_table().collect():
        out.setdefault(r["file_name"], set()).add(r["problem"])
    return out


def test_file_problems(spark):
    files = {
        "debit_accounts/Ok_1_0101.csv": "Filter,Date,Description,Sub-description,Type,Amount,Balance\n"
        + "\"March 2024, x\",2024-03-02,a,,Debit,1.00,2.00\n",
        "credit_accounts/Good_1_0101.csv": CARD_HEADER + GOOD_LINE,
        "credit_accounts/Empty_1_0101.csv": "",
        "credit_accounts/HeaderOnly_1_0101.csv": CARD_HEADER,
        "credit_accounts/NoFilter_1_0101.csv": "Date,Description,Sub-description,Type,Amount\n2024-03-02,a,,Debit,1.00\n",
        "credit_accounts/Blank_1_0101.csv": CARD_HEADER + "   ,2024-03-02,a,,posted,Debit,1.00\n",
        "credit_accounts/Token_1_0101.csv": CARD_HEADER + "N/A,2024-03-02,a,,posted,Debit,1.00\n",
        "credit_accounts/WithBalance_1_0101.csv": "Filter,Date,Description,Sub-description,Status,Type,Amount,Balance\n"
        + "\"March 2024\",2024-03-02,a,,posted,Debit,1.00,3.00\n",
        "credit_accounts/Long_1_0101.csv": CARD_HEADER + GOOD_LINE + ",2024-03-03,b,,posted,Debit,2.00,extra\n",
        "credit_accounts/Money_1_0101.csv": CARD_HEADER + GOOD_LINE + ",2024-03-03,b,,posted,Debit,$12.00\n",
        "credit_accounts/noname.csv": CARD_HEADER + GOOD_LINE,
        "credit_accounts/Upper_1_0101.CSV": CARD_HEADER + GOOD_LINE,
        "credit_accounts/notes.txt": "not a statement\n",
    }
    got = problems_of(spark, files)
    assert got == {
        "Empty_1_0101.csv": {"empty file"},
        "HeaderOnly_1_0101.csv": {"no rows"},
        "NoFilter_1_0101.csv": {"no label column"},
        "Blank_1_0101.csv": {"blank label"},
        "Token_1_0101.csv": {"blank label"},
        "WithBalance_1_0101.csv": {"column count"},
        "Long_1_0101.csv": {"long row"},
        "Money_1_0101.csv": {"bad amount"},
        "noname.csv": {"no account name"},
    }


def test_account_fields_come_from_the_path(spark):
    files = {
        "credit_accounts/debit_accounts_1_0101.csv": "Filter,Date,Description,Sub-description,Type,Amount,Balance\n"
        + "\"March 2024\",2024-03-02,a,,Debit,1.00,2.00\n",
        "credit_accounts/My Card+%_1.csv": CARD_HEADER + GOOD_LINE,
        "credit_accounts/Cash_2_Back_3003_010125.csv": CARD_HEADER + GOOD_LINE,
        "debit_accounts/Plain_7_0101.csv": "Filter,Date,Description,Sub-description,Type,Amount,Balance\n"
        + "\"March 2024\",2024-03-02,a,,Debit,1.00,2.00\n",
    }
    f, l = read_landing(spark, write_landing(files))
    rows = StatementSet(f, l).normalized()
    got = {(r["AccountType"], r["AccountName"]) for r in rows.collect()}
    assert got == {("Chequing", "debit_accounts"), ("Credit Card", "My Card+%"), ("Credit Card", "Cash"), ("Chequing", "Plain")}


def test_label_comes_from_the_first_line_only(spark):
    body = CARD_HEADER + "\"April 2024, All transactions\",2024-03-30,a,,posted,Debit,1.00\n" + "\"May 2024, stray\",2024-04-02,b,,posted,Debit,2.00\n"
    f, l = read_landing(spark, write_landing({"credit_accounts/Card_1_0101.csv": body, "debit_accounts/x.txt": "x"}))
    labels = {r["MonthYear"] for r in StatementSet(f, l).normalized().collect()}
    assert labels == {"April 2024"}


def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def row(label, amount, kind="Debit", acct="Credit Card"):
    return (label, "2024-11-02", "shop", None, kind, None if amount is None else decimal.Decimal(amount), acct, "Card", "Shopping")


def test_spending_rules(spark):
    data = ledger(
        spark,
        [
            row("November 2024", "-10.00"),
            row("November 2024", "5.00"),
            row("November 2024", "7.00", kind="debit"),
            row("November 2024", "9.00", acct="Chequing"),
            row("November 2024", "-3.00", kind="Credit"),
            row("november 2024", "1.00"),
            row("December 2024", None),
            row("Last 30 days", "4.00"),
            row(None, "2.00"),
        ],
    )
    totals = {r["MonthYear"]: r["Total_Expense"] for r in monthly_expense(data).collect()}
    assert totals == {"November 2024": 15.0, "november 2024": 1.0, "December 2024": None, "Last 30 days": 4.0, None: 2.0}
    series = monthly_expense_series(data).orderBy("position").collect()
    nov = datetime.date(2024, 11, 1)
    assert [(r["MonthYear"], r["Total_Expense"]) for r in series] == [
        (nov, pytest.approx(15.0 if series[0]["label"] == "November 2024" else 1.0)),
        (nov, pytest.approx(1.0 if series[0]["label"] == "November 2024" else 15.0)),
        (datetime.date(2024, 12, 1), None),
        (None, 2.0),
    ]
    assert [r["position"] for r in series] == [1, 2, 3, 4]


def spend(label, amount, category, kind="Debit", acct="Credit Card"):
    return (label, "2024-01-05", "shop", None, kind, None if amount is None else decimal.Decimal(amount), acct, "Card", category)


def test_category_drift_rules(spark):
    data = ledger(
        spark,
        [
            spend("January 2024", "-30.00", "Groceries"),
            spend("January 2024", "10.00", "Shopping"),
            spend("January 2024", "10.00", None),
            spend("January 2024", "99.00", "Groceries", acct="Chequing"),
            spend("January 2024", "99.00", "Groceries", kind="Credit"),
            spend("January 2024", None, "Travel"),
            spend("February 2024", "20.00", "Groceries"),
            spend("Last 30 days", "50.00", "Shopping"),
            spend("April 2024", "0.00", "Travel"),
            spend("May 2024", "5.00", "Travel"),
        ],
    )
    got = {
        (r["month"].isoformat(), r["Category"]): (r["total"], r["share"], r["previous_share"], r["change"])
        for r in category_drift_by_month(data).collect()
    }
    a = pytest.approx
    assert got == {
        ("2024-01-01", "Groceries"): (30.0, a(0.6), None, None),
        ("2024-01-01", "Shopping"): (10.0, a(0.2), None, None),
        ("2024-01-01", None): (10.0, a(0.2), None, None),
        ("2024-02-01", "Groceries"): (20.0, 1.0, a(0.6), a(0.4)),
        ("2024-02-01", "Shopping"): (0.0, 0.0, a(0.2), a(-0.2)),
        ("2024-02-01", None): (0.0, 0.0, a(0.2), a(-0.2)),
        # March has no card spending, so February's categories are not carried into it;
        # April's total is zero, so neither April nor May has a share against it.
        ("2024-04-01", "Travel"): (0.0, None, None, None),
        ("2024-05-01", "Travel"): (5.0, 1.0, None, None),
    }
