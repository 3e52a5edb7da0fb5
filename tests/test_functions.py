"""Column expressions on small rows built here, including odd ones."""

import datetime
import decimal

from pyspark.sql import functions as F

from ledgerflow.functions.files import account_name, account_type, is_csv_name
from ledgerflow.functions.money import amount_text, is_plain_number, parse_amount
from ledgerflow.functions.months import month_label, parse_iso_date, parse_month
from ledgerflow.functions.text import canonical_label, merchant_key, null_if_token, period_label, strip_space


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_month(spark):
    labels = ["November 2024", "november 2024", "NOVEMBER 2024", "November  2024", "Nov 2024",
              " November 2024", "November 2024 ", "Last 30 days", "Smarch 2024", "May 0000", None]
    got = one_col(spark, labels, parse_month)
    nov = datetime.date(2024, 11, 1)
    assert got == [nov, nov, nov, nov, None, None, None, None, None, None, None]


def test_parse_iso_date(spark):
    got = one_col(spark, ["2024-02-29", "2023-02-29", "2024-1-05", "11/05/2024", "", None], parse_iso_date)
    assert got == [datetime.date(2024, 2, 29), None, None, None, None, None]


def test_strip_space_keeps_inner_text(spark):
    # Replies padded with tabs, line breaks, no-break and ideographic spaces.
    values = [" Groceries\n", "\tTravel　", " Dining and Restaurants.\r\n", "   ", "a  b"]
    assert one_col(spark, values, strip_space) == ["Groceries", "Travel", "Dining and Restaurants.", "", "a  b"]


def test_merchant_key(spark):
    values = ["  Corner  Store ", "CORNER STORE", "corner\tstore"]
    assert one_col(spark, values, merchant_key) == ["corner store"] * 3


def test_null_tokens(spark):
    values = ["", "NA", "N/A", "NaN", "#N/A N/A", " N/A", "n/a ", "0", None]
    assert one_col(spark, values, null_if_token) == [None, None, None, None, None, " N/A", "n/a ", "0", None]


def test_amounts(spark):
    values = ["1,234.50", "$12.00", "(12.00)", "1300", "1.005", "-1.005", " 4.20 ", "+3", "12.", ".5", "1e3", None]
    assert one_col(spark, values, is_plain_number) == [False, False, False, True, True, True, True, True, False, False, False, None]
    parsed = one_col(spark, values, parse_amount)
    D = decimal.Decimal
    assert parsed == [None, None, None, D("1300.00"), D("1.01"), D("-1.01"), D("4.20"), D("3.00"), None, None, None, None]


def test_amount_text(spark):
    df = spark.createDataFrame([(decimal.Decimal("-1300"),), (decimal.Decimal("0.5"),)], "v decimal(18,2)")
    assert [r[0] for r in df.select(amount_text(F.col("v"))).collect()] == ["-1300.00", "0.50"]


def test_period_label(spark):
    values = ["November 2024, All transactions", " November 2024,x", "December 2024", "", None]
    assert one_col(spark, values, period_label) == ["November 2024", " November 2024", "December 2024", "", None]


def test_account_name_and_type(spark):
    names = ["Cash_2_Back_1001_010125.csv", "_5886_010525.csv", "My Card+%_1.csv", "plain.csv", "Carte_Crédit_0000001004_090122.csv"]
    assert one_col(spark, names, account_name) == ["Cash", "", "My Card+%", None, "Carte_Crédit"]
    paths = ["credit_accounts/debit_accounts_1.csv", "debit_accounts/A_1.csv", "credit_accounts/A_1.csv"]
    assert one_col(spark, paths, account_type) == ["Chequing", "Chequing", "Credit Card"]
    assert one_col(spark, ["a.csv", "a.CSV", "a.csv.bak", "a.txt"], is_csv_name) == [True, False, False, False]


def test_canonical_label(spark):
    values = ["groceries", "INCOME OR SALARY", "Pets", "Travel"]
    assert one_col(spark, values, canonical_label) == ["Groceries", "Income or Salary", "Pets", "Travel"]


def test_loose_month_labels(spark):
    want = {" nov\u00a0 2024 ": "November 2024", "MAY 2023": "May 2023", "december 1999": "December 1999", "sept 2024": None,
            "": None, "Last 30 days": None, "Nov 24": None, "November, 2024": None, None: None}
    rows = spark.createDataFrame([(k,) for k in want], "label string").select("label", month_label(F.col("label")).alias("m")).collect()
    assert {r.label: r.m for r in rows} == want
