"""A ledger that another session opens, and inputs that used to lose data."""

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.money import is_plain_number
from ledgerflow.functions.months import parse_month
from ledgerflow.plans.ledger import Ledger
from ledgerflow.sources.landing import read_landing

WRITER = """
import sys
from pyspark.sql import SparkSession
from ledgerflow.plans.ledger import Ledger, seed_ledger
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate()
rows = spark.createDataFrame([(1, "Credit Card", "Travel"), (2, "Chequing", "Travel")], "txn_id bigint, AccountType string, Category string")
seed_ledger(Ledger(spark, "kept", sys.argv[1]), rows)
"""


@pytest.fixture(scope="module")
def location():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    subprocess.run([sys.executable, "-c", WRITER, f"{folder}/ledger", folder], check=True, cwd=folder, env=os.environ)
    return f"{folder}/ledger"


def test_a_new_session_finds_and_rewrites_all_rows(spark, location):
    ledger = Ledger(spark, "kept_again", location).create()
    assert sorted(r.txn_id for r in ledger.scan().collect()) == [1, 2]
    ledger.rewrite(ledger.table().withColumn("Category", F.when(F.col("txn_id") == 1, "Shopping").otherwise(F.col("Category"))))
    assert {r.txn_id: r.Category for r in ledger.scan().collect()} == {1: "Shopping", 2: "Travel"}


def test_stored_rows_are_not_replaced_by_none(spark, location):
    ledger = Ledger(spark, "kept_third", location).create()
    with pytest.raises(RuntimeError):
        ledger.rewrite(ledger.table().limit(0))
    assert ledger.scan().count() == 2


def test_a_trailing_newline_is_no_month_and_no_amount(spark):
    row = spark.range(1).select(parse_month(F.lit("November 2024\n")).alias("month"), is_plain_number(F.lit("12.00\n")).alias("plain")).first()
    assert row.month is None and row.plain is False


def test_wide_rows_keep_every_cell(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/debit_accounts")
    # Made up for the test: one row of 77 cells.
    with open(f"{root}/debit_accounts/Wide_1.csv", "w") as f:
        f.write("a,b\n" + ",".join(map(str, range(77))) + "\n")
    _, lines = read_landing(spark, root)
    assert lines.first().fields == [str(i) for i in range(77)]
