"""The command line runs a job and ingests a landing folder."""

import os

from datasets import data_dir
from ledgerflow.__main__ import main
from ledgerflow.runtime import new_work_dir
from test_landing_golden import STATEMENTS, write_landing


def test_run_job_to_parquet(spark):
    out = new_work_dir(spark, "cli-out")
    assert main(["run", "monthly_expense_series", "--tables", os.path.join(data_dir(), "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_ingest_landing_with_rules(spark):
    landing = write_landing(STATEMENTS)
    rules = os.path.join(data_dir(), "sf0.001", "category_rules.parquet")
    location = new_work_dir(spark, "cli-ledger")
    assert main(["ingest", "--landing", landing, "--rules", rules, "--ledger", "cli_ledger", "--location", location]) == 0
    ledger = spark.table("cli_ledger")
    assert ledger.count() == 11
    assert ledger.filter("Category IS NULL").count() == 0
