"""The model backend with stand-in models: padded answers, failures, off-list
answers, and one call per distinct prompt.  No network is used."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from ledgerflow.operators.categorize import load_rules, rule_categorize
from ledgerflow.operators.model import KeywordModel, categorize_with_model
from ledgerflow.runtime import new_work_dir
from ledgerflow.sources import tables as T


def test_padded_failing_and_off_list_answers(spark):
    rows = spark.createDataFrame(
        [(1, "2024-11-01", "grocery market", None, "Debit", None), (2, "2024-11-02", "boom shop", "x", "Debit", None),
         (3, "2024-11-03", "pet store", None, "Debit", None)],
        "txn_id long, Date string, Description string, SubDescription string, TransactionType string, Amount decimal(18,2)",
    )

    def factory():
        def model(instruction, prompt):
            if "boom" in prompt:
                raise RuntimeError("boom")
            if "pet" in prompt:
                return "Pets"
            return " Groceries\n"

        return model

    out = {r["txn_id"]: (r["Category"], r["failed"]) for r in categorize_with_model(rows, factory).collect()}
    assert out == {1: ("Groceries", False), 2: ("Error: boom", True), 3: ("Pets", False)}


def test_one_call_per_distinct_prompt(spark):
    calls_dir = new_work_dir(spark, "calls")
    os.makedirs(calls_dir, exist_ok=True)
    # Identical purchases share one prompt.
    rows = spark.createDataFrame(
        [(i, "2024-11-05", "cafe", "Main St", "Debit", None) for i in range(6)] + [(9, "2024-11-06", "cafe", None, "Debit", None)],
        "txn_id long, Date string, Description string, SubDescription string, TransactionType string, Amount decimal(18,2)",
    )

    def factory():
        def model(instruction, prompt):
            with open(os.path.join(calls_dir, uuid.uuid4().hex), "w"):
                pass
            return "Dining and Restaurants"

        return model

    out = categorize_with_model(rows, factory)
    assert out.count() == 7
    out.count()
    assert len(os.listdir(calls_dir)) == 2


def test_client_setup_failure_stops_the_job(spark):
    rows = spark.createDataFrame([(1, "d", "x", None, "Debit", None)],
                                 "txn_id long, Date string, Description string, SubDescription string, TransactionType string, Amount decimal(18,2)")

    def factory():
        raise ValueError("no credentials")

    with pytest.raises(Exception):
        categorize_with_model(rows, factory).count()


def test_keyword_model_agrees_with_rule_backend(spark):
    tables = os.path.join(data_dir(), "sf0.001")
    ledger = T.ledger_rows(spark, tables)
    rules = T.category_rules(spark, tables)
    compiled = load_rules(rules)
    via_model = categorize_with_model(ledger, lambda: KeywordModel(compiled)).select("txn_id", F.col("Category").alias("m"))
    via_rules = rule_categorize(ledger, rules).select("txn_id", F.col("Category").alias("r"))
    differ = via_model.join(via_rules, "txn_id").filter(F.col("m") != F.col("r")).count()
    assert differ == 0
