"""Jobs that keep the ledger in line with its statements, its labels and users' corrections.
All rows are made up for the test."""

import json
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.answers import AnswerStore
from ledgerflow.operators.model import Calls, categorize_with_model
from ledgerflow.plans import maintenance
from ledgerflow.plans.categories import CategoryList, change_category_list
from ledgerflow.plans.ledger import Ledger, seed_ledger
from ledgerflow.plans.merge import merge_statements_once
from ledgerflow.plans.repair import repair_ledger
from ledgerflow.runtime import new_work_dir
from ledgerflow.schema import NORMALIZED_COLUMNS
from ledgerflow.sources.storage import Storage

FILES = "file_id bigint, folder string, file_name string, byte_length bigint, header array<string>, received_at timestamp"
LINES = "file_id bigint, line_no bigint, fields array<string>"
HEADER = ["Filter", "Date", "Description", "Detail", "Status", "Type", "Amount"]
FIELDS = "txn_id bigint, Date string, Description string, SubDescription string, TransactionType string, Amount decimal(18,2)"
other = lambda rows: rows.withColumn("Category", F.lit("Miscellaneous"))


def statements(spark, exports):
    """exports: {file name: descriptions}, received in this order."""
    files = [(i, "credit_accounts", name, 9, HEADER) for i, name in enumerate(exports, 1)]
    lines = [(i, k, ["May 2024" if k == 1 else "", "2024-05-01", shop, "", "posted", "Debit", "5"]) for i, shops in enumerate(exports.values(), 1) for k, shop in enumerate(shops, 1)]
    files = spark.createDataFrame(files, FILES.removesuffix(", received_at timestamp")).withColumn("received_at", F.timestamp_seconds("file_id"))
    return files, spark.createDataFrame(lines, LINES)


def test_exports_of_one_statement_merge_and_loading_again_adds_nothing(spark):
    exports = {"A_1.csv": ["cafe", "cafe", "bus"], "A_1 (1).csv": ["cafe", "cafe", "cafe", "bus"], "A_2.csv": ["cafe"], "A_1 (x).csv": ["bus"]}
    ledger = Ledger.in_work_dir(spark)
    first = statements(spark, dict(list(exports.items())[:1]))
    assert merge_statements_once(ledger, *first).count() == 3
    for _ in range(2):
        found = merge_statements_once(ledger, *statements(spark, exports), other)
        assert sorted((r.file_id, r.line_no, r.occurrence) for r in found.collect()) == [(1, 1, 1), (1, 2, 2), (1, 3, 1), (2, 3, 3), (3, 1, 1), (4, 1, 1)]


def test_repair_adds_missing_and_removes_surplus_rows(spark):
    files, lines = statements(spark, {"A_1.csv": ["cafe", "cafe", "bus", "inn"], "B_1.csv": ["zoo"]})
    rows = [("cafe", "A"), ("cafe", "A"), ("cafe", "A"), ("bus", "A"), ("unknown", "A"), ("kept", "Z")]
    stored = spark.createDataFrame(rows, "Description string, AccountName string").withColumns(
        {"MonthYear": F.lit("May 2024"), "Date": F.lit("2024-05-01"), "SubDescription": F.lit(None).cast("string"), "TransactionType": F.lit("Debit"),
         "Amount": F.lit(5), "AccountType": F.lit("Credit Card"), "Category": F.lit("Travel")})
    ledger = seed_ledger(Ledger.in_work_dir(spark), stored)
    report = {r.AccountName: (r.expected, r.stored, r.missing, r.extra) for r in repair_ledger(ledger, files, lines, other).collect()}
    assert report == {"A": (4, 5, 1, 2), "B": (1, 0, 1, 0)}
    now = sorted((r.AccountName, r.Description, r.Category) for r in ledger.table().collect())
    assert now == [("A", "bus", "Travel"), ("A", "cafe", "Travel"), ("A", "cafe", "Travel"), ("A", "inn", "Miscellaneous"), ("B", "zoo", "Miscellaneous"), ("Z", "kept", "Travel")]
    again = repair_ledger(ledger, files, lines, other)
    assert again.agg(F.sum("missing"), F.sum("extra")).first() == (0, 0)
    assert set(NORMALIZED_COLUMNS) <= set(ledger.columns)


def test_model_calls_overlap_and_failed_ones_are_repeated(spark):
    calls = new_work_dir(spark, "calls")
    os.makedirs(calls)

    def factory():
        failed = set()

        def model(instruction, prompt):
            start = time.time()
            time.sleep(0.2)
            if prompt not in failed:
                failed.add(prompt)
                raise RuntimeError("busy")
            with open(f"{calls}/{uuid.uuid4().hex}", "w") as f:
                json.dump([start, time.time()], f)
            return "Travel"

        return model

    rows = spark.createDataFrame([(i, "d", f"shop {i % 12}", None, "Debit", None) for i in range(24)], FIELDS).coalesce(1)
    out = categorize_with_model(rows, factory, calls=Calls(at_a_time=6, pause_seconds=0.01)).collect()
    assert {r.Category for r in out} == {"Travel"} and len(out) == 24
    spans = [json.load(open(f"{calls}/{name}")) for name in os.listdir(calls)]
    assert len(spans) == 12  # each prompt succeeds once
    assert any(a < c < b for a, b in spans for c, _ in spans)


def test_stored_answers_are_used_again(spark):
    store = AnswerStore(spark, new_work_dir(spark, "answers"))
    asked = new_work_dir(spark, "asked")
    os.makedirs(asked)

    def factory(works):
        def model(instruction, prompt):
            open(f"{asked}/{uuid.uuid4().hex}", "w").close()
            if "inn" in prompt and not works:
                raise RuntimeError("down")
            return " Travel\n"

        return lambda: model

    rows = spark.createDataFrame([(i, "d", shop, None, "Debit", None) for i, shop in enumerate(["cafe", "cafe", "inn"])], FIELDS)
    run = lambda works: [r.Category for r in store.categorize(rows, factory(works), calls=Calls(attempts=1)).orderBy("txn_id").collect()]
    assert run(False) == ["Travel", "Travel", None] and len(os.listdir(asked)) == 2
    assert run(True) == ["Travel"] * 3 and len(os.listdir(asked)) == 3
    assert run(True) == ["Travel"] * 3 and len(os.listdir(asked)) == 3


LEDGER = "txn_id bigint, AccountType string, Description string, Category string"


def test_a_changed_category_list_reaches_prompt_and_ledger(spark):
    rows = [(1, "Chequing", "a", "Groceries"), (2, "Chequing", "b", "groceries"), (3, "Credit Card", "c", "Travel"), (4, "Credit Card", "d", None)]
    ledger = seed_ledger(Ledger.in_work_dir(spark), spark.createDataFrame(rows, LEDGER))
    path = f"{new_work_dir(spark, 'config')}/categories.json"
    Storage(spark, path).write_new(path, '{"labels": ["Food", "Travel"], "successors": {"Groceries": "Food"}}')
    categories = CategoryList.read(spark, path)
    assert categories.instruction.endswith("Food\nTravel")
    for _ in range(2):
        got = {r.txn_id: (r.Category, r.on_list) for r in change_category_list(ledger, categories).collect()}
        assert got == {1: ("Food", True), 2: ("groceries", False), 3: ("Travel", True), 4: (None, False)}
    with pytest.raises(ValueError):
        CategoryList(("Food",), {"Food": "Travel"})


def test_corrections_spread_to_the_merchant_once(spark):
    rows = [(1, "Chequing", "Big  Cafe", "Travel"), (2, "Credit Card", " big cafe", None), (3, "Credit Card", " ", "Travel"), (4, "Chequing", None, "Travel")]
    ledger = seed_ledger(Ledger.in_work_dir(spark), spark.createDataFrame(rows, LEDGER))
    corrections = spark.createDataFrame([(1, 1, " shopping "), (2, 3, "Pets"), (3, 99, "Travel")], "correction_id bigint, txn_id bigint, category string")
    corrections = corrections.withColumn("corrected_at", F.timestamp_seconds("correction_id"))
    want = {1: ("Shopping", "own"), 2: ("Shopping", "merchant"), 3: ("Pets", "own"), 4: ("Travel", "stored")}
    for _ in range(2):
        assert {r.txn_id: (r.Category, r.source) for r in maintenance.spread_corrections(ledger, corrections).collect()} == want
        assert {r.txn_id: r.Category for r in ledger.table().collect()} == {i: c for i, (c, _) in want.items()}
