"""Batches and changes that a stopped job leaves half done, and deletions."""

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import maintenance
from ledgerflow.plans.ledger import Ledger
from ledgerflow.sources.storage import Storage

ROWS = "txn_id bigint, AccountType string, AccountName string, Category string"


def batch(spark, first, accounts=("Credit Card", "Chequing")):
    return spark.createDataFrame([(first + i, a, "Daily's", "Travel") for i, a in enumerate(accounts)], ROWS)


def ids(ledger):
    return sorted(r.txn_id for r in ledger.table().select("txn_id").collect())


class Stopped(Exception):
    pass


def stop_at_move(monkeypatch, number):
    """Have the job end in place of its n-th move from now on."""
    moves = []
    real = Storage.move

    def move(self, source, target):
        moves.append(target)
        if len(moves) == number:
            raise Stopped
        real(self, source, target)

    monkeypatch.setattr(Storage, "move", move)


def test_an_interrupted_batch_is_invisible_and_its_replay_stores_it_once(spark, monkeypatch):
    ledger = Ledger.in_work_dir(spark).create()
    ledger.append(batch(spark, 1), "first")
    with monkeypatch.context() as stopping:
        stop_at_move(stopping, 1)
        with pytest.raises(Stopped):
            ledger.append(batch(spark, 10), "second")
    assert ids(ledger) == [1, 2]
    assert ledger.append(batch(spark, 10), "second")
    assert not ledger.append(batch(spark, 10), "second")
    assert ids(ledger) == [1, 2, 10, 11]
    assert ids(Ledger(spark, "elsewhere_" + ledger.name, ledger.location).create()) == [1, 2, 10, 11]


@pytest.mark.parametrize("number", range(1, 8))
def test_a_stopped_change_is_undone_or_finished_on_opening(spark, monkeypatch, number):
    ledger = Ledger.in_work_dir(spark).create()
    for i in (1, 3):
        ledger.append(batch(spark, i))
    with monkeypatch.context() as stopping:
        stop_at_move(stopping, number)
        changed = ledger.table().withColumn("Category", F.lit("Shopping"))
        cards = changed.filter("AccountType = 'Credit Card'")
        merged = ledger.table().withColumn("Category", F.when(F.col("AccountType") == "Credit Card", "Shopping").otherwise(F.col("Category")))
        try:
            ledger.rewrite(merged, touched=cards)
            assert number > 6
        except Stopped:
            assert number <= 6
    reopened = Ledger(spark, "again_" + ledger.name, ledger.location).create()
    got = {r.txn_id: r.Category for r in reopened.table().collect()}
    cards_now = "Travel" if number == 1 else "Shopping"
    assert got == {1: cards_now, 2: "Travel", 3: cards_now, 4: "Travel"}


def test_deletion_leaves_other_partitions_as_they_were(spark):
    ledger = Ledger.in_work_dir(spark).create()
    ledger.append(batch(spark, 1), "first")
    ledger.append(batch(spark, 3).withColumn("Category", F.lit(None).cast("string")), "second")
    files = lambda: {r[0]: r[1] for r in ledger.table().select("txn_id", "_metadata.file_path").collect()}
    before = files()
    left = maintenance.delete_transactions(ledger, {"AccountType": "Credit Card", "Category": "Travel"})
    assert sorted(r.txn_id for r in left.collect()) == [2, 3, 4]
    assert files() == {i: before[i] for i in (2, 3, 4)}
    assert maintenance.delete_transactions(ledger, {"Category": "travel"}).count() == 3
    assert maintenance.delete_transactions(ledger, {"AccountName": "Daily's"}).count() == 0  # every row
    ledger.append(batch(spark, 9))
    assert ids(Ledger(spark, "later_" + ledger.name, ledger.location).create()) == [9, 10]
    with pytest.raises(ValueError):
        maintenance.delete_transactions(ledger, {"Acount": "Daily's"})


def test_rows_without_an_account_type_and_odd_commit_ids(spark):
    ledger = Ledger.in_work_dir(spark).create()
    ledger.append(batch(spark, 1, (None, "O'Neill = 100%", "Chequing")))
    assert ids(ledger) == [1, 2, 3]
    ledger.delete(F.col("AccountType").isNull())
    assert ids(ledger) == [2, 3]
    assert {r.AccountType for r in ledger.table().collect()} == {"O'Neill = 100%", "Chequing"}
    with pytest.raises(ValueError):
        ledger.append(batch(spark, 5), "../up")


FILL_SUBCATEGORY = """
import sys
from pyspark.sql import SparkSession, functions as F
from ledgerflow.plans.ledger import Ledger, seed_ledger
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate()
rows = spark.createDataFrame([(1, "Credit Card", "Travel"), (2, "Chequing", "Travel")], "txn_id bigint, AccountType string, Category string")
ledger = seed_ledger(Ledger(spark, "filled", sys.argv[1]), rows)
ledger.add_column("sub_category")
ledger.rewrite(ledger.table().withColumn("sub_category", F.concat(F.lit("kept "), "txn_id")))
"""


def test_added_columns_survive_a_new_session_and_a_correction(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    subprocess.run([sys.executable, "-c", FILL_SUBCATEGORY, f"{folder}/ledger", folder], check=True, cwd=folder, env=os.environ)
    ledger = Ledger(spark, "filled_elsewhere", f"{folder}/ledger").create()
    corrections = spark.createDataFrame([(1, 1, "Shopping")], "correction_id bigint, txn_id bigint, category string")
    maintenance.apply_category_corrections(ledger, corrections.withColumn("corrected_at", F.current_timestamp()))
    assert {(r.txn_id, r.Category, r.sub_category) for r in ledger.table().collect()} == {(1, "Shopping", "kept 1"), (2, "Travel", "kept 2")}
    with pytest.raises(ValueError):
        ledger.rewrite(ledger.table().drop("sub_category"))
