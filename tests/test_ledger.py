"""Ledger table round trips: appends keep duplicates, schema evolution, merges."""

import os

from pyspark.sql import functions as F

from datasets import data_dir
from ledgerflow.operators.categorize import apply_category_corrections as merged_view
from ledgerflow.plans import maintenance
from ledgerflow.plans.ledger import Ledger, seed_ledger
from ledgerflow.schema import LEDGER_COLUMNS
from ledgerflow.sources import tables as T


def tables():
    return os.path.join(data_dir(), "sf0.001")


def seeded(spark, drop_id=False):
    rows = T.ledger_rows(spark, tables())
    return seed_ledger(Ledger.in_work_dir(spark), rows.drop("txn_id") if drop_id else rows)


def test_round_trip_keeps_rows_duplicates_and_column_order(spark):
    ledger = seeded(spark)
    source = T.ledger_rows(spark, tables()).select("txn_id", *LEDGER_COLUMNS)
    scanned = ledger.scan()
    assert scanned.columns == ["txn_id", *LEDGER_COLUMNS]
    assert scanned.exceptAll(source).count() == 0 and source.exceptAll(scanned).count() == 0


def test_append_keeps_every_duplicate(spark):
    ledger = seeded(spark, drop_id=True)
    start = ledger.scan().count()
    batch = T.ledger_rows(spark, tables()).filter(F.col("txn_id") % 2 == 1).select(*LEDGER_COLUMNS)
    after = maintenance.append_transactions(ledger, batch)
    assert after.count() == start + batch.count()
    again = maintenance.append_transactions(ledger, batch)
    assert again.count() == start + 2 * batch.count()


def test_add_subcategory_column_is_idempotent_and_appends_still_work(spark):
    ledger = seeded(spark)
    before = ledger.scan()
    rows_before = before.count()
    out = maintenance.add_subcategory_column(ledger)
    assert out.columns == ["txn_id", *LEDGER_COLUMNS, "sub_category"]
    assert out.filter(F.col("sub_category").isNotNull()).count() == 0
    assert out.drop("sub_category").exceptAll(before).count() == 0
    maintenance.add_subcategory_column(ledger)
    nine = T.ledger_rows(spark, tables()).limit(3).select(*LEDGER_COLUMNS)
    ledger.append(nine)
    ten = nine.withColumn("sub_category", F.lit("bakery"))
    ledger.append(ten)
    table = ledger.table()
    assert table.count() == rows_before + 6
    assert table.filter(F.col("sub_category") == "bakery").count() == 3


def test_corrections_merge_is_idempotent(spark):
    ledger = seeded(spark)
    corrections = T.category_corrections(spark, tables())
    first = maintenance.apply_category_corrections(ledger, corrections)
    expected = merged_view(T.ledger_rows(spark, tables()), corrections).select("txn_id", "Category", "corrected")
    assert first.exceptAll(expected).count() == 0
    after_once = ledger.scan().select("txn_id", "Category")
    maintenance.apply_category_corrections(ledger, corrections)
    after_twice = ledger.scan().select("txn_id", "Category")
    assert after_once.exceptAll(after_twice).count() == 0
    assert ledger.scan().count() == T.ledger_rows(spark, tables()).count()


def test_recategorize_only_touches_failed_rows(spark):
    ledger = seeded(spark)
    out = maintenance.recategorize_failed(ledger, T.category_rules(spark, tables()))
    source = T.ledger_rows(spark, tables()).select("txn_id", F.col("Category").alias("old"))
    joined = out.join(source, "txn_id")
    kept = joined.filter(~F.col("redone"))
    assert kept.filter(~F.col("Category").eqNullSafe(F.col("old"))).count() == 0
    from ledgerflow.schema import LABELS

    assert joined.filter(F.col("redone") & ~F.col("Category").isin(*LABELS)).count() == 0
    assert ledger.scan().count() == source.count()
