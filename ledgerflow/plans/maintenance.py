"""Jobs that change a ledger table: appends, schema evolution, category merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.months import month_label, month_name, parse_iso_date
from ledgerflow.operators import categorize
from ledgerflow.operators import corrections as corrected
from ledgerflow.operators.subcategory import assign_subcategories
from ledgerflow.plans.ledger import PARTITIONS, Ledger
from ledgerflow.runtime import new_work_dir
from ledgerflow.schema import FALLBACK_LABEL, LEDGER_COLUMNS

SUB_CATEGORY = "sub_category"


def append_transactions(ledger: Ledger, batch: DataFrame) -> DataFrame:
    """Append a batch of categorised rows in one commit, keeping every
    duplicate; returns the ledger after the append in ledger column order."""
    ledger.append(batch)
    return ledger.table().select(*LEDGER_COLUMNS)


def add_subcategory_column(ledger: Ledger) -> DataFrame:
    """Add a nullable sub_category column in place.  Running it again changes
    nothing.  Nine-column appends keep working and store null there."""
    ledger.add_column(SUB_CATEGORY, "STRING")
    return ledger.table().select("txn_id", *LEDGER_COLUMNS, SUB_CATEGORY)


def _changed(ledger: Ledger, merged: DataFrame, column: str, told: str) -> DataFrame:
    """Store merged, the ledger's rows with new values in a column and the old ones as
    _stored.  Returns txn_id, the column, and the column `told` for every row.

    That report is written before the rows themselves change, and says which partitions
    have to be rewritten."""
    path = new_work_dir(ledger.spark, "changes")
    differs = ~F.col(column).eqNullSafe(F.col("_stored"))
    merged.select("txn_id", column, told, differs.alias("_differs"), *PARTITIONS).write.parquet(path)
    report = ledger.spark.read.parquet(path)
    ledger.rewrite(merged.drop("_stored"), touched=report.filter("_differs"))
    return report.select("txn_id", column, told)


def apply_category_corrections(ledger: Ledger, corrections: DataFrame) -> DataFrame:
    """Merge users' corrections into the ledger (latest correction per row wins);
    applying the same corrections twice is a no-op.  Only partitions with a row
    whose category changes are rewritten."""
    before = ledger.table().withColumn("_stored", F.col("Category"))
    merged = categorize.apply_category_corrections(before, corrections)
    return _changed(ledger, merged, "Category", "corrected")


def spread_corrections(ledger: Ledger, corrections: DataFrame) -> DataFrame:
    """Give rows that were never corrected the latest correction of their merchant, and
    store the result; repeating it with the same corrections changes nothing."""
    merged = corrected.spread_corrections(ledger.table().withColumn("_stored", F.col("Category")), corrections)
    return _changed(ledger, merged, "Category", "source")


def repair_month_labels(ledger: Ledger) -> DataFrame:
    """Write every month label as in 'November 2024'.

    Labels that name no month get that of the transaction date; source tells where each
    row's label came from: 'label', 'date', or 'none' where it stays as stored."""
    own = month_label(F.col("MonthYear"))
    date = parse_iso_date(F.col("Date"))
    dated = F.concat(month_name(F.month(date)), F.lit(" "), F.substring("Date", 1, 4))
    source = F.when(own.isNotNull(), "label").when(dated.isNotNull(), "date").otherwise("none")
    merged = ledger.table().withColumns({"_stored": F.col("MonthYear"), "source": source, "MonthYear": F.coalesce(own, dated, "MonthYear")})
    return _changed(ledger, merged, "MonthYear", "source")


def recategorize_failed(ledger: Ledger, rules: DataFrame) -> DataFrame:
    """Re-categorise rows whose category failed, is missing or is off the list,
    with the keyword-rule backend, and merge the new labels into the table."""
    compiled = categorize.load_rules(rules)
    redo = categorize.needs_recategorizing(F.col("Category"))
    new_label = categorize.rule_match(compiled, "category", FALLBACK_LABEL)
    merged = (
        ledger.table()
        .withColumns({"redone": redo, "_stored": F.col("Category")})
        .withColumn("Category", F.when(F.col("redone"), new_label).otherwise(F.col("Category")))
    )
    return _changed(ledger, merged, "Category", "redone")


def backfill_subcategory(ledger: Ledger, rules: DataFrame) -> DataFrame:
    """Give every stored transaction a sub-category and backfill history: the
    column is added if absent, then every row is rewritten with its value."""
    ledger.add_column(SUB_CATEGORY, "STRING")
    ledger.rewrite(assign_subcategories(ledger.table().drop(SUB_CATEGORY), rules))
    return ledger.table().select("txn_id", "Category", SUB_CATEGORY)


def delete_transactions(ledger: Ledger, values: dict) -> DataFrame:
    """Delete the rows that equal every given value ({column: value}) exactly.

    Case and spaces matter, and null equals no value.  Repeating it deletes nothing
    more.  Returns the ledger that remains."""
    unknown = [c for c in values if c not in ledger.columns]
    if unknown or not values:
        raise ValueError(f"name at least one column, and only ledger columns; unknown: {unknown}")
    match = F.lit(True)
    for column, value in values.items():
        match &= F.col(column) == F.lit(value)
    ledger.delete(match)
    return ledger.scan()
