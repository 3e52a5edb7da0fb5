"""Sub-categories: a finer label inside each category, taken from the keyword
rule that explains the row's category (for example 'bakery' inside
Groceries).  Rows whose category no rule of that category explains get the
category itself in lower case, and rows without a category get 'uncategorised'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.categorize import _rule_matches, load_rules


def subcategory_expr(rules: list) -> Column:
    """The keyword of the first rule (priority order) of the row's own category
    that matches the row, trimmed and in lower case."""
    expr = None
    for rule in rules:
        hit = (F.col("Category") == F.lit(rule["category"])) & _rule_matches(rule)
        value = F.lit(rule["keyword"].strip().lower())
        expr = F.when(hit, value) if expr is None else expr.when(hit, value)
    return F.lit(None).cast("string") if expr is None else expr


def assign_subcategories(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    general = F.coalesce(F.lower("Category"), F.lit("uncategorised"))
    return ledger.withColumn("sub_category", F.coalesce(subcategory_expr(load_rules(rules)), general))
