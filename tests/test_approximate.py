"""Approximate reports stay within their stated error of the exact answer."""

import math
import os

from pyspark.sql import functions as F

from datasets import data_dir
from ledgerflow.functions.months import parse_month
from ledgerflow.functions.text import merchant_key
from ledgerflow.operators.reports import (
    approx_amount_quantiles_by_category,
    approx_distinct_merchants_by_month,
    card_debits,
)
from ledgerflow.sources import tables as T


def test_distinct_merchants_within_five_percent_and_exact_when_small(spark):
    ledger = T.ledger_rows(spark, os.path.join(data_dir(), "sf0.01"))
    got = {r["month"]: r["merchants"] for r in approx_distinct_merchants_by_month(ledger).collect()}
    rows = card_debits(ledger).filter(F.col("Description").isNotNull())
    rows = rows.select(parse_month(F.col("MonthYear")).alias("month"), merchant_key(F.col("Description")).alias("m"))
    exact = {
        r["month"]: r["n"]
        for r in rows.filter(F.col("month").isNotNull()).groupBy("month").agg(F.count_distinct("m").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n < 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark):
    ledger = T.ledger_rows(spark, os.path.join(data_dir(), "sf0.01"))
    got = {r["Category"]: r for r in approx_amount_quantiles_by_category(ledger).collect()}
    rows = card_debits(ledger).filter(F.col("Amount").isNotNull() & F.col("Category").isNotNull())
    values = {}
    for r in rows.select("Category", F.abs("Amount").cast("double").alias("v")).collect():
        values.setdefault(r["Category"], []).append(r["v"])
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cat]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[cat][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)
