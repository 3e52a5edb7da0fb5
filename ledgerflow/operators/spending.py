"""What card spending says about merchants: standing costs, and purchases paid back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.months import month_index, parse_iso_date, parse_month
from ledgerflow.functions.text import merchant_key
from ledgerflow.operators.reports import card_debits
from ledgerflow.schema import CREDIT_CARD


def recurring_merchants(ledger: DataFrame, least_months: int = 3) -> DataFrame:
    """Merchants that a card pays month after month, to spot subscriptions.

    One row per unbroken run of at least least_months calendar months with a payment."""
    paid = card_debits(ledger).filter(F.col("Description").isNotNull()).withColumn("month", parse_month(F.col("MonthYear")))
    pair = ["AccountName", "merchant"]
    months = (
        paid.filter(F.col("month").isNotNull())
        .groupBy("AccountName", merchant_key(F.col("Description")).alias("merchant"), "month")
        .agg(F.sum(F.abs("Amount")).cast("decimal(38,2)").alias("total"))
    )
    # Within a run, the month and its place among the pair's months grow together.
    run = month_index(F.col("month")) - F.row_number().over(Window.partitionBy(*pair).orderBy("month"))
    return (
        months.withColumn("run", run)
        .groupBy(*pair, "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).cast("int").alias("months"),
            F.sum("total").cast("decimal(38,2)").alias("total"),
        )
        .filter(F.col("months") >= least_months)
        .drop("run")
    )


def _matched(ledger: DataFrame) -> DataFrame:
    """Card purchases and refunds with `height`: how much of all purchases so far is not
    paid back right after each row; `floor`: the lowest that it gets from there on; and
    `lost`: how much of a refund found no purchase.

    A refund pays back the latest purchases first, so purchases lie on a pile and refunds
    take from its top.  The sums run over blocks of one month first and then within
    blocks, so that a merchant with a large share of all rows is not left to one task."""
    date = parse_iso_date(F.col("Date"))
    merchant = merchant_key(F.col("Description"))
    refund = F.col("TransactionType") == "Credit"
    rows = ledger.filter((F.col("AccountType") == CREDIT_CARD) & F.col("TransactionType").isin("Debit", "Credit")).select(
        "txn_id", "AccountName", merchant.alias("merchant"), date.alias("date"), refund.alias("refund"), F.abs("Amount").cast("decimal(38,2)").alias("size")
    )
    rows = rows.filter(F.col("date").isNotNull() & F.col("size").isNotNull() & (F.col("merchant") != ""))
    rows = rows.withColumns({"step": F.when(F.col("refund"), -F.col("size")).otherwise(F.col("size")), "block": F.trunc("date", "month")})

    pile, order = ["AccountName", "merchant"], ["date", "refund", "txn_id"]
    inside = Window.partitionBy(*pile, "block").orderBy(*order)
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("sum", F.sum("step").over(so_far))
    rows = rows.withColumns({"low": F.min("sum").over(so_far), "next_low": F.min("sum").over(inside.rowsBetween(0, Window.unboundedFollowing))})

    along = Window.partitionBy(*pile).orderBy("block")
    blocks = rows.groupBy(*pile, "block").agg(F.sum("step").alias("total"), F.min("sum").alias("least"))
    zero = F.lit(0).cast("decimal(38,2)")
    blocks = blocks.withColumn("start", F.coalesce(F.sum("total").over(along.rowsBetween(Window.unboundedPreceding, -1)), zero))
    lowest = F.col("start") + F.col("least")
    blocks = blocks.select(
        *pile, "block", "start",
        F.least(zero, F.min(lowest).over(along.rowsBetween(Window.unboundedPreceding, -1))).alias("low_before"),
        F.min(lowest).over(along.rowsBetween(1, Window.unboundedFollowing)).alias("low_after"),
    )
    rows = rows.join(blocks, [*pile, "block"])
    # Refunds beyond the pile are lost: the pile's bottom is the lowest sum so far.
    bottom = F.least("low_before", F.col("start") + F.col("low"))
    floor = F.least(F.col("start") + F.col("next_low"), "low_after")
    before = F.least("low_before", F.col("start") + F.lag("low").over(inside))
    return rows.select(
        "txn_id", "refund", "size",
        (F.col("start") + F.col("sum") - bottom).alias("height"),
        F.greatest(zero, floor - bottom).alias("floor"),
        F.when(F.col("refund"), before - bottom).otherwise(zero).alias("lost"),
    )


def spending_after_refunds(ledger: DataFrame) -> DataFrame:
    """Each card purchase with what refunds of the same account and merchant paid back.

    A refund goes to the latest purchase before it that isn't fully paid back, then to
    older ones.  Rows without an amount, a merchant or a valid date take no part."""
    bought = _matched(ledger).filter(~F.col("refund"))
    left = F.greatest(F.lit(0), F.col("floor") - (F.col("height") - F.col("size")))
    paid = bought.select("txn_id", (F.col("size") - F.least(F.col("size"), left)).alias("back"))
    money = lambda c: c.cast("decimal(18,2)")
    spent, refunded = F.abs("Amount"), F.coalesce("back", F.lit(0))
    return card_debits(ledger).select("txn_id", "Amount").join(paid, "txn_id", "left").select(
        "txn_id", money(spent).alias("spent"), money(refunded).alias("refunded"), money(spent - refunded).alias("net")
    )


def unmatched_refunds(ledger: DataFrame) -> DataFrame:
    """Card refunds that no purchase accounts for, wholly or in part: txn_id and the rest."""
    return _matched(ledger).filter("refund and lost > 0").select("txn_id", F.col("lost").cast("decimal(18,2)").alias("unmatched"))


# -- reference SQL (DuckDB) -------------------------------------------------------------


def _recurring_sql() -> str:
    from ledgerflow.operators.reports import _MERCHANT_SQL, PARSE_MONTH_SQL

    return f"""
WITH names AS ({PARSE_MONTH_SQL}),
months AS (
  SELECT AccountName, {_MERCHANT_SQL} AS merchant, names.month, sum(abs(Amount)) AS total
  FROM ledger_rows JOIN names ON names.label = ledger_rows.MonthYear
  WHERE AccountType = 'Credit Card' AND TransactionType = 'Debit' AND Description IS NOT NULL AND names.month IS NOT NULL
  GROUP BY ALL),
starts AS (
  SELECT *, coalesce(lag(month) OVER pair != month - INTERVAL 1 MONTH, true) AS new FROM months
  WINDOW pair AS (PARTITION BY AccountName, merchant ORDER BY month)),
runs AS (SELECT *, sum(new::INT) OVER (PARTITION BY AccountName, merchant ORDER BY month) AS run FROM starts)
SELECT AccountName, merchant, min(month) AS first_month, max(month) AS last_month, count(*)::INT AS months,
  sum(total)::DECIMAL(38,2) AS total
FROM runs GROUP BY AccountName, merchant, run HAVING count(*) >= 3"""


RECURRING_MERCHANTS_SQL = _recurring_sql()
