"""Spending reports over the ledger.

Spending means card debits: rows whose AccountType is exactly 'Credit Card'
and TransactionType exactly 'Debit'.  Both equalities reach the Parquet scan
as pushed filters.  Totals sum magnitudes exactly as decimals and report
double only at the end.  Per-month rankings use a row_number filter, which
Spark turns into a partial group limit before the shuffle, so only the top
rows of each task travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.months import month_index, parse_iso_date, parse_month
from ledgerflow.functions.text import merchant_key
from ledgerflow.schema import CREDIT_CARD, LEDGER_COLUMNS

DEBIT = "Debit"
CREDIT = "Credit"


def card_debits(ledger: DataFrame) -> DataFrame:
    return ledger.filter((F.col("AccountType") == CREDIT_CARD) & (F.col("TransactionType") == DEBIT))


def absolute_amount(ledger: DataFrame) -> DataFrame:
    return ledger.select("txn_id", F.abs("Amount").alias("magnitude"))


def scan_transactions(ledger: DataFrame) -> DataFrame:
    """Every ledger row, repeats included, in the ledger's column order."""
    return ledger.select("txn_id", *LEDGER_COLUMNS)


def monthly_expense(ledger: DataFrame) -> DataFrame:
    """Card-debit spending per raw statement label (null is a label)."""
    return (
        card_debits(ledger)
        .groupBy("MonthYear")
        .agg(F.sum(F.abs("Amount")).cast("double").alias("Total_Expense"))
    )


def parse_month_labels(ledger: DataFrame) -> DataFrame:
    """Each distinct MonthYear text with the month it names and whether it parsed."""
    labels = ledger.select(F.col("MonthYear").alias("label")).distinct()
    month = parse_month(F.col("label"))
    return labels.select("label", month.alias("month"), (F.col("label").isNull() | month.isNotNull()).alias("ok"))


def month_label_check(ledger: DataFrame) -> DataFrame:
    """Statement labels that do not name a month, with row and card-debit counts."""
    is_debit = (F.col("AccountType") == CREDIT_CARD) & (F.col("TransactionType") == DEBIT)
    per_label = ledger.filter(F.col("MonthYear").isNotNull()).groupBy(F.col("MonthYear").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(is_debit, F.lit(False))).alias("card_debits")
    )
    return per_label.filter(parse_month(F.col("label")).isNull())


def months_in_order(totals: DataFrame) -> DataFrame:
    """Totals per label ordered by the month they name; null label last.
    Unparsable labels are left out.  The input is one row per label, so the
    single ordering window runs over a small aggregate."""
    dated = totals.select(
        F.col("MonthYear").alias("label"), parse_month(F.col("MonthYear")).alias("MonthYear"), "Total_Expense"
    ).filter(F.col("label").isNull() | F.col("MonthYear").isNotNull())
    order = Window.orderBy(F.asc_nulls_last("MonthYear"), F.asc_nulls_last("label"))
    return dated.withColumn("position", F.row_number().over(order).cast("int"))


def unparsable_labels(totals: DataFrame) -> DataFrame:
    return totals.filter(F.col("MonthYear").isNotNull() & parse_month(F.col("MonthYear")).isNull())


def monthly_expense_series(ledger: DataFrame) -> DataFrame:
    """Chart-ready series: one row per label that names a month (and the null
    label), with its first day and 1-based position in date order."""
    return months_in_order(monthly_expense(ledger))


def _dated_card_debits(ledger: DataFrame) -> DataFrame:
    return card_debits(ledger).withColumn("month", parse_month(F.col("MonthYear"))).filter(F.col("month").isNotNull())


def monthly_spend_by(ledger: DataFrame, key: str) -> DataFrame:
    return (
        _dated_card_debits(ledger)
        .groupBy("month", key)
        .agg(F.sum(F.abs("Amount")).cast("double").alias("total"), F.count(F.lit(1)).alias("txns"))
    )


def monthly_spend_by_category(ledger: DataFrame) -> DataFrame:
    return monthly_spend_by(ledger, "Category")


def monthly_spend_by_account(ledger: DataFrame) -> DataFrame:
    return monthly_spend_by(ledger, "AccountName")


def account_spend_share(ledger: DataFrame) -> DataFrame:
    """Each card account's share of the month's card spending."""
    per_account = monthly_spend_by_account(ledger).filter(F.col("total").isNotNull())
    month_total = per_account.groupBy("month").agg(F.sum("total").alias("month_total"))
    return per_account.join(month_total, "month").select(
        "month",
        "AccountName",
        F.when(F.col("month_total") != 0, F.col("total") / F.col("month_total")).alias("share"),
    )


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """Card-debit spending per calendar month, with a month counter for neighbours."""
    return (
        _dated_card_debits(ledger)
        .groupBy("month")
        .agg(F.sum(F.abs("Amount")).cast("double").alias("total"))
        .withColumn("m", month_index(F.col("month")))
    )


def rolling_expense_3m(ledger: DataFrame) -> DataFrame:
    """Mean of the month's total and those of the two calendar months before it
    that have data; absent months are skipped, not counted as zero."""
    totals = monthly_totals(ledger)
    # Each month's total is offered to itself and the next two months, so the
    # trailing frame is an equi-join on the month counter.
    offered = totals.select(
        F.explode(F.array("m", F.col("m") + 1, F.col("m") + 2)).alias("m"), F.col("total").alias("pt")
    )
    joined = totals.join(offered, "m")
    return joined.groupBy("month", "total").agg(
        F.avg("pt").alias("avg_3m"), F.count("pt").cast("int").alias("months_used")
    )


def month_over_month_expense(ledger: DataFrame) -> DataFrame:
    totals = monthly_totals(ledger)
    prev = totals.select((F.col("m") + 1).alias("m"), F.col("total").alias("previous"))
    j = totals.join(prev, "m", "left")
    change = F.col("total") - F.col("previous")
    return j.select(
        "month",
        "total",
        "previous",
        change.alias("change"),
        F.when(F.col("previous") != 0, change / F.col("previous")).alias("pct"),
    )


def top_merchants_by_month(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k merchants with the most card spending in each month."""
    rows = _dated_card_debits(ledger).filter(F.col("Description").isNotNull() & F.col("Amount").isNotNull())
    per_merchant = rows.groupBy("month", merchant_key(F.col("Description")).alias("merchant")).agg(
        F.sum(F.abs("Amount")).cast("decimal(38,2)").alias("total"), F.count(F.lit(1)).alias("txns")
    )
    order = Window.partitionBy("month").orderBy(F.desc("total"), F.asc("merchant"))
    ranked = per_merchant.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int").alias("rank"), "merchant", "total", "txns"
    )


def largest_debits_per_month(ledger: DataFrame, k: int = 5) -> DataFrame:
    """The k largest card debits of each month by magnitude, ties by txn_id."""
    rows = _dated_card_debits(ledger).filter(F.col("Amount").isNotNull())
    rows = rows.select("month", "txn_id", "Description", F.abs("Amount").alias("magnitude"))
    order = Window.partitionBy("month").orderBy(F.desc("magnitude"), F.asc("txn_id"))
    ranked = rows.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int").alias("rank"), "txn_id", "Description", "magnitude"
    )


def refunds_by_month(ledger: DataFrame) -> DataFrame:
    """Card credits per statement month: the refunds spending totals leave out."""
    rows = ledger.filter((F.col("AccountType") == CREDIT_CARD) & (F.col("TransactionType") == CREDIT))
    rows = rows.withColumn("month", parse_month(F.col("MonthYear"))).filter(F.col("month").isNotNull())
    return rows.groupBy("month").agg(
        F.sum(F.abs("Amount")).cast("double").alias("refunds"), F.count(F.lit(1)).alias("txns")
    )


def spend_by_weekday(ledger: DataFrame) -> DataFrame:
    """Card spending by day of week of the transaction date, 1 = Monday."""
    rows = card_debits(ledger).withColumn("d", parse_iso_date(F.col("Date")))
    rows = rows.filter(F.col("d").isNotNull() & F.col("Amount").isNotNull())
    return rows.groupBy((F.weekday("d") + 1).cast("int").alias("weekday")).agg(
        F.sum(F.abs("Amount")).cast("decimal(38,2)").alias("total"), F.count(F.lit(1)).alias("txns")
    )


def net_flow_by_account_month(ledger: DataFrame) -> DataFrame:
    """Money in and out per account and month, exact; other types count in neither."""
    rows = ledger.withColumn("month", parse_month(F.col("MonthYear"))).filter(F.col("month").isNotNull())
    mag = F.abs("Amount")
    return rows.groupBy("month", "AccountType", "AccountName").agg(
        F.sum(F.when(F.col("TransactionType") == DEBIT, mag)).cast("decimal(38,2)").alias("debits"),
        F.sum(F.when(F.col("TransactionType") == CREDIT, mag)).cast("decimal(38,2)").alias("credits"),
        F.count(F.lit(1)).alias("rows"),
    )


def late_transactions(ledger: DataFrame) -> DataFrame:
    """Rows whose transaction date falls outside the month of their statement label."""
    rows = ledger.select(
        "txn_id", parse_month(F.col("MonthYear")).alias("month"), parse_iso_date(F.col("Date")).alias("txn_date")
    ).filter(F.col("month").isNotNull() & F.col("txn_date").isNotNull())
    outside = F.trunc("txn_date", "month") != F.col("month")
    return rows.filter(outside).select(
        "txn_id", "month", "txn_date", F.datediff("month", "txn_date").cast("int").alias("days_before")
    )


def approx_amount_quantiles_by_category(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of card debit size per category;
    a sketch per group, merged across tasks, so no group is gathered."""
    rows = card_debits(ledger).filter(F.col("Amount").isNotNull() & F.col("Category").isNotNull())
    mag = F.abs("Amount").cast("double")
    return rows.groupBy("Category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(mag, 0.5, accuracy).alias("p50"),
        F.percentile_approx(mag, 0.9, accuracy).alias("p90"),
    )


def approx_distinct_merchants_by_month(ledger: DataFrame) -> DataFrame:
    """Distinct merchants with card spending per month, counted over the distinct
    (month, merchant) pairs."""
    rows = _dated_card_debits(ledger).filter(F.col("Description").isNotNull())
    pairs = rows.select("month", merchant_key(F.col("Description")).alias("merchant")).distinct()
    return pairs.groupBy("month").agg(F.count("merchant").alias("merchants"))


def category_drift_by_month(ledger: DataFrame) -> DataFrame:
    """Each category's share of the month's card spending next to its share in
    the calendar month before, to spot a categoriser that drifts.

    A row exists for every month with card spending and every category (null
    included) spent on in that month or the month before; a category absent
    from one of the two months has share 0 there.  previous_share is null when
    the month before has no card spending.  Every debit counts once for its own
    month and once, as the previous total, for the next month, so one scan and
    one aggregate give both; the month totals reuse that aggregate's shuffle."""
    rows = _dated_card_debits(ledger).filter(F.col("Amount").isNotNull())
    mag = F.abs("Amount")
    none = F.lit(None).cast(rows.schema["Amount"].dataType)
    both_months = F.array(
        F.struct(F.col("month").alias("month"), mag.alias("total"), none.alias("prev_total")),
        F.struct(F.add_months("month", 1).alias("month"), none.alias("total"), mag.alias("prev_total")),
    )
    pairs = rows.select("Category", F.inline(both_months))
    both = pairs.groupBy("month", "Category").agg(F.sum("total").alias("total"), F.sum("prev_total").alias("prev_total"))
    months = both.groupBy("month").agg(
        F.sum("total").alias("month_total"), F.sum("prev_total").alias("prev_month_total")
    )
    # A month with no card debits of its own has a null total and is left out.
    # At most one row per calendar month remains, so it broadcasts.
    months = months.filter(F.col("month_total").isNotNull())
    joined = both.join(F.broadcast(months), "month")
    total = F.coalesce("total", F.lit(0)).cast("double")
    share = F.when(F.col("month_total") != 0, total / F.col("month_total").cast("double"))
    prev = F.coalesce("prev_total", F.lit(0)).cast("double")
    previous_share = F.when(F.col("prev_month_total") != 0, prev / F.col("prev_month_total").cast("double"))
    return joined.select(
        "month",
        "Category",
        total.alias("total"),
        share.alias("share"),
        previous_share.alias("previous_share"),
        (share - previous_share).alias("change"),
    )

# -- reference SQL (DuckDB), an independent statement of the results above --------

_MONTHS_SQL = "['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december']"


def month_sql(label: str) -> str:
    """SQL for the first day of the month a label names, else NULL."""
    rx = "'^([A-Za-z]+) +([0-9]{4})$'"
    idx = f"list_position({_MONTHS_SQL}, lower(regexp_extract({label}, {rx}, 1)))"
    year = f"regexp_extract({label}, {rx}, 2)"
    return f"(CASE WHEN {idx} IS NOT NULL AND {year} NOT IN ('', '0000') THEN make_date(CAST({year} AS INTEGER), {idx}, 1) END)"


def _iso_sql(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"


_CARD_DEBITS = "SELECT * FROM ledger_rows WHERE AccountType = 'Credit Card' AND TransactionType = 'Debit'"
_DATED = f"SELECT *, {month_sql('MonthYear')} AS month FROM ({_CARD_DEBITS}) WHERE {month_sql('MonthYear')} IS NOT NULL"
_WS_SQL = r"[\s\x{0b}\x{85}\p{Z}]"
_MERCHANT_SQL = f"lower(regexp_replace(regexp_replace(Description, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'), '{_WS_SQL}+', ' ', 'g'))"

CARD_DEBITS_SQL = "SELECT txn_id, MonthYear, Date, Description, SubDescription, TransactionType, Amount, AccountType, AccountName, Category FROM ledger_rows WHERE AccountType = 'Credit Card' AND TransactionType = 'Debit'"

SCAN_TRANSACTIONS_SQL = "SELECT txn_id, MonthYear, Date, Description, SubDescription, TransactionType, Amount, AccountType, AccountName, Category FROM ledger_rows"

ABSOLUTE_AMOUNT_SQL = "SELECT txn_id, abs(Amount) AS magnitude FROM ledger_rows"

MONTHLY_EXPENSE_SQL = f"SELECT MonthYear, CAST(sum(abs(Amount)) AS DOUBLE) AS Total_Expense FROM ({_CARD_DEBITS}) GROUP BY MonthYear"

PARSE_MONTH_SQL = f"""
SELECT label, {month_sql('label')} AS month, label IS NULL OR {month_sql('label')} IS NOT NULL AS ok
FROM (SELECT DISTINCT MonthYear AS label FROM ledger_rows)"""

MONTH_LABEL_CHECK_SQL = f"""
SELECT MonthYear AS label, count(*) AS rows,
       count(*) FILTER (WHERE AccountType = 'Credit Card' AND TransactionType = 'Debit') AS card_debits
FROM ledger_rows WHERE MonthYear IS NOT NULL AND {month_sql('MonthYear')} IS NULL GROUP BY MonthYear"""

# position is a rank among equal dates in any order; the reference orders
# ties by label, as the Spark job does.
MONTHS_IN_ORDER_SQL = f"""
SELECT label, MonthYear, Total_Expense,
       CAST(row_number() OVER (ORDER BY MonthYear ASC NULLS LAST, label ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT MonthYear AS label, {month_sql('MonthYear')} AS MonthYear, CAST(sum(abs(Amount)) AS DOUBLE) AS Total_Expense
      FROM ({_CARD_DEBITS}) GROUP BY MonthYear)
WHERE label IS NULL OR MonthYear IS NOT NULL"""

MONTHLY_EXPENSE_SERIES_SQL = MONTHS_IN_ORDER_SQL

MONTHLY_SPEND_BY_CATEGORY_SQL = f"""
SELECT month, Category, CAST(sum(abs(Amount)) AS DOUBLE) AS total, count(*) AS txns FROM ({_DATED}) GROUP BY month, Category"""

MONTHLY_SPEND_BY_ACCOUNT_SQL = f"""
SELECT month, AccountName, CAST(sum(abs(Amount)) AS DOUBLE) AS total, count(*) AS txns FROM ({_DATED}) GROUP BY month, AccountName"""

ACCOUNT_SPEND_SHARE_SQL = f"""
WITH a AS (SELECT month, AccountName, CAST(sum(abs(Amount)) AS DOUBLE) AS total FROM ({_DATED}) GROUP BY 1, 2),
b AS (SELECT * FROM a WHERE total IS NOT NULL)
SELECT month, AccountName,
       CASE WHEN sum(total) OVER (PARTITION BY month) <> 0 THEN total / sum(total) OVER (PARTITION BY month) END AS share
FROM b"""

_TOTALS = f"SELECT month, CAST(sum(abs(Amount)) AS DOUBLE) AS total FROM ({_DATED}) GROUP BY month"

ROLLING_EXPENSE_3M_SQL = f"""
WITH t AS ({_TOTALS})
SELECT a.month, a.total, avg(b.total) AS avg_3m, CAST(count(b.total) AS INTEGER) AS months_used
FROM t a JOIN t b ON b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month
GROUP BY a.month, a.total"""

MONTH_OVER_MONTH_EXPENSE_SQL = f"""
WITH t AS ({_TOTALS})
SELECT a.month, a.total, b.total AS previous, a.total - b.total AS change,
       CASE WHEN b.total <> 0 THEN (a.total - b.total) / b.total END AS pct
FROM t a LEFT JOIN t b ON b.month = a.month - INTERVAL 1 MONTH"""

TOP_MERCHANTS_BY_MONTH_SQL = f"""
WITH m AS (
  SELECT month, {_MERCHANT_SQL} AS merchant, CAST(sum(abs(Amount)) AS DECIMAL(38,2)) AS total, count(*) AS txns
  FROM ({_DATED}) WHERE Description IS NOT NULL AND Amount IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY total DESC, merchant ASC) AS rk FROM m)
SELECT month, CAST(rk AS INTEGER) AS rank, merchant, total, txns FROM r WHERE rk <= 10"""

LARGEST_DEBITS_PER_MONTH_SQL = f"""
WITH r AS (SELECT month, txn_id, Description, abs(Amount) AS magnitude,
                  row_number() OVER (PARTITION BY month ORDER BY abs(Amount) DESC, txn_id ASC) AS rk
           FROM ({_DATED}) WHERE Amount IS NOT NULL)
SELECT month, CAST(rk AS INTEGER) AS rank, txn_id, Description, magnitude FROM r WHERE rk <= 5"""

REFUNDS_BY_MONTH_SQL = f"""
SELECT {month_sql('MonthYear')} AS month, CAST(sum(abs(Amount)) AS DOUBLE) AS refunds, count(*) AS txns
FROM ledger_rows
WHERE AccountType = 'Credit Card' AND TransactionType = 'Credit' AND {month_sql('MonthYear')} IS NOT NULL
GROUP BY 1"""

SPEND_BY_WEEKDAY_SQL = f"""
SELECT CAST(isodow({_iso_sql('Date')}) AS INTEGER) AS weekday, CAST(sum(abs(Amount)) AS DECIMAL(38,2)) AS total, count(*) AS txns
FROM ({_CARD_DEBITS}) WHERE {_iso_sql('Date')} IS NOT NULL AND Amount IS NOT NULL GROUP BY 1"""

NET_FLOW_BY_ACCOUNT_MONTH_SQL = f"""
SELECT {month_sql('MonthYear')} AS month, AccountType, AccountName,
       CAST(sum(abs(Amount)) FILTER (WHERE TransactionType = 'Debit') AS DECIMAL(38,2)) AS debits,
       CAST(sum(abs(Amount)) FILTER (WHERE TransactionType = 'Credit') AS DECIMAL(38,2)) AS credits,
       count(*) AS rows
FROM ledger_rows WHERE {month_sql('MonthYear')} IS NOT NULL GROUP BY 1, 2, 3"""

LATE_TRANSACTIONS_SQL = f"""
WITH r AS (SELECT txn_id, {month_sql('MonthYear')} AS month, {_iso_sql('Date')} AS txn_date FROM ledger_rows)
SELECT txn_id, month, txn_date, CAST(month - txn_date AS INTEGER) AS days_before
FROM r WHERE month IS NOT NULL AND txn_date IS NOT NULL AND date_trunc('month', txn_date) <> month"""

CATEGORY_DRIFT_BY_MONTH_SQL = f"""
WITH per AS (SELECT month, Category, sum(abs(Amount)) AS total FROM ({_DATED}) WHERE Amount IS NOT NULL GROUP BY 1, 2),
mt AS (SELECT month, sum(total) AS month_total FROM per GROUP BY 1),
keys AS (SELECT month, Category FROM per UNION SELECT CAST(month + INTERVAL 1 MONTH AS DATE), Category FROM per),
r AS (
  SELECT k.month, k.Category, CAST(coalesce(c.total, 0) AS DOUBLE) AS total,
         CASE WHEN m.month_total <> 0 THEN CAST(coalesce(c.total, 0) AS DOUBLE) / CAST(m.month_total AS DOUBLE) END AS share,
         CASE WHEN pm.month_total <> 0 THEN CAST(coalesce(p.total, 0) AS DOUBLE) / CAST(pm.month_total AS DOUBLE) END AS previous_share
  FROM keys k
  JOIN mt m ON m.month = k.month
  LEFT JOIN per c ON c.month = k.month AND c.Category IS NOT DISTINCT FROM k.Category
  LEFT JOIN per p ON p.month = CAST(k.month - INTERVAL 1 MONTH AS DATE) AND p.Category IS NOT DISTINCT FROM k.Category
  LEFT JOIN mt pm ON pm.month = CAST(k.month - INTERVAL 1 MONTH AS DATE))
SELECT month, Category, total, share, previous_share, share - previous_share AS change FROM r"""
