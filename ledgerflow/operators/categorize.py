"""Categorising transactions: prompt text, model replies, keyword rules, corrections.

The categoriser reads five fields of a line rendered as text.  Model replies
are stripped of white space but not validated; failed calls stay as rows
whose category is 'Error: <message>'.  The keyword-rule backend is an
offline stand-in for the model that compiles to one CASE expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import amount_text
from ledgerflow.functions.text import canonical_label, is_label, strip_space
from ledgerflow.schema import CANONICAL_COLUMNS, ERROR_PREFIX, FALLBACK_LABEL, LABELS


def instruction_for(labels) -> str:
    """The instruction sent with every prompt, naming the labels to choose from."""
    return (
        "You are a financial assistant who categorises bank transactions. "
        "Answer with only the category name for the transaction, chosen from this list:\n" + "\n".join(labels)
    )


INSTRUCTION = instruction_for(LABELS)

PROMPT_PREFIX = "Transaction: "


def text_expr(fields=CANONICAL_COLUMNS) -> Column:
    """The classifier fields as 'Name: value' lines; null values read 'NaN' and
    amounts have exactly two decimals."""
    parts = []
    for c in fields:
        value = amount_text(F.col(c)) if c == "Amount" else F.col(c)
        parts.append(F.concat(F.lit(f"{c}: "), F.coalesce(value, F.lit("NaN"))))
    return F.concat_ws("\n", *parts)


def prompt_expr(fields=CANONICAL_COLUMNS) -> Column:
    """The user message sent to the model: 'Transaction: ' and the field text."""
    return F.concat(F.lit(PROMPT_PREFIX), text_expr(fields))


def transaction_text(fields: DataFrame) -> DataFrame:
    return fields.select("file_id", "line_no", text_expr().alias("text"))


def category_prompt(fields: DataFrame) -> DataFrame:
    """The user message sent to the model for each line."""
    return fields.select("file_id", "line_no", prompt_expr().alias("prompt"))


def distinct_prompts(fields: DataFrame) -> DataFrame:
    """Each distinct prompt once, with the number of lines that share it, so a
    model is called once per prompt instead of once per line."""
    return category_prompt(fields).groupBy("prompt").agg(F.count(F.lit(1)).alias("lines"))


def clean_reply(reply: Column) -> Column:
    """The model's reply with surrounding white space removed, unvalidated."""
    return strip_space(reply)


def reply_category(reply: Column, error: Column) -> Column:
    """Category of one model call: the cleaned reply, or 'Error: <message>'."""
    return F.when(reply.isNotNull(), clean_reply(reply)).otherwise(F.concat(F.lit(ERROR_PREFIX), error))


def clean_category(replies: DataFrame) -> DataFrame:
    cleaned = clean_reply(F.col("reply"))
    return replies.filter(F.col("reply").isNotNull()).select(
        "file_id", "line_no", "replied_at", cleaned.alias("cleaned"), is_label(cleaned).alias("valid")
    )


def category_errors(replies: DataFrame) -> DataFrame:
    return replies.select(
        "file_id",
        "line_no",
        "replied_at",
        reply_category(F.col("reply"), F.col("error")).alias("Category"),
        F.col("reply").isNull().alias("failed"),
    )


def attach_model_replies(replies: DataFrame) -> DataFrame:
    """One category per line from its recorded replies: the latest answer wins;
    ties go to the smallest reply, then the smallest error, nulls last."""
    order = F.struct(
        (-F.unix_micros("replied_at")).alias("t"),
        F.col("reply").isNull().alias("rn"),
        F.col("reply").alias("r"),
        F.col("error").isNull().alias("en"),
        F.col("error").alias("e"),
    )
    winner = replies.groupBy("file_id", "line_no").agg(F.min_by(F.struct("reply", "error"), order).alias("w"))
    return winner.select("file_id", "line_no", reply_category(F.col("w.reply"), F.col("w.error")).alias("Category"))


def with_categories(normalized: DataFrame, replies: DataFrame) -> DataFrame:
    """Attach each line's Category; lines without a reply get null."""
    cats = attach_model_replies(replies)
    return normalized.join(cats, ["file_id", "line_no"], "left")


# -- keyword rules ------------------------------------------------------------------

# Rules compile to one CASE expression evaluated inside generated code; a
# rule table is configuration and is proven to stay below this many rows
# before it is read on the driver.
MAX_RULES = 5000


def load_rules(rules: DataFrame) -> list:
    """The rules in priority order (lowest priority, then lowest rule_id first)."""
    n = rules.limit(MAX_RULES + 1).count()
    if n > MAX_RULES:
        raise ValueError(f"the keyword rule table has more than {MAX_RULES} rules")
    rows = rules.select("rule_id", "priority", "keyword", "field", "category").collect()
    return sorted((r.asDict() for r in rows), key=lambda r: (r["priority"], r["rule_id"]))


def _rule_matches(rule: dict) -> Column:
    field = F.col(rule["field"])
    return F.coalesce(F.lower(field).contains(F.lower(F.lit(rule["keyword"]))), F.lit(False))


def rule_match(rules: list, value: str, default=None) -> Column:
    """The chosen attribute (category or rule_id) of the first matching rule."""
    expr = None
    for rule in rules:
        lit = F.lit(rule[value])
        expr = F.when(_rule_matches(rule), lit) if expr is None else expr.when(_rule_matches(rule), lit)
    fallback = F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def rule_categorize(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Offline categories: the matching keyword rule with the lowest priority, then
    lowest rule_id; Miscellaneous when none matches."""
    compiled = load_rules(rules)
    return ledger.select(
        "txn_id",
        rule_match(compiled, "category", FALLBACK_LABEL).alias("Category"),
        rule_match(compiled, "rule_id").cast("bigint").alias("rule_id"),
    )


def rule_coverage(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """How many ledger rows each keyword rule wins (rule_id null for the
    Miscellaneous fallback), and their share of all rows: rules that never
    win, or a large fallback share, show where the rule list needs work."""
    won = rule_categorize(ledger, rules)
    counts = won.groupBy("rule_id", "Category").agg(F.count(F.lit(1)).alias("rows"))
    # One row per rule at most, so the total over all of them is a small window.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("rule_id", "Category", "rows", (F.col("rows") / total).alias("share"))


def needs_recategorizing(category: Column) -> Column:
    """Failed calls, missing categories and answers off the 15-label list."""
    return category.isNull() | category.startswith(ERROR_PREFIX) | ~is_label(category)


def recategorize_failed(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Re-run categorising only where the stored category failed or is off the list."""
    compiled = load_rules(rules)
    redo = needs_recategorizing(F.col("Category"))
    return ledger.select(
        "txn_id",
        F.when(redo, rule_match(compiled, "category", FALLBACK_LABEL)).otherwise(F.col("Category")).alias("Category"),
        redo.alias("redone"),
    )


# -- user corrections ---------------------------------------------------------------


def winning_corrections(corrections: DataFrame) -> DataFrame:
    """Per corrected txn_id, the latest correction (highest correction_id on a tie) with its
    category as label: trimmed, and spelled as the vocabulary spells it when it matches one."""
    latest = corrections.groupBy("txn_id").agg(F.max(F.struct("corrected_at", "correction_id", "category")).alias("last"))
    return latest.select("txn_id", canonical_label(strip_space(F.col("last.category"))).alias("label"), "last.corrected_at", "last.correction_id")


def apply_category_corrections(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """The ledger after merging users' corrections; other columns unchanged."""
    won = winning_corrections(corrections).select("txn_id", "label")
    merged = ledger.join(won, "txn_id", "left")
    return merged.withColumn("corrected", F.col("label").isNotNull()).withColumn(
        "Category", F.coalesce(F.col("label"), F.col("Category"))
    ).drop("label")


def category_model_evaluation(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Agreement of stored categories with users' corrected labels, per label."""
    won = winning_corrections(corrections)
    pairs = ledger.select("txn_id", "Category").join(won, "txn_id")
    agree = F.coalesce(F.col("Category") == F.col("label"), F.lit(False))
    per_label = pairs.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(agree).alias("agree")
    )
    predicted = pairs.groupBy(F.col("Category").alias("label")).agg(F.count(F.lit(1)).alias("precision_base"))
    return (
        per_label.join(predicted, "label", "left")
        .select(
            "label",
            "rows",
            "agree",
            F.coalesce("precision_base", F.lit(0)).cast("bigint").alias("precision_base"),
            (F.col("agree") / F.col("rows")).alias("recall"),
        )
    )


# -- reference SQL (DuckDB), an independent statement of the results above --------

_WS_SQL = r"[\s\x{0b}\x{85}\p{Z}]"
_LABELS_SQL = ", ".join("'" + lab + "'" for lab in LABELS)


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"


CLEAN_CATEGORY_SQL = f"""
SELECT file_id, line_no, replied_at, {_strip_sql('reply')} AS cleaned,
       {_strip_sql('reply')} IN ({_LABELS_SQL}) AS valid
FROM category_replies WHERE reply IS NOT NULL"""

CATEGORY_ERRORS_SQL = f"""
SELECT file_id, line_no, replied_at,
       CASE WHEN reply IS NOT NULL THEN {_strip_sql('reply')} ELSE 'Error: ' || error END AS Category,
       reply IS NULL AS failed
FROM category_replies"""

ATTACH_MODEL_REPLIES_SQL = f"""
SELECT file_id, line_no,
       CASE WHEN reply IS NOT NULL THEN {_strip_sql('reply')} ELSE 'Error: ' || error END AS Category
FROM (SELECT *, row_number() OVER (PARTITION BY file_id, line_no
        ORDER BY replied_at DESC, reply ASC NULLS LAST, error ASC NULLS LAST) AS rn
      FROM category_replies)
WHERE rn = 1"""

RULE_CATEGORIZE_SQL = """
WITH m AS (
  SELECT l.txn_id, r.rule_id, r.category,
         row_number() OVER (PARTITION BY l.txn_id ORDER BY r.priority, r.rule_id) AS rn
  FROM ledger_rows l JOIN category_rules r
    ON contains(lower(CASE r.field WHEN 'Description' THEN l.Description ELSE l.SubDescription END), lower(r.keyword)))
SELECT l.txn_id, coalesce(m.category, 'Miscellaneous') AS Category, m.rule_id
FROM ledger_rows l LEFT JOIN m ON m.txn_id = l.txn_id AND m.rn = 1"""

RECATEGORIZE_FAILED_SQL = (
    "WITH rc AS (" + RULE_CATEGORIZE_SQL + f""")
SELECT l.txn_id,
       CASE WHEN l.Category IS NULL OR starts_with(l.Category, 'Error: ') OR l.Category NOT IN ({_LABELS_SQL})
            THEN rc.Category ELSE l.Category END AS Category,
       (l.Category IS NULL OR starts_with(l.Category, 'Error: ') OR l.Category NOT IN ({_LABELS_SQL})) AS redone
FROM ledger_rows l JOIN rc USING (txn_id)"""
)

_WINNER_SQL = f"""
WITH w AS (
  SELECT txn_id, {_strip_sql('category')} AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY corrected_at DESC, correction_id DESC) AS rn
        FROM category_corrections) WHERE rn = 1),
won AS (
  SELECT txn_id, coalesce((SELECT v.label FROM (SELECT unnest([{_LABELS_SQL}]) AS label) v
                           WHERE lower(v.label) = lower(w.t)), w.t) AS label
  FROM w)
"""

APPLY_CATEGORY_CORRECTIONS_SQL = _WINNER_SQL + """
SELECT l.txn_id, coalesce(won.label, l.Category) AS Category, won.txn_id IS NOT NULL AS corrected
FROM ledger_rows l LEFT JOIN won USING (txn_id)"""

CATEGORY_MODEL_EVALUATION_SQL = _WINNER_SQL + """,
pairs AS (SELECT l.txn_id, l.Category, won.label FROM ledger_rows l JOIN won USING (txn_id))
SELECT label, count(*) AS rows, count(*) FILTER (WHERE Category = label) AS agree,
       (SELECT count(*) FROM pairs p2 WHERE p2.Category = p.label) AS precision_base,
       count(*) FILTER (WHERE Category = label) / count(*) AS recall
FROM pairs p GROUP BY label"""


def _text_sql() -> str:
    from ledgerflow.operators.statements import STATEMENT_FACTS_SQL

    return STATEMENT_FACTS_SQL + """,
txt AS (
  SELECT file_id, line_no,
    'Date: ' || coalesce(Date, 'NaN') || chr(10) || 'Description: ' || coalesce(Description, 'NaN') || chr(10) ||
    'SubDescription: ' || coalesce(SubDescription, 'NaN') || chr(10) ||
    'TransactionType: ' || coalesce(TransactionType, 'NaN') || chr(10) ||
    'Amount: ' || coalesce(CAST(Amount AS VARCHAR), 'NaN') AS text
  FROM norm)
"""


TRANSACTION_TEXT_SQL = _text_sql() + "SELECT file_id, line_no, text FROM txt"

CATEGORY_PROMPT_SQL = _text_sql() + "SELECT file_id, line_no, 'Transaction: ' || text AS prompt FROM txt"

DISTINCT_PROMPTS_SQL = _text_sql() + "SELECT 'Transaction: ' || text AS prompt, count(*) AS lines FROM txt GROUP BY 1"

RULE_COVERAGE_SQL = "WITH rc AS (" + RULE_CATEGORIZE_SQL + """)
SELECT rule_id, Category, count(*) AS rows, count(*) / (SELECT count(*) FROM ledger_rows) AS share
FROM rc GROUP BY rule_id, Category"""
