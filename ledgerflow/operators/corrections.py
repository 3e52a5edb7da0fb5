"""What else users' category corrections are good for: the merchant's other
transactions, and examples for fine-tuning the categorising model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import is_label, merchant_key
from ledgerflow.operators.categorize import _WINNER_SQL, INSTRUCTION, prompt_expr, winning_corrections
from ledgerflow.schema import FALLBACK_LABEL


def _latest_label(corrected: DataFrame, key: str) -> DataFrame:
    """For each key, the label of its latest correction (ties: the highest correction_id)."""
    latest = F.max(F.struct("corrected_at", "correction_id", "label"))
    return corrected.groupBy(key).agg(latest.alias("last")).select(key, F.col("last.label").alias("label"))


def spread_corrections(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """The ledger with each row's own correction as Category, or else the latest one of its
    merchant; source says which ('own', 'merchant'), or 'stored' where there is neither.

    Rows without a description neither give nor take a merchant's correction."""
    key = merchant_key(F.col("Description"))
    won = winning_corrections(corrections)
    rows = ledger.withColumn("_merchant", F.when(key != "", key))
    named = rows.select("txn_id", "_merchant").filter(F.col("_merchant").isNotNull())
    by_merchant = _latest_label(won.join(named, "txn_id"), "_merchant").withColumnRenamed("label", "_shared")
    joined = rows.join(won.select("txn_id", F.col("label").alias("_own")), "txn_id", "left").join(by_merchant, "_merchant", "left")
    source = F.when(F.col("_own").isNotNull(), "own").when(F.col("_shared").isNotNull(), "merchant").otherwise("stored")
    return joined.withColumns({"source": source, "Category": F.coalesce("_own", "_shared", "Category")}).drop("_merchant", "_own", "_shared")


def fine_tuning_examples(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """prompt, label and wrong_rows: prompts that users' corrections give an answer to, where
    the model's own was wrong for some row, or where the answer is Miscellaneous.

    Equal prompts share the latest correction, so no two examples disagree."""
    prompts = ledger.select("txn_id", "Category", prompt_expr().alias("prompt"))
    won = winning_corrections(corrections).filter(is_label(F.col("label")))
    labels = _latest_label(won.join(prompts.select("txn_id", "prompt"), "txn_id"), "prompt")
    wrong = F.count_if(~F.col("Category").eqNullSafe(F.col("label")))
    examples = prompts.join(labels, "prompt").groupBy("prompt", "label").agg(wrong.alias("wrong_rows"))
    return examples.filter((F.col("label") == FALLBACK_LABEL) | (F.col("wrong_rows") > 0))


def as_chats(examples: DataFrame, instruction: str = INSTRUCTION) -> DataFrame:
    """Each example as the chat the model should have had, in one column `messages`."""
    turn = lambda role, content: F.struct(F.lit(role).alias("role"), content.alias("content"))
    return examples.select(F.array(turn("system", F.lit(instruction)), turn("user", F.col("prompt")), turn("assistant", F.col("label"))).alias("messages"))


# -- reference SQL (DuckDB) -------------------------------------------------------------


def _spread_sql() -> str:
    from ledgerflow.operators.reports import _MERCHANT_SQL

    return _WINNER_SQL + f""",
rows AS (SELECT txn_id, Category, nullif({_MERCHANT_SQL}, '') AS merchant FROM ledger_rows),
shared AS (
  SELECT DISTINCT ON (merchant) merchant, won.label
  FROM category_corrections JOIN won USING (txn_id) JOIN rows USING (txn_id)
  WHERE merchant IS NOT NULL ORDER BY merchant, corrected_at DESC, correction_id DESC)
SELECT txn_id, coalesce(won.label, shared.label, Category) AS Category,
  CASE WHEN won.label IS NOT NULL THEN 'own' WHEN shared.label IS NOT NULL THEN 'merchant' ELSE 'stored' END AS source
FROM rows LEFT JOIN won USING (txn_id) LEFT JOIN shared USING (merchant)"""


def _examples_sql() -> str:
    from ledgerflow.operators.categorize import _LABELS_SQL

    field = lambda name, value: f"'{name}: ' || coalesce({value}, 'NaN')"
    names = ("Date", "Description", "SubDescription", "TransactionType")
    text = " || chr(10) || ".join([*(field(n, n) for n in names), field("Amount", "CAST(Amount AS VARCHAR)")])
    return _WINNER_SQL + f""",
prompts AS (SELECT txn_id, Category, 'Transaction: ' || {text} AS prompt FROM ledger_rows),
labels AS (
  SELECT DISTINCT ON (prompt) prompt, label
  FROM (SELECT txn_id, max((corrected_at, correction_id)) AS last FROM category_corrections GROUP BY txn_id)
  JOIN won USING (txn_id) JOIN prompts USING (txn_id)
  WHERE label IN ({_LABELS_SQL}) ORDER BY prompt, last DESC)
SELECT prompt, label, count(*) FILTER (Category IS DISTINCT FROM label) AS wrong_rows
FROM prompts JOIN labels USING (prompt) GROUP BY prompt, label
HAVING label = 'Miscellaneous' OR wrong_rows > 0"""


SPREAD_CORRECTIONS_SQL = _spread_sql()
FINE_TUNING_EXAMPLES_SQL = _examples_sql()
