"""Answers that the categorising model gave before, by prompt.

Equal prompts share one answer, so a line whose prompt was answered for any line
needs no call.  Failed calls are remembered too: their prompts are to be tried
again, and a later failure never replaces an answer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerflow.operators.categorize import INSTRUCTION, clean_reply, prompt_expr
from ledgerflow.operators.model import Calls, ModelFactory, ask_prompts
from ledgerflow.schema import CANONICAL_COLUMNS

REUSE, RETRY, ASK = "reuse", "retry", "ask"
_STORED = "prompt string, reply string, error string, replied_at timestamp"


def best_answers(replies: DataFrame) -> DataFrame:
    """prompt and Category for every prompt of replies (prompt, reply, error, replied_at).

    Category is the latest answer, cleaned (ties: the smallest text), or null where every
    call failed."""
    cleaned = clean_reply(F.col("reply"))
    # Ordered so that the smallest struct is the latest answer; failed calls come last.
    order = F.struct(F.col("reply").isNull().alias("failed"), (-F.unix_micros("replied_at")).alias("age"), cleaned.alias("text"))
    return replies.groupBy("prompt").agg(F.min(order).alias("best")).select(
        "prompt", F.when(~F.col("best.failed"), F.col("best.text")).alias("Category"), F.col("best.failed").alias("failed")
    )


def with_known_answers(lines: DataFrame, replies: DataFrame) -> DataFrame:
    """lines (with a `prompt`) with action and Category: 'reuse' where an answer is known,
    'retry' where every call failed, 'ask' where there was none."""
    action = F.when(F.col("failed"), RETRY).when(F.col("failed").isNull(), ASK).otherwise(REUSE)
    return lines.join(best_answers(replies), "prompt", "left").withColumn("action", action).drop("failed")


def reuse_model_answers(fields: DataFrame, replies: DataFrame) -> DataFrame:
    """For each line (the five classifier fields) what to do, given the replies recorded by
    file_id and line_no; replies to unknown lines are ignored."""
    prompts = fields.select("file_id", "line_no", prompt_expr().alias("prompt"))
    by_prompt = replies.join(prompts, ["file_id", "line_no"]).select("prompt", "reply", "error", "replied_at")
    return with_known_answers(prompts, by_prompt).select("file_id", "line_no", "action", "Category")


class AnswerStore:
    """Model answers kept in a folder from one run to the next, one folder for each run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def replies(self) -> DataFrame:
        try:
            return self.spark.read.schema(_STORED).parquet(f"{self.path}/*")
        except AnalysisException:  # no run has stored any yet
            return self.spark.createDataFrame([], _STORED)

    def categorize(self, rows: DataFrame, factory: ModelFactory, fields=CANONICAL_COLUMNS, instruction: str = INSTRUCTION, calls: Calls = Calls()) -> DataFrame:
        """rows with Category, from known answers where there are any.

        Each other prompt is asked once, however many rows share it, and its answer is
        kept.  Where the model still fails, Category is null and the next run tries again."""
        lines = rows.withColumn("prompt", prompt_expr(fields))
        open_ = with_known_answers(lines.select("prompt").distinct(), self.replies()).filter(F.col("action") != REUSE)
        ask_prompts(open_.select("prompt"), factory, f"{self.path}/{uuid.uuid4().hex}", instruction, calls)
        return lines.join(best_answers(self.replies()).drop("failed"), "prompt", "left").drop("prompt")


# -- reference SQL (DuckDB) -------------------------------------------------------------


def _reuse_sql() -> str:
    from ledgerflow.operators.categorize import CATEGORY_PROMPT_SQL, CLEAN_CATEGORY_SQL

    return f"""
WITH prompts AS ({CATEGORY_PROMPT_SQL}), cleaned AS ({CLEAN_CATEGORY_SQL}),
answers AS (SELECT prompt, replied_at, cleaned FROM cleaned JOIN prompts USING (file_id, line_no)),
best AS (SELECT DISTINCT ON (prompt) prompt, cleaned FROM answers ORDER BY prompt, replied_at DESC, cleaned),
called AS (SELECT DISTINCT prompt FROM category_replies JOIN prompts USING (file_id, line_no))
SELECT file_id, line_no,
  CASE WHEN best.prompt IS NOT NULL THEN 'reuse' WHEN called.prompt IS NOT NULL THEN 'retry' ELSE 'ask' END AS action,
  best.cleaned AS Category
FROM prompts LEFT JOIN best USING (prompt) LEFT JOIN called USING (prompt)"""


REUSE_MODEL_ANSWERS_SQL = _reuse_sql()
