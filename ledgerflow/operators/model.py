"""Model backend: ask a caller-supplied language model for each transaction's category.

The caller passes a factory that returns a function (instruction, prompt) ->
reply.  The factory runs once per task inside an Arrow-batched iterator
UDF, so a client is built once per task, not per row.  The model is asked
once per distinct prompt; the answers are written to the shared folder
before they are joined back, so later actions never call the model again for
the same prompt.  Each task has several calls under way at a time, and repeats
a failed one after a pause.  One that keeps failing becomes the category
'Error: <message>'; a failure to build the client stops the job.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.categorize import INSTRUCTION, PROMPT_PREFIX, prompt_expr, reply_category
from ledgerflow.runtime import new_work_dir
from ledgerflow.schema import CANONICAL_COLUMNS, FALLBACK_LABEL

ModelFactory = Callable[[], Callable[[str, str], str]]


@dataclass(frozen=True)
class Calls:
    """How a task calls the model: so many calls at a time, which the model function must
    allow, and so many attempts for each prompt, with a pause that doubles each time."""

    at_a_time: int = 8
    attempts: int = 3
    pause_seconds: float = 0.5


def _ask_udf(factory: ModelFactory, instruction: str, calls: Calls):
    @F.pandas_udf("reply string, error string")
    def ask(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = factory()

        def answer(prompt: str) -> tuple[str | None, str | None]:
            for attempt in range(calls.attempts):
                if attempt:
                    time.sleep(calls.pause_seconds * 2 ** (attempt - 1))
                try:
                    return model(instruction, prompt), None
                except Exception as exc:
                    error = str(exc)
            return None, error

        with ThreadPoolExecutor(calls.at_a_time) as pool:
            for prompts in batches:
                yield pd.DataFrame(list(pool.map(answer, prompts)), columns=["reply", "error"], dtype=object)

    return ask.asNondeterministic()


def ask_prompts(prompts: DataFrame, factory: ModelFactory, path: str, instruction: str = INSTRUCTION, calls: Calls = Calls()) -> DataFrame:
    """Ask the model each prompt (one column `prompt`, without repetitions) and store
    prompt, reply, error and replied_at at path."""
    asked = prompts.select("prompt", _ask_udf(factory, instruction, calls)(F.col("prompt")).alias("a"))
    asked.select("prompt", "a.reply", "a.error", F.current_timestamp().alias("replied_at")).write.parquet(path)
    return prompts.sparkSession.read.parquet(path)


def categorize_with_model(
    rows: DataFrame,
    factory: ModelFactory,
    fields=CANONICAL_COLUMNS,
    instruction: str = INSTRUCTION,
    answers_dir: str | None = None,
    calls: Calls = Calls(),
) -> DataFrame:
    """rows plus Category (cleaned reply or 'Error: <message>') and failed."""
    spark = rows.sparkSession
    with_prompt = rows.withColumn("_prompt", prompt_expr(fields))
    prompts = with_prompt.select(F.col("_prompt").alias("prompt")).distinct()
    answers = ask_prompts(prompts, factory, answers_dir or new_work_dir(spark, "model-answers"), instruction, calls)
    answers = answers.select(F.col("prompt").alias("_prompt"), "reply", "error")
    joined = with_prompt.join(answers, "_prompt", "left")
    return joined.withColumns(
        {"Category": reply_category(F.col("reply"), F.col("error")), "failed": F.col("reply").isNull()}
    ).drop("_prompt", "reply", "error")


def model_categorizer(factory: ModelFactory, fields=CANONICAL_COLUMNS) -> Callable[[DataFrame], DataFrame]:
    """An ingest categoriser backed by a language model."""
    return lambda rows: categorize_with_model(rows, factory, fields).drop("failed")


class KeywordModel:
    """An offline model that answers like a categorising model would, from an
    ordered keyword rule list: the first rule whose keyword occurs (ignoring
    case) in the named field's line of the prompt, else Miscellaneous."""

    def __init__(self, rules: list):
        self.rules = [(r["keyword"].lower(), r["field"], r["category"]) for r in rules]

    def __call__(self, instruction: str, prompt: str) -> str:
        values = {}
        for line in prompt.removeprefix(PROMPT_PREFIX).split("\n"):
            name, _, value = line.partition(": ")
            values[name] = None if value == "NaN" else value.lower()
        for keyword, field, category in self.rules:
            value = values.get(field)
            if value is not None and keyword in value:
                return category
        return FALLBACK_LABEL
