"""From crawled documents to token ids: the steps of a training corpus.

Each stage takes (spark, docs, tables_dir) and returns what is left of docs with
the same columns; the last returns doc_id and the piece ids.  Stages read only
what the one before left.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.decontaminate import remove_benchmark
from ledgerflow.llm.language import identify_languages, learn_languages
from ledgerflow.llm.repeats import remove_repeats
from ledgerflow.llm.sentencepiece import encode_pieces, read_model
from ledgerflow.llm.session import stored, table
from ledgerflow.llm.similar import drop_near_duplicates


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that no language model explains, learned from the labelled ones."""
    return identify_languages(docs, learn_languages(docs)).where("accepted").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop near copies of a document with a smaller doc_id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller doc_id already holds."""
    return remove_repeats(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold text of a benchmark item."""
    return remove_benchmark(docs, table(spark, tables_dir, "benchmark", "item_id", "text"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of each text that is left."""
    return encode_pieces(docs.select("doc_id", "text"), read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeats", cut_repeated_passages),
    ("benchmark", drop_benchmark_text),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored before the next starts."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
