"""The category list as configuration: a JSON file with the labels that are valid, and
the successor of each label that was replaced.

    {"labels": ["Food", "Travel"], "successors": {"Groceries": "Food"}}

The categoriser is offered these labels, and the ledger follows when the list changes.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.categorize import instruction_for
from ledgerflow.plans.ledger import Ledger
from ledgerflow.sources.storage import Storage


@dataclass(frozen=True)
class CategoryList:
    labels: tuple[str, ...]
    successors: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if set(self.successors) & set(self.labels) or not set(self.successors.values()) <= set(self.labels):
            raise ValueError("a replaced label must not be valid, and its successor must be")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "CategoryList":
        found = json.loads(Storage(spark, path).read(path))
        return cls(tuple(found["labels"]), dict(found.get("successors", {})))

    @property
    def instruction(self) -> str:
        """What the model is told, with these labels to choose from."""
        return instruction_for(self.labels)

    def current(self, category: Column) -> Column:
        """The successor of exactly a replaced label, else the category as it is."""
        new = category
        for label, successor in self.successors.items():
            new = F.when(category == label, successor).otherwise(new)
        return new


def change_category_list(ledger: Ledger, categories: CategoryList) -> DataFrame:
    """Give stored rows the successors of replaced labels; only partitions that hold a
    replaced label are rewritten.  on_list tells whether a row's category is valid now."""
    rows = ledger.table()
    replaced = rows.filter(F.col("Category").isin(list(categories.successors)))
    ledger.rewrite(rows.withColumn("Category", categories.current(F.col("Category"))), touched=replaced)
    on_list = F.coalesce(F.col("Category").isin(list(categories.labels)), F.lit(False))
    return ledger.table().select("txn_id", "Category", on_list.alias("on_list"))
