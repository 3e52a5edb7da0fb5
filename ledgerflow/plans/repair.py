"""Compare the ledger with the statements it came from, and mend what differs.

Identical purchases are real, so what counts is how often each content occurs: a
stopped ingest leaves some rows too few, a repeated one too many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.statements import StatementSet
from ledgerflow.plans.ingest import Categorizer
from ledgerflow.plans.ledger import COMMIT, Ledger
from ledgerflow.runtime import new_work_dir
from ledgerflow.schema import NORMALIZED_COLUMNS

STATEMENT = ["AccountType", "AccountName", "MonthYear"]


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """rows with a digest of their content, and their place among rows of equal content."""
    # A JSON text tells null from '' and keeps the fields apart.
    digest = F.sha2(F.to_json(F.struct(*NORMALIZED_COLUMNS), {"ignoreNullFields": "false"}), 256)
    return rows.withColumn("_content", digest).withColumn("_place", F.row_number().over(Window.partitionBy("_content").orderBy(*order)))


def repair_ledger(ledger: Ledger, files: DataFrame, lines: DataFrame, categorize: Categorizer) -> DataFrame:
    """Make the ledger hold each row of the accepted statements as often as they do.

    Missing rows are categorised and added, surplus ones removed, the latest first.
    Ledger rows of accounts and months without a statement stay as they are.  Returns,
    for each account and month, how many rows were expected and stored before, missing
    and extra.  A run that stopped halfway is completed by the next."""
    spark = files.sparkSession
    path = new_work_dir(spark, "repair")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    expected = kept(_numbered(StatementSet(files, lines).normalized(), "file_id", "line_no"), "expected")
    ledger.create()
    in_ledger = lambda: _numbered(ledger.table(), COMMIT, "file_id", "line_no", "txn_id", "Category")
    count = lambda df, name: df.groupBy(*STATEMENT, "_content").agg(F.count(F.lit(1)).alias(name))
    both = count(expected, "wanted").join(count(in_ledger(), "found"), [*STATEMENT, "_content"], "full").fillna(0, ["wanted", "found"])
    contents = kept(both.join(expected.select(*STATEMENT).distinct(), STATEMENT, "left_semi"), "contents")

    missing = expected.join(contents.select("_content", "found"), "_content").filter("_place > found")
    ledger.append(categorize(missing.drop("_content", "_place", "found", "folder")))
    rows = in_ledger().join(contents.select("_content", "wanted"), "_content", "left")
    surplus = F.coalesce(F.col("_place") > F.col("wanted"), F.lit(False))
    ledger.rewrite(rows.filter(~surplus), touched=rows.filter(surplus))

    more = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    return contents.groupBy(*STATEMENT).agg(
        F.sum("wanted").alias("expected"), F.sum("found").alias("stored"), more("wanted", "found").alias("missing"), more("found", "wanted").alias("extra")
    )
