"""Documents stored in blocks, for operators that pass over the texts several times."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.session import free_shuffles
from ledgerflow.runtime import new_work_dir


def single_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cuts = np.flatnonzero(np.diff(batch.column("_block").to_numpy())) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def block_of(doc_id: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(blocks)).cast("int")


def in_blocks(docs: DataFrame, parts: int, blocks: int) -> DataFrame:
    """docs with `_block`, stored so that steps by block don't move the texts again."""
    spark = docs.sparkSession
    name = f"blocks_{uuid.uuid4().hex}"
    docs.withColumn("_block", block_of("doc_id", blocks)).repartition(parts, "_block").write.bucketBy(parts, "_block").sortBy("_block").option("path", new_work_dir(spark, "blocks")).option("compression", "zstd").saveAsTable(name)
    free_shuffles(spark)
    found = spark.table(name)
    found.schema  # resolves the files before the name goes; they stay
    spark.sql(f"DROP TABLE {name}")
    return found
