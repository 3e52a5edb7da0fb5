"""Approximate nearest neighbours by an adaptive dimension scan.

Vectors are cut into lists around centroids, and a query scans the lists nearest
to it.  In a list, vectors are rotated at random and compared by blocks of columns.
A random rotation makes the distance over the first columns an estimate of the
whole distance, so after each block a hypothesis test drops the candidates that
are very unlikely to be among the nearest.

The lists lie one after another in a fixed number of slices.  A task reads a slice
list by list and keeps the nearest of each query so far, so what it holds and
returns depends on the queries alone, however many vectors and lists there are.

Nearness is the largest inner product.  One more dimension gives all vectors the
same length, which makes that the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.session import partitions, stored, table

# The centroids are fitted on at most this many vectors; every vector is indexed.
SAMPLE = 20_000
# Vectors in a list, as far as 1024 lists allow it.
LIST_SIZE = 1000
COLUMNS = 16
# A candidate goes once its estimate is this many standard errors beyond the distance to beat.
CONFIDENCE = 2.1
# Each query gets its nearest from so many slices of the vectors.
SLICES = 12
# Queries that a task answers together; the vectors are sent once for each such block.
BLOCK = 20_000
# Queries and vectors that are compared at once.
_QUERIES, _VECTORS = 256, 2048


def matrix(column) -> np.ndarray:
    """A list column without nulls as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


@dataclass
class Lists:
    """The rotation, the longest vector's length and the lists' centroids."""

    rotation: np.ndarray
    longest: float
    centroids: np.ndarray

    def turn(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation

    def closest(self, turned: np.ndarray, count: int) -> np.ndarray:
        distance = (self.centroids**2).sum(axis=1) - 2 * turned @ self.centroids.T
        return np.argsort(distance, axis=1, kind="stable")[:, :count]


def fit_lists(sample: np.ndarray, longest: float, count: int, rounds: int = 10) -> Lists:
    """Centroids of `count` lists by k-means."""
    random = np.random.default_rng(7)
    rotation, _ = np.linalg.qr(random.normal(size=(sample.shape[1] + 1,) * 2))
    lists = Lists(rotation, longest, np.zeros((1, len(rotation))))
    turned = lists.turn(sample)
    lists.centroids = turned[random.choice(len(turned), min(count, len(turned)), replace=False)]
    for _ in range(rounds):
        near = lists.closest(turned, 1)[:, 0]
        sizes = np.bincount(near, minlength=len(lists.centroids))
        sums = np.zeros_like(lists.centroids)
        np.add.at(sums, near, turned)
        lists.centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], lists.centroids)
    return lists


def scan(queries: np.ndarray, vectors: np.ndarray, beat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (query, vector) of the pairs that no test dropped.  Both sides are
    rotated; beat is the squared distance that each query's vectors must not exceed."""
    width = queries.shape[1]
    squares = (queries[:, :COLUMNS] ** 2).sum(axis=1)[:, None] + (vectors[:, :COLUMNS] ** 2).sum(axis=1)
    distance = squares - 2 * queries[:, :COLUMNS] @ vectors[:, :COLUMNS].T
    # What single precision can lose where a distance is small beside the lengths.
    slack = 1e-5 * squares.max(initial=0)
    limit = lambda seen: beat * (seen / width * (1 + CONFIDENCE / np.sqrt(seen)) ** 2 if seen < width else 1 + 1e-4) + slack
    q, v = np.nonzero(~(distance > limit(min(COLUMNS, width))[:, None]))
    distance = distance[q, v]
    for start in range(COLUMNS, width, COLUMNS):
        columns = slice(start, start + COLUMNS)
        distance = distance + ((queries[q, columns] - vectors[v, columns]) ** 2).sum(axis=1)
        keep = ~(distance > limit(min(start + COLUMNS, width))[q])
        q, v, distance = q[keep], v[keep], distance[keep]
    return q, v


class Block:
    """Queries that are answered together, and the k nearest of each so far."""

    def __init__(self, lists: Lists, ids: np.ndarray, vectors: np.ndarray, k: int, probed: int):
        self.lists, self.ids, self.vectors, self.k = lists, ids, vectors, k
        turned = lists.turn(vectors, query=True)
        self.turned = turned.astype(np.float32)
        self.probes = np.zeros((len(ids), len(lists.centroids)), bool)
        np.put_along_axis(self.probes, lists.closest(turned, probed), True, axis=1)
        self.squares = (vectors**2).sum(axis=1) + lists.longest**2
        self.near, self.score = np.zeros((len(ids), k), np.int64), np.full((len(ids), k), -np.inf)

    def add(self, number: int, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Look among vectors of the list with this number."""
        turned, asking = self.lists.turn(vectors).astype(np.float32), np.flatnonzero(self.probes[:, number])
        for start in range(0, len(asking), _QUERIES):
            rows = asking[start : start + _QUERIES]
            # The k-th best so far, or of a few of these vectors, is what others have to beat.
            some = self.vectors[rows] @ vectors[: 4 * self.k].T
            some[self.ids[rows][:, None] == ids[: 4 * self.k]] = -np.inf
            least = self.score[rows, -1]
            if some.shape[1] >= self.k:
                least = np.maximum(least, np.partition(some, -self.k, axis=1)[:, -self.k])
            q, v = scan(self.turned[rows], turned, (self.squares[rows] - 2 * least).astype(np.float32))
            other = self.ids[rows][q] != ids[v]
            q, v = q[other], v[other]
            self._keep(rows, q, ids[v], (vectors[v] * self.vectors[rows][q]).sum(axis=1))

    def _keep(self, rows: np.ndarray, q: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        better = score >= self.score[rows, -1][q]
        q = np.concatenate([np.repeat(np.arange(len(rows)), self.k), q[better]])
        ids, score = np.concatenate([self.near[rows].ravel(), ids[better]]), np.concatenate([self.score[rows].ravel(), score[better]])
        order = np.lexsort((ids, -score, q))
        # Each query has k places at least.
        best = order[np.searchsorted(q[order], np.arange(len(rows)))[:, None] + np.arange(self.k)]
        self.near[rows], self.score[rows] = ids[best], score[best]

    def found(self) -> pa.RecordBatch:
        q, place = np.nonzero(self.score > -np.inf)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.ids[q], self.near[q, place], self.score[q, place])], ["query_id", "vec_id", "score"])


def nearest_by_slice(vectors: DataFrame, queries: DataFrame, k: int, probes: float) -> DataFrame:
    """(query_id, vec_id, score) of the k nearest found for each query in each slice."""
    spark = vectors.sparkSession
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    result = "query_id bigint, vec_id bigint, score double"
    usable = vectors.where(F.col("vec_id").isNotNull() & finite).select("vec_id", value.alias("embedding"))
    common = usable.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)).alias("square")
    ).orderBy(F.desc("n"), "size").first()
    if common is None:
        return spark.createDataFrame([], result)
    usable = usable.where(F.size("embedding") == common["size"])
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    lists = fit_lists(matrix(sample.column(0)), float(np.sqrt(common["square"])), min(common["n"] // LIST_SIZE + 1, 1024))
    probed = max(1, int(np.ceil(probes * len(lists.centroids))))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = lists.closest(lists.turn(matrix(batch.column("embedding"))), 1)[:, 0].astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near)], [*batch.schema.names, "list"])

    # Of equal vectors only the first k + 1 can be among a query's nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    indexed = stored(candidates.mapInArrow(assign, "vec_id bigint, embedding array<double>, list int"), "lists")
    asked = queries.where(F.col("vec_id").isNotNull() & finite & (F.size("embedding") == common["size"])).select("vec_id", value.alias("embedding"))
    blocks = -(-asked.count() // BLOCK)
    if blocks == 0:
        return spark.createDataFrame([], result)
    # The lists lie end to end and are cut into slices of equal length, through a large list if need be.
    sizes = {r["list"]: r["n"] for r in indexed.groupBy("list").agg(F.count("*").alias("n")).collect()}
    sizes = [sizes.get(i, 0) for i in range(len(lists.centroids))]
    before = np.cumsum([0, *sizes]).tolist()
    at = lambda values: F.element_at(F.lit(values).cast("array<bigint>"), F.col("list") + 1)
    place = at(before[:-1]) + F.pmod(F.xxhash64("vec_id"), at(sizes))
    columns = ["block", "slice", "list", "vec_id", "embedding"]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    vectors_in = indexed.withColumn("slice", F.floor(place * SLICES / before[-1]).cast("int")).withColumn("block", every(blocks))
    # Queries have no list and so come before the vectors of their slice.
    queries_in = asked.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "list": F.lit(-1)}).withColumn("slice", every(SLICES))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, waiting, block = None, [], None
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy() for c in columns[:3]])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]) if len(keys) else []:
                if group != (group := tuple(keys[start, :2])):
                    if block:
                        yield block.found()
                    waiting, block = [], None
                rows = batch.slice(start, end - start)
                ids, embeddings = rows.column("vec_id").to_numpy(), matrix(rows.column("embedding"))
                if keys[start, 2] < 0:
                    waiting.append((ids, embeddings))
                    continue
                if waiting:
                    block, waiting = Block(lists, *map(np.concatenate, zip(*waiting)), k, probed), []
                for i in range(0, len(ids) if block else 0, _VECTORS):
                    block.add(int(keys[start, 2]), ids[i : i + _VECTORS], embeddings[i : i + _VECTORS])
        if block:
            yield block.found()

    both = queries_in.select(*columns).union(vectors_in.select(*columns))
    return both.repartition(partitions(spark), "block", "slice").sortWithinPartitions("block", "slice", "list").mapInArrow(search, result)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, probes: float = 0.7) -> DataFrame:
    """The k nearest found for each query: query_id, rank (from 1), vec_id, score.

    vectors and queries hold vec_id and embedding; a query's own vec_id is no
    candidate.  score is the inner product in double precision; ties go to the
    smaller vec_id.  Each query scans `probes` of all lists.  Vectors that are
    null, empty, zero, of an unusual dimension or hold null or non-finite
    components take no part, neither do null ids.  Other columns are ignored.
    """
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = nearest_by_slice(vectors, queries, k, probes).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
