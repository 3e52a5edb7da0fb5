"""K-means on whole numbers, with exact results.

Each vector keeps its distances to a few pivot vectors as one point: the apex of the
simplex that it forms with them.  Distances between apexes bound the distances between
the vectors from below, and with one sign changed from above.  In each round these few
numbers rule out most centroids, and only the others are compared component by
component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.session import stored, table

# Components are multiplied by this and rounded down.
SCALE = 1024
# Squared distances of vectors with components below this fit a 64-bit integer.
LARGEST = 2**27
_SLICE = 8192


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind, copy=False)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


@dataclass
class Pivots:
    """Pivot vectors, and the corners that they have in the space that they span.

    The first pivot is the origin there, and each further one adds a dimension."""

    vectors: np.ndarray
    corners: np.ndarray

    @classmethod
    def chosen(cls, vectors: np.ndarray) -> Pivots:
        """Those of the vectors that stand well clear of the space of the ones before."""
        pivots = cls(vectors[:1], np.zeros((0, 0)))
        for vector in vectors[1:]:
            apex = pivots.apexes(vector[None])[0]
            if apex[-1] > 1e-3 * np.sqrt((apex**2).sum()):
                size = len(pivots.corners)
                corners = np.zeros((size + 1, size + 1))
                corners[:size, :size] = pivots.corners
                corners[size] = apex
                pivots = cls(np.vstack([pivots.vectors, vector]), corners)
        return pivots

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Where the distances to the pivots place each vector; the last number is its
        height above the space of the pivots."""
        distances = np.column_stack([squared_distances(vectors, p) for p in self.vectors]).astype(np.float64)
        base = np.zeros((len(vectors), len(self.corners)))
        for i, corner in enumerate(self.corners):  # a corner has no part in later dimensions
            side = (distances[:, 0] - distances[:, i + 1] + (corner**2).sum()) / 2
            base[:, i] = (side - (base[:, :i] * corner[:i]).sum(axis=1)) / corner[i]
        height = np.sqrt(np.maximum(distances[:, 0] - (base**2).sum(axis=1), 0))
        return np.column_stack([base, height])


def nearest_centroids(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector, its squared distance, and how many distances that took.

    Ties go to the first centroid."""
    corner = pivots.apexes(centroids)
    base = ((apexes[:, None, :-1] - corner[None, :, :-1]) ** 2).sum(axis=2)
    low = base + (apexes[:, -1:] - corner[:, -1]) ** 2
    high = base + (apexes[:, -1:] + corner[:, -1]) ** 2
    # Room for rounding: the bounds are far more exact than this share of the numbers in them.
    room = 1e-6 * ((apexes**2).sum(axis=1) + (corner**2).sum(axis=1).max()) + 1
    open_ = low <= (high.min(axis=1) + room)[:, None]
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    cluster = np.zeros(len(vectors), np.int32)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_[:, number])
        distance = squared_distances(vectors[rows], centroid)
        closer = distance < best[rows]
        best[rows[closer]], cluster[rows[closer]] = distance[closer], number
    return cluster, best, int(open_.sum())


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, seed: str = "3:") -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of each vector.

    vectors has vec_id and embedding.  Each component is multiplied by 1024 and rounded
    down, and everything after that is exact.  The first centroids are the vectors with
    the smallest SHA-256 of seed and vec_id.  In each round every vector goes to its
    nearest centroid (ties: the smaller number), and each centroid to the mean of its
    vectors, rounded down; one without vectors stays.  distance is squared;
    cluster_inertia and inertia add it up over the cluster and over all vectors.
    centroid_sha256 is that of the centroid's components with commas in between.

    Vectors that are null, have another number of dimensions, or hold null or non-finite
    components are left out.  Fewer vectors than clusters give one cluster each.  A null
    vec_id counts as an empty text in the hash.  Rows that repeat a vec_id are all kept.
    Components of 131,072 or more are an error, since distances would overflow.  An
    empty table gives an empty result.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size("embedding") == dimensions) & finite).select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    hashed = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [r["embedding"] for r in kept.orderBy(hashed, "embedding").limit(clusters).collect()]
    columns = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], columns)

    def whole(values: np.ndarray) -> np.ndarray:
        values = np.floor(values * SCALE)
        if len(values) and np.abs(values).max() >= LARGEST:
            raise ValueError(f"a vector has a component of {LARGEST // SCALE} or more")
        return values.astype(np.int64)

    centroids = whole(np.array(first))
    pivots = Pivots.chosen(centroids)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whole(_rows(batch.column("embedding"), np.float64))
            if len(values):
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), _lists(values.astype(np.int32)), _lists(pivots.apexes(values))], ["vec_id", "vector", "apex"])

    placed = stored(kept.mapInArrow(prepare, "vec_id bigint, vector array<int>, apex array<double>"), "apexes")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for whole_batch in batches:
            for start in range(0, whole_batch.num_rows, _SLICE):
                batch = whole_batch.slice(start, _SLICE)
                values = _rows(batch.column("vector"), np.int64)
                cluster, distance, _ = nearest_centroids(values, _rows(batch.column("apex"), np.float64), centroids, pivots)
                yield batch, values, cluster, distance

    def means(centroids: np.ndarray) -> np.ndarray:
        """Each centroid's next place.  A task passes on one sum for each centroid."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
            for _, values, cluster, _ in assigned(batches, centroids):
                counts += np.bincount(cluster, minlength=len(centroids))
                for number in np.unique(cluster):
                    sums[number] += values[cluster == number].sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centroids), dtype=np.int32)), pa.array(counts), _lists(sums)], ["cluster", "n", "sums"])

        parts = placed.select("vector", "apex").mapInArrow(add, "cluster int, n bigint, sums array<bigint>").where("n > 0")
        added = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(dimensions)])
        new = centroids.copy()
        for row in added.collect():
            new[row["cluster"]] = np.array(row[2:], np.int64) // row["n"]
        return new

    for _ in range(rounds):
        moved = means(centroids)
        if (moved == centroids).all():  # further rounds would change nothing
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    result = stored(placed.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), "clusters")
    sums = {r["cluster"]: r["s"] for r in result.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    pick = lambda values, kind: F.element_at(F.lit(values).cast(f"array<{kind}>"), F.col("cluster") + 1)
    return result.select(
        "vec_id", "cluster", "distance",
        pick([sums.get(i, 0) for i in range(len(centroids))], "bigint").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("bigint").alias("inertia"),
        pick(digests, "string").alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 64-dimensional embeddings in 8 clusters."""
    return cluster_vectors(table(spark, tables_dir, "embeddings", "vec_id", "embedding"))
