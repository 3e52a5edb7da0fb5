"""Exact k-means against a plain version, on vectors made up for the test."""

import hashlib

import numpy as np
import pytest

from ledgerflow.llm.pivot_clusters import Pivots, cluster_vectors, nearest_centroids

VECTORS = "vec_id bigint, embedding array<double>, cluster string"


def plain_clusters(rows, clusters, rounds):
    ids, vectors = [i for i, _ in rows], np.floor(1024 * np.array([v for _, v in rows])).astype(np.int64)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:clusters]
    centroids = vectors[first].copy()
    for step in range(rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        near = distances.argmin(axis=1)
        if step < rounds:
            for k in np.unique(near):
                centroids[k] = vectors[near == k].sum(axis=0) // (near == k).sum()
    best = distances.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return sorted((i, int(k), int(d), int(best[near == k].sum()), int(best.sum()), digest[k]) for i, k, d in zip(ids, near, best))


@pytest.mark.parametrize("spread", [0.05, 3.0, 0.0])
def test_same_result_as_plain_k_means(spark, spread):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 6))
    good = [(i, (centres[i % 12] + spread * draw.normal(size=6)).tolist()) for i in range(900)]
    good += [(2000 + i, good[5][1]) for i in range(400)]  # a large group of equal vectors
    odd = [(1, None), (2, []), (3, [1.0] * 5), (4, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (5, [float("nan")] * 6), (6, [float("inf")] * 6)]
    table = spark.createDataFrame([(i, v, "x") for i, v in good + odd], VECTORS).repartition(4)
    got = cluster_vectors(table, clusters=5, rounds=4, dimensions=6)
    assert sorted(map(tuple, got.collect())) == plain_clusters(good, 5, 4)


def test_few_no_and_too_large_vectors(spark):
    few = [(9, [0.5, -0.5]), (8, [0.5, -0.5]), (7, [100.0, 3.0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in few], VECTORS)
    assert sorted(map(tuple, cluster_vectors(table, 8, 3, 2).collect())) == plain_clusters(few, 8, 3)
    assert cluster_vectors(table, dimensions=3).collect() == []
    with pytest.raises(ValueError):
        cluster_vectors(spark.createDataFrame([(1, [1e9, 0.0], "x")], VECTORS), dimensions=2)


def test_bounds_rule_out_most_centroids():
    draw = np.random.default_rng(4)
    centroids = draw.integers(-4000, 4000, (8, 64))
    vectors = centroids[draw.integers(0, 8, 5000)] + draw.integers(-300, 300, (5000, 64))
    pivots = Pivots.chosen(centroids)
    near, distance, compared = nearest_centroids(vectors, pivots.apexes(vectors), centroids, pivots)
    every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (near == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert compared < 2 * len(vectors)
