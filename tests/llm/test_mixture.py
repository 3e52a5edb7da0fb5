"""Source mixing against a plain water-filling, on document sizes made up for the test."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.mixture import cycled_weights, mix_documents, word_count

DOCS = "doc_id bigint, source string, size bigint, target string, weight int"


def plain_targets(sizes, weights, epochs):
    total, held = sum(sizes.values()), set()
    while True:
        open_ = [s for s in sizes if s not in held]
        level = (total - sum(epochs * sizes[s] for s in held)) / sum(weights[s] for s in open_) if open_ else 0
        full = {s for s in open_ if level * weights[s] > epochs * sizes[s]}
        if not full:
            return {s: epochs * sizes[s] if s in held else level * weights[s] for s in sizes}
        held |= full


def test_mix_of_uneven_sources(spark):
    rows = [(i, "big", 100 + i % 7) for i in range(3000)] + [(10_000 + i, "tiny", 3) for i in range(5)] + [(20_000 + i, "small", 50) for i in range(20)]
    rows += [(30_000, "one long", 40_000), (30_001, None, 900), (30_002, None, None), (30_003, "", 0), (None, "big", 10), (7, "big", 107), (7, "big", 107)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS).repartition(5)
    weights = cycled_weights(docs, (1, 2, 3))
    weight = {r.source: r.weight for r in weights.collect()}
    assert weight == {"": 1, "big": 2, "one long": 3, "small": 1, "tiny": 2, None: 3}
    mix = mix_documents(docs, weights)
    got = mix.collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, source, size in rows:
        sizes[source] += size or 0
    want = plain_targets(sizes, weight, 3)
    source_of = {r[0]: r[1] for r in rows}
    assert sorted((r.doc_id or -1, r["size"]) for r in got) == sorted((r[0] or -1, r[2] or 0) for r in rows)
    for r in got:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert want["tiny"] == 3 * 15  # held at three times its size
    # One document of a source may be cut; all others come a whole number of times.
    assert sum(r.taken % r["size"] != 0 for r in got if r["size"]) <= len(sizes)
    again = mix_documents(docs.repartition(2), weights)
    assert again.exceptAll(mix).count() == 0 and mix.exceptAll(again).count() == 0


def test_documents_are_picked_from_all_over_a_source(spark):
    rows = [(i, "a", 10, None, None) for i in range(1000)] + [(5000 + i, "b", 10, None, None) for i in range(1000)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, weight double")
    once = [r.doc_id for r in mix_documents(docs, weights).where("source_size = 10000 and doc_id < 1000 and taken > 0").collect()]
    assert len(once) == 500 and 200 < sum(i < 500 for i in once) < 300


def test_no_documents_and_missing_weights(spark):
    none = spark.createDataFrame([], DOCS)
    assert mix_documents(none, cycled_weights(none, (1, 2))).collect() == []
    with pytest.raises(ValueError):
        mix_documents(spark.createDataFrame([(1, "a", 5, None, None)], DOCS), cycled_weights(none, (1,)))


def test_word_count(spark):
    texts = [(None,), ("",), (" \t\n",), ("a b\x0bc",), ("one word two",)]
    assert [r[0] for r in spark.createDataFrame(texts, "t string").select(word_count(F.col("t"))).collect()] == [0, 0, 0, 3, 2]
