"""Periodic runs against a plain search over all periods, on texts made up for the test."""

import hashlib
import random
import re
from fractions import Fraction

import numpy as np

from ledgerflow.llm.periodic import find_runs, periodic_runs, run_report


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period) and not any(
                period % d == 0 and all(words[k] == words[k + d] for k in range(start, start + length - d)) for d in range(1, period)
            ):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


def made_up_words(draw):
    words = []
    while len(words) < draw.choice([0, 5, 60, 300, 900]):
        root = [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.randint(1, draw.choice([3, 10, 40, 100])))]
        words += (root * 12)[: int(len(root) * draw.uniform(1, 9))]
        if draw.random() < 0.3:
            words = words + words[-60:]
    return words


def test_finds_exactly_the_runs_of_a_plain_search():
    draw = random.Random(5)
    for _ in range(150):
        texts = [made_up_words(draw) for _ in range(draw.randint(1, 6))]
        bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
        words = np.array([w for i, t in enumerate(texts) for w in [*t, -1 - i]], np.int64)
        assert sorted(find_runs(words, bounds)) == [(start + b, *rest) for b, t in zip(bounds.tolist(), texts) for start, *rest in plain_runs(t)]


def test_report_on_odd_texts(spark):
    long = " ".join(f"w{i % 701}" for i in range(9000))
    texts = [None, "", " \t", "a a a a a", "a a\na a\ta  a", "x y " * 3 + "x", "x y " * 4 + "tail", "é à " * 5 + "b b b b b b b", "a a " * 6, long, long]
    schema = "doc_id bigint, text string, runs string, collapsed int"
    docs = spark.createDataFrame([(i, t, "kept out", 1) for i, t in enumerate(texts)] + [(None, "q q q q q q", "", 1)], schema)
    got = {r.doc_id: r for r in run_report(periodic_runs(docs)).collect()}
    assert len(got) == len(texts) + 1 and got[None].n_runs == 1
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 9000 else [(0, 9000, 701)]
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        row = got[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()
    assert run_report(periodic_runs(docs.limit(0))).count() == 0
