"""Stretches of a text in which the same few words come again and again.

A run is a stretch of words with smallest period q (words q apart are the same)
that holds its period at least four times and cannot be made longer.

Runs with a period of under eight words are found by comparing words that far
apart.  Longer periods are found at scales of 8, 16, 32 ... words.  At a scale of
t words, a string synchronising set picks about every t-th position by the hashes
of the next 2t words alone, so wherever words repeat, the same positions are
picked again.  Two neighbouring picks with equal context propose their distance
as a period.  Stretches with a period of at most t / 4 would fill the set with
picks; they are known from smaller scales by then, and are left out of it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.textbytes import pieces_of

LEAST_REPEATS = 4
LEAST_WORDS = 6
SMALL = 8
_NONE = np.uint64(2**64 - 1)


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]])))
    return edges[::2], edges[1::2]


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each pair of hashes."""
    value = (left ^ (left >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + right
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(32))


def _ahead(values: np.ndarray, by: int, rest: int) -> np.ndarray:
    """The value `by` places further on, and `rest` past the end."""
    moved = np.full(len(values), rest, values.dtype)
    if by < len(values):
        moved[:-by] = values[by:]
    return moved


def _runs_in(words: np.ndarray, start: int, end: int, period: int) -> list[tuple[int, int, int]]:
    """The runs with this period that reach into words[start:end], each at full length."""
    step = 64
    while start > 0 and words[start - 1] == words[start - 1 + period]:
        near = words[max(0, start - step) : start] != words[max(0, start - step) + period : start + period]
        start = max(0, start - step) + (np.flatnonzero(near)[-1] + 1 if near.any() else 0)
        step *= 2
    step = 64
    while end < len(words) and words[end] == words[end - period]:
        near = words[end : end + step] != words[end - period : min(end + step, len(words)) - period]
        end += np.flatnonzero(near)[0] if near.any() else len(near)
        step *= 2
    firsts, lasts = _stretches(words[start : end - period] == words[start + period : end])
    long = lasts - firsts + period >= max(LEAST_WORDS, LEAST_REPEATS * period)
    return [(start + int(a), int(b - a) + period, period) for a, b in zip(firsts[long], lasts[long])]


def _small_periods(words: np.ndarray) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, SMALL):
        starts, ends = _stretches(words[:-period] == words[period:])
        long = ends - starts + period >= max(LEAST_WORDS, LEAST_REPEATS * period)
        for a, b in zip(starts[long].tolist(), (ends[long] + period).tolist()):
            if not any(period % d == 0 and (words[a : b - d] == words[a + d : b]).all() for d in range(1, period)):
                found.append((a, b - a, period))
    return found


def _picked(hashes: np.ndarray, known: np.ndarray, scale: int) -> np.ndarray:
    """Positions of the synchronising set.

    hashes has the hash of the next `scale` words of every position.  A position is
    picked when it, or the one `scale` further on, has the smallest of the hashes from
    the one to the other; known periodic positions don't count for that."""
    hashes = np.where(known, _NONE, hashes)
    least, width = hashes, 1
    while width < scale:
        least = np.minimum(least, _ahead(least, width, _NONE))
        width *= 2
    least = np.minimum(least, _ahead(hashes, scale, _NONE))
    return np.flatnonzero((least != _NONE) & ((least == hashes) | (least == _ahead(hashes, scale, _NONE))))


def _proposed(picks: np.ndarray, context: np.ndarray, scale: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of stretches that equal contexts make likely."""
    order = np.lexsort((picks, context))
    picks, context = picks[order], context[order]
    distance = np.diff(picks)
    close = (context[1:] == context[:-1]) & (distance >= scale) & (distance < 2 * scale)
    first, period = picks[:-1][close], distance[close]
    order = np.lexsort((first, period))
    first, period = first[order], period[order]
    if not len(first):
        return []
    new = np.flatnonzero(np.concatenate([[True], (np.diff(period) != 0) | (np.diff(first) > 2 * scale)]))
    last = np.append(new[1:], len(first)) - 1
    start, end, period = first[new], first[last] + period[last] + 2 * scale, period[new]
    # Up to `scale` words on either side of the outermost picks belong to the run too.
    likely = end - start >= LEAST_REPEATS * period - 2 * scale
    return list(zip(start[likely].tolist(), end[likely].tolist(), period[likely].tolist()))


def find_runs(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of texts that lie one after the other in words.

    words holds a number for each word, and after each text one that occurs nowhere
    else.  bounds has the start of each text, and the end of all."""
    if len(words) < LEAST_WORDS:
        return []
    found = _small_periods(words)
    sizes = np.diff(bounds)
    place = np.arange(len(words))
    hashes = _joined(words.astype(np.uint64), np.full(len(words), 7, np.uint64))
    runs = np.array(found, np.int64).reshape(-1, 3)
    scale = 1
    while True:
        if scale >= SMALL:
            keep = np.repeat(sizes > LEAST_REPEATS * scale, sizes)
            sizes = sizes[sizes > LEAST_REPEATS * scale]
            if not len(sizes):
                return found
            words, place, hashes = words[keep], place[keep], hashes[keep]
            longer = _joined(hashes, _ahead(hashes, scale, 0))
            # Windows of `scale` words inside a run with a much shorter period.
            inside = runs[(LEAST_REPEATS * runs[:, 2] <= scale) & (runs[:, 1] >= scale)]
            first = np.searchsorted(place, inside[:, 0])
            here = first < len(place)
            here[here] = place[first[here]] == inside[here, 0]
            first, length = first[here], inside[here, 1]
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, first + length - scale + 1, -1)
            picks = _picked(hashes, np.cumsum(change[:-1]) > 0, scale)
            more = {r for guess in _proposed(picks, longer[picks], scale) for r in _runs_in(words, *guess)}
            more = [(int(place[start]), length, period) for start, length, period in more]
            found += more
            runs = np.concatenate([runs, np.array(more, np.int64).reshape(-1, 3)])
        else:
            longer = _joined(hashes, _ahead(hashes, scale, 0))
        hashes, scale = longer, 2 * scale


def _marked(texts: pa.Array) -> tuple[list, list]:
    """The runs of each text, and its words without the repetitions."""
    split = [t.as_py().encode().split() if t.is_valid else [] for t in texts]  # splits at the ASCII white space
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    bounds = np.cumsum([0] + [len(w) + 1 for w in split])
    words = np.empty(bounds[-1], np.int64)
    for i, text in enumerate(split):
        words[bounds[i] : bounds[i + 1] - 1] = np.fromiter(map(numbers.__getitem__, text), np.int64, len(text))
        words[bounds[i + 1] - 1] = -1 - i
    runs = sorted(find_runs(words, bounds))
    change = np.zeros(len(words) + 1, np.int64)
    by_text: list[list] = [[] for _ in split]
    for (start, length, period), text in zip(runs, np.searchsorted(bounds, [r[0] for r in runs], "right") - 1):
        change[start + period] += 1
        change[start + length] -= 1
        by_text[text].append({"start": start - int(bounds[text]), "length": length, "period": period})
    gone = np.cumsum(change) > 0
    left = []
    for i, text in enumerate(split):
        if by_text[i]:
            text = [text[k] for k in np.flatnonzero(~gone[bounds[i] : bounds[i + 1] - 1])]
        left.append(b" ".join(text).decode())
    return by_text, left


RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed for every row of docs (doc_id, text).

    Words are what ASCII white space separates, numbered from 0, and compared
    exactly.  runs lists all runs by start, then period.  collapsed has the text's
    words joined by one space, without those that a run only repeats: the ones after
    its first period.  A null, empty or blank text has no runs and an empty collapsed
    text.  Repeated rows and null ids are kept; an empty table gives an empty result.
    Other columns are ignored, whatever their names.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in pieces_of(batches):
            runs, left = _marked(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, kind), pa.array(left, pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(mark, f"doc_id bigint, runs {RUNS}, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """One row per row of periodic_runs: how many runs it has, the one that repeats most
    often, and digests of all runs and of the collapsed text.

    The one that repeats most has the greatest length / period; ties go to the smallest
    start, then period.  Its four columns are null where there is no run."""
    better = lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    best = F.aggregate("runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"), better)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("best.start").alias("start"),
        F.col("best.length").alias("length"),
        F.col("best.period").alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
