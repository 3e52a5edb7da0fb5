"""Finding benchmark text in training documents with suffix arrays.

Every slice of documents gets a suffix array over its words, without the places
whose next words the benchmark doesn't know.  Each suffix of a
benchmark item is looked up in it by binary search, which gives all places where
the suffix's first words occur; places that continue each other are one longer
verbatim match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.memory import frugal
from ledgerflow.llm.session import table
from ledgerflow.llm.textbytes import byte_table, gather_runs, pieces_of, span_hashes, text_bytes, word_spans

WINDOW = 10
# Benchmark text that one pass over the documents looks for.
BYTES_PER_PASS = 32 << 20

# Words are runs of letters, digits and non-ASCII characters.
_FOLD = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
_FOUND = "array<struct<item:string,start:bigint,words:bigint>>"


def _words(column) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts, and each text's first word."""
    data, offsets = text_bytes(column)
    folded = _FOLD[data]
    starts, ends, first = word_spans(folded, offsets)
    return span_hashes(folded, starts, ends), first


def suffix_array(text: np.ndarray, shortest: int, depth: int) -> np.ndarray:
    """The places that start a run of `shortest` or more numbered words, in the
    order of the `depth` words from there on.  text ends in `depth` zeros."""
    unknown = np.flatnonzero(text == 0)
    places = np.flatnonzero(text)
    places = places[unknown[np.searchsorted(unknown, places)] - places >= shortest]
    return places[np.lexsort([text[places + k] for k in range(depth - 1, -1, -1)])]


class Benchmark:
    """The suffixes of benchmark items, as numbers of distinct words; 0 is no word."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        hashes, first = _words(pa.array([t for _, t in items], pa.string()))
        self.names = [i for i, _ in items]
        self.vocabulary = np.unique(hashes)
        numbers = np.append(np.searchsorted(self.vocabulary, hashes) + 1, np.zeros(window, np.int64))
        sizes = np.diff(first)
        count = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        self.item = np.repeat(np.arange(len(items)), count)
        self.place = np.arange(len(self.item)) - np.repeat(np.cumsum(count) - count, count)
        self.length = np.minimum(sizes, window)[self.item]
        self.suffixes = numbers[(first[:-1][self.item] + self.place)[:, None] + np.arange(window)]
        self.window = window

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The benchmark's number for each word; 0 for one that it doesn't have."""
        if len(self.vocabulary) == 0:
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def _search(self, text: np.ndarray, order: np.ndarray, after_equal: bool) -> np.ndarray:
        """For each suffix, how many places of the suffix array come before its
        first words (or before and with them)."""
        low, high = np.zeros(len(self.item), np.int64), np.full(len(self.item), len(order))
        compared = np.arange(self.window) < self.length[:, None]
        while (open_ := low < high).any():
            middle = (low + high) // 2
            there = text[order[np.minimum(middle, len(order) - 1)][:, None] + np.arange(self.window)]
            differs = (there != self.suffixes) & compared
            at = differs.argmax(axis=1)
            row = np.arange(len(at))
            before = np.where(differs[row, at], there[row, at] < self.suffixes[row, at], after_equal)
            low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
        return low

    def matches(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """The longest verbatim matches in texts that lie end to end: text, item,
        first word in the text, number of words; ordered by text."""
        # A 0 between texts keeps matches inside them.
        text = np.insert(self.numbers(hashes), first[1:-1], 0) if len(first) > 2 else self.numbers(hashes)
        begins = first[:-1] + np.arange(len(first) - 1)
        if len(self.item) == 0:
            return (np.zeros(0, np.int64),) * 4
        text = np.append(text, np.zeros(self.window, np.int64))
        order = suffix_array(text, self.length.min(), self.window)
        low, high = self._search(text, order, False), self._search(text, order, True)
        count = high - low
        place, query = gather_runs(order, low, count), np.repeat(np.arange(len(count)), count)
        item, shift = self.item[query], place - self.place[query]
        by = np.lexsort((place, shift, item))
        place, item, shift, length = place[by], item[by], shift[by], self.length[query][by]
        new = np.ones(len(place), bool)
        new[1:] = (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (place[1:] != place[:-1] + 1)
        head = np.flatnonzero(new)
        tail = np.append(head[1:], len(place)) - 1 if len(place) else head
        owner = np.searchsorted(begins, place[head], "right") - 1
        found = np.argsort(owner, kind="stable")
        start, words = place[head] - begins[owner], place[tail] - place[head] + length[tail]
        return owner[found], item[head][found], start[found], words[found]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """docs with n_words, n_hit (words inside a match) and matches.

    A match is a run of `window` words or more that a document shares with an
    item (item_id, text), or the whole of a shorter item: matches lists item,
    first word and number of words.  Case and punctuation don't count.  A null
    text has no words, and an item without words matches nothing.  Repeated rows
    stay; input columns named like the results are replaced.

    The benchmark is looked for in passes of at most BYTES_PER_PASS of its text,
    all in one scan of docs.
    """
    kept = docs.drop("n_words", "n_hit", "matches")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = total // BYTES_PER_PASS + 1
    out = kept.withColumns({"n_words": F.lit(0).cast("bigint"), "matches": F.array().cast(_FOUND)})
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        out = out.mapInArrow(_finder(Benchmark([(r["item"], r["text"]) for r in part], window)), out.schema)
    # Overlapping matches count once: go along them and add what lies beyond the furthest end.
    hit = F.aggregate(
        F.array_sort(F.transform("matches", lambda m: F.struct(m["start"], (m["start"] + m["words"]).alias("end")))),
        F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda a, m: F.struct(F.greatest(a["end"], m["end"]).alias("end"), (a["n"] + F.greatest(m["end"] - F.greatest(a["end"], m["start"]), F.lit(0))).alias("n")),
        lambda a: a["n"],
    )
    return out.withColumn("n_hit", hit)


def _finder(benchmark: Benchmark):
    @frugal
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches):
            hashes, first = _words(batch.column("text"))
            owner, item, start, words = benchmark.matches(hashes, first)
            found = batch.column("matches").to_pylist() if len(owner) else None
            for o, i, s, w in zip(owner.tolist(), item.tolist(), start.tolist(), words.tolist()):
                found[o].append({"item": benchmark.names[i], "start": s, "words": w})
            new = {"n_words": pa.array(np.diff(first)), "matches": pa.array(found, batch.schema.field("matches").type) if found else batch.column("matches")}
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(k)) for k, c in enumerate(batch.schema.names)], batch.schema.names)

    return find


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The docs that share no match with the benchmark, with their own columns."""
    return find_benchmark(docs, benchmark, window).where(F.size("matches") == 0).select(*docs.columns)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much benchmark text each document holds, and of which items."""
    found = find_benchmark(table(spark, tables_dir, "documents", "doc_id", "text"), table(spark, tables_dir, "benchmark", "item_id", "text"))
    items = F.array_sort(F.array_compact(F.array_distinct("matches.item")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"), F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.coalesce(F.array_max("matches.words"), F.lit(0)).alias("longest_match"),
    )
