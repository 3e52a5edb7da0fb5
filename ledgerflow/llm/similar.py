"""Near-duplicate documents: an exact Jaccard join on sets of word n-grams.

Two sets this similar share one of their first few n-grams, whatever the order,
as long as it is the same for all.  Common n-grams come last in it.  Documents
that share a first n-gram are sorted by size; only sizes close enough are
compared.  A bitmap of each set bounds the overlap from above, and what passes
is settled by intersecting the sorted sets.

Neighbours in size are compared first, then those a few places apart, then the
rest.  Documents that earlier links already tie together need no further
comparison, so a large group of copies costs little more than a few comparisons
for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.memory import frugal
from ledgerflow.llm.session import discard, partitions, stored, table
from ledgerflow.llm.textbytes import NOT_SPACE, SPACED_WORDS, contains, distinct, mix, pieces_of, sequence_hashes, span_hashes, text_bytes, word_spans

SHINGLE = 5
SIMILARITY = 80  # percent
# Bits of the small bitmap that goes with every first n-gram, and of the largest.
BITS = 1024
MOST_BITS = 1 << 16
# So many of the commonest n-grams are moved to the end of the order; it only affects speed.
COMMON = 100_000
# How far apart in size documents are compared before the rest, in places.
REACH = 4
# With a first n-gram go so many others of its document, to tell that a pair has met at one of them.
EARLIER = 4
# Size of the filter that finds the texts of wanted documents: 8 MB, however many there are.
FILTER_BITS = 1 << 26
# Bytes of text whose n-grams are made together.
PIECE = 1 << 20


def shingle_sets(column, size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted hashes of each text's word n-grams; a shorter text's words are one."""
    data, offsets = text_bytes(column)
    folded = SPACED_WORDS[data]
    starts, ends, first = word_spans(folded, offsets, NOT_SPACE[data])
    words = span_hashes(folded, starts, ends)
    runs = sequence_hashes(words, size)
    return [distinct(np.sort(runs[a : b - size + 1])) if b - a >= size else sequence_hashes(words[a:b], b - a) if b > a else runs[:0] for a, b in zip(first, first[1:])]


def _lists(values: list[np.ndarray]) -> pa.Array:
    bounds = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(bounds, np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64))


def _bitmap(hashes: np.ndarray, size: int = BITS) -> bytes:
    bits = np.zeros(size, np.uint8)
    bits[hashes % np.uint64(size)] = 1
    return np.packbits(bits).tobytes()


def _wide_bitmap(hashes: np.ndarray) -> bytes:
    """A bitmap with two bits or more for each member, as far as MOST_BITS allows."""
    return _bitmap(hashes, min(max(BITS, 1 << (2 * len(hashes)).bit_length()), MOST_BITS))


def _folded(column, words: int) -> np.ndarray:
    """Bitmaps of one size as rows of fewer words; a bit is set if one that falls on it is."""
    maps = np.frombuffer(b"".join(column.to_pylist()), np.uint64)
    return np.bitwise_or.reduce(maps.reshape(len(column), -1, words), axis=1)


def _bitmaps(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, BITS // 64)


def _can_overlap(n: np.ndarray, bits: np.ndarray, other_n: np.ndarray, other_bits: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs of sets can be similar enough: each bit that only one set
    has stands for a member or more that the other lacks."""
    most = np.minimum(n - np.bitwise_count(bits & ~other_bits).sum(axis=1, dtype=np.int64), other_n - np.bitwise_count(other_bits & ~bits).sum(axis=1, dtype=np.int64))
    return most * (100 + percent) >= percent * (n + other_n)


def _common_shingles(docs: DataFrame) -> np.ndarray:
    """N-grams that several documents of a slice share, commonest first."""

    @frugal
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, 8 << 20):
            sets = [s for piece in pieces_of(iter([batch]), PIECE) for s in shingle_sets(piece.column("text"))]
            every = np.concatenate([np.zeros(0, np.uint64), *sets])
            every.sort()
            head = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else np.zeros(0, np.int64)
            times = np.diff(np.append(head, len(every)))
            often = times >= 4
            yield pa.RecordBatch.from_arrays([pa.array(every[head[often]].view(np.int64)), pa.array(times[often])], ["shingle", "n"])

    found = docs.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    return found.orderBy(F.desc("n"), "shingle").limit(COMMON).toArrow().column("shingle").to_numpy().view(np.uint64)


def _describe(docs: DataFrame, percent: int) -> DataFrame:
    """Each document's set size, a digest of the set, its bitmaps and its first n-grams."""
    common = _common_shingles(docs)
    by_hash = np.argsort(common)
    ordered = common[by_hash]

    @frugal
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, PIECE):
            sets = shingle_sets(batch.column("text"))
            first = []
            for s in sets:
                late = contains(ordered, s)
                places = by_hash[np.searchsorted(ordered, s[late])]
                order = np.concatenate([s[~late], s[late][np.argsort(-places)]])
                first.append(order[: len(s) - -(-len(s) * percent // 100) + 1])
            digests = [np.bitwise_xor.reduce(mix(s + np.uint64(k)), initial=0) for k in (1, 2) for s in sets]
            maps = [pa.array([draw(s) for s in sets], pa.binary()) for draw in (_bitmap, _wide_bitmap)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *[pa.array(np.array(d, np.uint64).view(np.int64)) for d in (digests[: len(sets)], digests[len(sets) :])], *maps, _lists(first)],
                ["doc_id", "n", "digest", "digest2", "bitmap", "wide", "first"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id bigint, n bigint, digest bigint, digest2 bigint, bitmap binary, wide binary, first array<bigint>")


def _with_earlier(shared: DataFrame) -> DataFrame:
    """shared with the n-grams that come just before each one in its document; 0 for none."""
    by_shingle = Window.partitionBy("doc").orderBy("shingle")
    return shared.withColumns({f"earlier{k}": F.lag("shingle", k, 0).over(by_shingle) for k in range(1, EARLIER + 1)})


def _meetings(shared: DataFrame, percent: int, reach: int | None = None) -> DataFrame:
    """Pairs (a, b) of documents of different components that share a first
    n-gram, are close in size and whose bitmaps leave room for enough overlap.

    Rows come sorted by n-gram and size, so a row's partners follow it closely.
    Those of equal size are in another order for each n-gram, so a document meets
    other partners at each.  All rows are compared with their k-th follower at once, up to `reach`.
    Without `reach`, all pairs are found, and one that shares an earlier n-gram
    is left to that: the first that both have is never left out.  A pair can
    still come more than once."""

    @frugal
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            new = [batch.column(c).to_numpy() for c in ("shingle", "n", "doc", "component")]
            new.append(_bitmaps(batch.column("bitmap")))
            new.append(np.column_stack([batch.column(f"earlier{k}").to_numpy() for k in range(1, EARLIER + 1)]))
            old = len(kept[0]) if kept else 0
            shingle, n, doc, component, bits, earlier = [np.concatenate(x) for x in zip(kept, new)] if kept else new
            left, k = np.arange(len(doc)), 1
            while (reach is None or k <= reach) and len(left := left[left + k < len(doc)]):
                right = left + k
                near = (shingle[left] == shingle[right]) & (n[left] * 100 >= n[right] * percent)
                left, right = left[near], right[near]
                test = (right >= old) & (component[left] != component[right])
                a, b = left[test], right[test]
                passed = _can_overlap(n[a], bits[a], n[b], bits[b], percent)
                a, b = a[passed], b[passed]
                if reach is None:
                    met = ((earlier[a][:, :, None] == earlier[b][:, None, :]) & (earlier[a] != 0)[:, :, None]).any(axis=(1, 2))
                    a, b = a[~met], b[~met]
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(doc[a], doc[b])), pa.array(np.maximum(doc[a], doc[b]))], ["a", "b"])
                k += 1
            tail = (shingle == shingle[-1:]) & (n * 100 >= n[-1:] * percent)
            kept = [x[tail] for x in (shingle, n, doc, component, bits, earlier)]

    return _with_earlier(shared).repartition(partitions(shared.sparkSession), "shingle").sortWithinPartitions("shingle", "n", F.xxhash64("shingle", "doc")).mapInArrow(pairs, "a bigint, b bigint")


def _plausible(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose wide bitmaps leave room for enough overlap."""

    @frugal
    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m, bits, other = (batch.column(c) for c in ("n", "m", "bits", "other"))
            n, m = n.to_numpy(), m.to_numpy()
            sizes = np.stack([pc.binary_length(bits).to_numpy(), pc.binary_length(other).to_numpy()], axis=1)
            passed = np.zeros(batch.num_rows, bool)
            for size in np.unique(sizes, axis=0):
                rows = np.flatnonzero((sizes == size).all(axis=1))
                left, right = (_folded(c.take(pa.array(rows)), int(size.min()) // 8) for c in (bits, other))
                passed[rows] = _can_overlap(n[rows], left, m[rows], right, percent)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(passed))

    maps = described.select("doc_id", "n", "wide")
    return pairs.join(maps.toDF("a", "n", "bits"), "a").join(maps.toDF("b", "m", "other"), "b").mapInArrow(test, "a bigint, b bigint")


def _filter_of(ids: DataFrame) -> np.ndarray:
    """A bit for the hash of each doc_id, packed in 64-bit words."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = ids.select(F.shiftright(place, 6).cast("int").alias("word"), F.expr(f"shiftleft(1L, int(pmod(xxhash64(doc_id), {FILTER_BITS}) & 63))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return bits


def _sets_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the documents with these ids.

    A filter of fixed size drops most other texts where they are read, so that
    only sets of n-grams are moved, and few of them in vain."""
    wanted = _filter_of(ids)

    @frugal
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            batch = batch.filter(pa.array((wanted[place >> 6] >> (place & 63)) & 1 == 1))
            for piece in pieces_of(iter([batch]), PIECE):
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), _lists(shingle_sets(piece.column("text")))], ["doc_id", "shingles"])

    placed = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("place"))
    sets = placed.mapInArrow(read, "doc_id bigint, shingles array<bigint>")
    return sets.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def _similar(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough, by exact intersection; stored."""

    @frugal
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                every = np.concatenate([x.values.to_numpy(), y.values.to_numpy()])
                every.sort(kind="stable")
                common = int((every[1:] == every[:-1]).sum())
                similar.append(100 * common >= percent * (len(every) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(similar, pa.bool_()))

    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(_sets_of(needed, docs), "sets")
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    links = stored(both.mapInArrow(check, "a bigint, b bigint"), "links")
    discard(sets)
    return links


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of docs (doc_id, text).

    Documents link when their sets of 5-word n-grams overlap by `percent` of
    their union or more; component_id is the smallest doc_id that links reach.
    Letters A-Z count as lower case.  A text with fewer words is one n-gram; a
    null or empty one has none and links with nothing.  doc_id must not be null;
    rows that repeat one count as one document if their texts are equal.
    """
    docs = docs.where("doc_id is not null")
    same = ["n", "digest", "digest2"]
    # Empty sets get digests of their own.
    described = stored(_describe(docs, percent).withColumn("digest", F.when(F.col("n") == 0, F.xxhash64("doc_id")).otherwise(F.col("digest"))), "shingles")
    # Of documents with equal sets, only the first takes part in the search.
    ours = stored(described.groupBy(*same).agg(F.min("doc_id").alias("doc"), F.any_value("bitmap").alias("bitmap"), F.any_value("wide").alias("wide"), F.any_value("first").alias("first")), "distinct")
    leader = ours.select(F.col("doc").alias("leader"), *same)
    members = stored(described.select("doc_id", *same).join(leader, same).select("doc_id", "n", "leader"), "members")
    discard(described)

    by_size = Window.partitionBy("shingle").orderBy("n", "doc")
    firsts = ours.select("doc", "n", F.explode("first").alias("shingle"))
    shared = stored(firsts.withColumns({"before": F.lag("doc").over(by_size), "before_n": F.lag("n").over(by_size), "after": F.lead("doc").over(by_size)}).where("before is not null or after is not null").drop("after"), "shared")
    maps = stored(ours.select(F.col("doc").alias("doc_id"), "n", "bitmap", "wide"), "bitmaps")
    discard(ours)

    neighbours = stored(shared.where(F.col("before_n") * 100 >= F.col("n") * percent).select(F.least("before", "doc").alias("a"), F.greatest("before", "doc").alias("b")).distinct(), "neighbours")
    pairs = stored(_plausible(neighbours, maps, percent), "pairs")
    links = _similar(pairs, docs, percent)
    tied = components(links)
    discard(pairs, links)
    compared = [neighbours]
    for reach in (REACH, None):
        named = shared.join(tied.select(F.col("node").alias("doc"), "component"), "doc", "left").select("shingle", "n", "doc", F.coalesce("component", "doc").alias("component"))
        mixed = named.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
        open_ = named.join(mixed, "shingle").join(maps.select(F.col("doc_id").alias("doc"), "bitmap"), "doc")
        close = stored(_meetings(open_, percent, reach).distinct().join(reduce(DataFrame.union, compared), ["a", "b"], "left_anti"), "close")
        compared.append(close)
        pairs = stored(_plausible(close, maps, percent), "pairs")
        links, before = _similar(pairs, docs, percent), tied
        tied = components(before.toDF("a", "b").union(links))
        discard(pairs, links, before)
    discard(shared, maps, *compared)
    return members.join(tied.toDF("leader", "component"), "leader", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "leader").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """docs without those that are near copies of one with a smaller doc_id."""
    copies = near_duplicates(docs, percent).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, tables_dir, "documents", "doc_id", "text"))
