"""Removing passages that an earlier document already holds, to the byte.

Documents are kept in blocks.  In every run of `length` bytes one place, the
anchor, is picked by a hash of the next bytes, so equal runs have equal anchors.
Only text around anchors that several documents share can repeat; it is cut into
short segments, which meet by anchor.  Where all documents have the same segment
around an anchor, its hash is enough.  Where they differ, the segments themselves
are moved, and their collection is put in suffix order (see collection_bwt),
which shows equal runs and the first document that holds them.  Where text around
one anchor differs too often for that, as beside a line that very many documents
hold, runs meet by their hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import block_of, in_blocks, single_blocks
from ledgerflow.llm.collection_bwt import suffix_order
from ledgerflow.llm.memory import frugal
from ledgerflow.llm.session import discard, partitions, stored, table, widened
from ledgerflow.llm.textbytes import binaries, contains, distinct, eight_bytes, gather_runs, mix, pieces_of, span_hashes, text_bytes

LENGTH = 50
# Segments put in order together.  An anchor with more goes run by run instead.
COLLECTION = 4000
# Blocks of documents for each part of a shuffle, which evens out their sizes.
BLOCKS = 4
# Bytes of text whose anchors are picked together.
PIECE = 1 << 20
# Bytes that pick an anchor.
GRAM = 20
_A = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_SEGMENTS = pa.schema({"code": pa.int64(), "key": pa.int64(), "doc": pa.int64(), "start": pa.int64(), "size": pa.int64(), "alike": pa.bool_(), "first": pa.bool_(), "segment": pa.binary()})


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each segment, the text of a stretch of runs with one anchor: its start
    and size, the anchor's hash and its own.  Runs don't cross texts."""
    starts = np.maximum(np.diff(offsets) - length + 1, 0)
    if starts.sum() == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    at = eight_bytes(np.concatenate([data, np.zeros(8, np.uint8)]))
    n = len(data) - GRAM + 1
    hashes = at[:n].copy()
    for k in [*range(8, GRAM - 8, 8), GRAM - 8]:
        hashes = hashes * _A + at[k : n + k]
    hashes = mix(hashes)
    least = (hashes & _LOW) << np.uint64(32) | np.arange(n, dtype=np.uint64)
    width, window = 1, length - GRAM + 1
    while width < window:  # the smallest hash of a growing window
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = gather_runs(np.arange(len(least)), offsets[:-1], starts)
    anchor = (least[place] & _LOW).astype(np.int64)
    new = np.ones(len(place), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(new)
    start, size = place[first], np.diff(np.append(first, len(place))) + length - 1
    own = size.astype(np.uint64)
    for k in range(0, int(size.max()), GRAM):  # the hashed places cover the segment
        own = own * _A + hashes[start + np.minimum(k, size - GRAM)]
    return start, size, hashes[anchor[first]], mix(own)


def _codes(hashes: np.ndarray, parts: int) -> np.ndarray:
    """An anchor's part and the half of its hash that did not pick it."""
    return (hashes & _LOW) % np.uint64(parts) << np.uint64(32) | hashes >> np.uint64(32)


def _one_key(codes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted codes, each once, with its first place and its key, or 0 if it has several."""
    head = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    least = np.minimum.reduceat(keys, head)
    return codes[head], head, np.where(least == np.maximum.reduceat(keys, head), least, np.uint64(0))


def _distinct_segments(named: DataFrame) -> DataFrame:
    return named.groupBy("code", "key").agg(F.min("first").alias("first"), F.max("segment").alias("segment"))


def _holders_by_run(segments: DataFrame, length: int) -> DataFrame:
    """For each segment, stretches of run starts with a document that holds these runs, the first one among them.

    No task gathers an anchor's segments: equal runs are aggregated before they are moved."""

    @frugal
    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes_of(pa.chunked_array([batch.column("segment")]))
            places = gather_runs(np.arange(len(data)), bounds[:-1], np.diff(bounds) - length + 1)
            row = np.searchsorted(bounds, places, "right") - 1
            code, key, first = (batch.column(c).to_numpy()[row] for c in ("code", "key", "first"))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (code, span_hashes(data, places, places + length).view(np.int64), key, first, places - bounds[row])], ["code", "run", "key", "first", "shift"])

    runs = segments.select("code", "key", "first", "segment").mapInArrow(runs_of, "code bigint, run bigint, key bigint, first bigint, shift bigint")
    # A segment's own first document holds all of its runs; only runs with an earlier holder are looked up.
    shared = runs.groupBy("code", "run").agg(F.min("first").alias("holder"), F.max("first").alias("last")).where("holder < last").drop("last")
    earlier = runs.join(shared, ["code", "run"]).where("holder < first")
    place = F.row_number().over(Window.partitionBy("code", "key", "holder").orderBy("shift"))
    stretches = earlier.withColumn("stretch", F.col("shift") - place).groupBy("code", "key", "holder", "stretch").agg(
        F.min("shift").alias("shift"), (F.count("*") + (length - 1)).alias("size"))
    columns = ["code", "key", "shift", "size", "holder"]
    whole = segments.select("code", "key", F.lit(0).cast("bigint").alias("shift"), F.length("segment").cast("bigint").alias("size"), F.col("first").alias("holder"))
    return whole.union(stretches.select(*columns))


def mark_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """docs with n_bytes, n_removed, n_spans and kept (the bytes that stay).

    A byte goes if it lies in a run of `length` bytes that also starts in a
    document with a smaller doc_id.  Texts are compared as UTF-8 bytes as they
    came in.  A null text is empty.  Rows with the same doc_id, or with none,
    never count against each other, and a row without doc_id keeps its text.
    Other columns stay; ones named like the results are replaced.
    """
    parts = partitions(docs.sparkSession)
    blocks = in_blocks(docs.drop("n_bytes", "n_removed", "n_spans", "kept"), parts, BLOCKS * parts)

    @frugal
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The anchors of the texts by part, each with its segment's hash, or 0 where segments
        differ; one that several texts share comes twice."""
        for batch in pieces_of(single_blocks(batches), PIECE):
            data, offsets = text_bytes(batch.column("text"))
            place, _, hashes, keys = _anchors(data, offsets, length)
            if len(place) == 0:
                continue
            codes, text = _codes(hashes, parts), np.searchsorted(offsets, place, "right")
            order = np.argsort(codes, kind="stable")
            codes, text = codes[order], text[order]
            codes, head, keys = _one_key(codes, keys[order])
            times = 1 + (np.maximum.reduceat(text, head) > text[head])
            codes, keys = np.repeat(codes, times), np.repeat(keys, times)
            part, first = np.unique(codes >> np.uint64(32), return_index=True)
            bounds = np.append(first, len(codes))
            lists = binaries((codes & _LOW).astype("<u4").view(np.uint8), bounds * 4), binaries(keys.view(np.uint8), bounds * 8)
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.repeat(batch.column("_block")[0], len(part)), *lists], ["part", "_block", "codes", "keys"])

    @frugal
    def answer(asked: pa.Table) -> pa.Table:
        """For each block, those of its anchors that occur more than once in all: with
        one segment everywhere (alike), or with several."""
        lists = [np.frombuffer(c.as_buffer(), "<u4") for c in asked.column("codes")]
        codes, keys = np.concatenate(lists), np.concatenate([np.frombuffer(k.as_buffer(), "<u8") for k in asked.column("keys")])
        order = np.argsort(codes, kind="stable")
        _, head, keys = _one_key(codes[order], keys[order])
        times = np.diff(np.append(head, len(order)))
        kind = np.empty(len(order), np.int8)
        kind[order] = np.repeat(np.where(times == 1, 0, np.where(keys != 0, 1, 2)), times)
        kinds = np.split(kind, np.cumsum([len(x) for x in lists])[:-1])
        found = [pa.array([distinct(x[k == wanted]).tobytes() for x, k in zip(lists, kinds)], pa.binary()) for wanted in (1, 2)]
        return pa.table([asked.column("part"), asked.column("_block"), *found], ["part", "_block", "alike", "several"])

    shared = blocks.select("_block", "text").mapInArrow(ask, "part int, _block int, codes binary, keys binary").groupBy("part").applyInArrow(
        answer, "part int, _block int, alike binary, several binary")

    @frugal
    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """The segments around shared anchors; `first` is set once for each one in a slice, at its first document."""
        alike, several = (np.sort(np.concatenate([np.zeros(0, np.uint64), *[
            np.frombuffer(c.as_buffer(), "<u4") | np.uint64(p << 32) for p, c in zip(answers.column("part").to_pylist(), answers.column(name))]])) for name in ("alike", "several"))
        found = []
        for batch in pieces_of(iter(texts.to_batches()), PIECE):
            data, offsets = text_bytes(batch.column("text"))
            place, size, hashes, keys = _anchors(data, offsets, length)
            codes = _codes(hashes, parts)
            differs = contains(several, codes)
            here = np.flatnonzero(differs | contains(alike, codes))
            row = np.searchsorted(offsets, place[here], "right") - 1
            doc = batch.column("doc_id").to_numpy()[row]
            order = np.lexsort([doc, keys[here], codes[here]])
            here, row, doc = here[order], row[order], doc[order]
            place, size, codes, keys, differs = place[here], size[here], codes[here], keys[here], differs[here]
            first = np.ones(len(here), bool)
            first[1:] = (codes[1:] != codes[:-1]) | (keys[1:] != keys[:-1])
            moved = first & differs
            segments = binaries(gather_runs(data, place[moved], size[moved]), np.concatenate([[0], np.cumsum(size[moved])]))
            found.append(pa.table([codes.view(np.int64), keys.view(np.int64), doc, place - offsets[row], size, ~differs, first, segments.take(pa.array(np.cumsum(moved) - 1, mask=~moved))], schema=_SEGMENTS))
        return pa.concat_tables(found) if found else _SEGMENTS.empty_table()

    # With the anchor's code, a segment's hash names it; its bytes are kept where they are compared.
    segments = stored(blocks.select("_block", "doc_id", "text").where("doc_id is not null").groupBy("_block").cogroup(shared.groupBy("_block")).applyInArrow(
        cut, "code bigint, key bigint, doc bigint, start bigint, size bigint, alike boolean, first boolean, segment binary"), "segments")

    @frugal
    def first_holders(found: pa.Table) -> pa.Table:
        """For each segment, stretches of run starts with the first document that holds these runs."""
        order = np.lexsort([found.column(c).to_numpy() for c in ("first", "key", "code")])
        code, key = (found.column(c).to_numpy()[order] for c in ("code", "key"))
        new = np.concatenate([[True], (code[1:] != code[:-1]) | (key[1:] != key[:-1])])
        found = found.take(pa.array(order[new]))  # each segment once, with its first document
        data, bounds = text_bytes_of(found.column("segment"))
        code, holder = found.column("code").to_numpy(), found.column("first").to_numpy()
        head = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
        # Every run of a segment has the same holder, unless other segments share the anchor.
        least = np.repeat(holder, np.diff(bounds))
        several = np.diff(np.append(head, len(code))) > 1
        chosen, group = np.flatnonzero(np.repeat(several, np.diff(np.append(head, len(code))))), np.repeat(np.arange(len(head)), np.diff(np.append(head, len(code))))
        cuts = np.searchsorted(group[chosen], group[chosen][::COLLECTION]) if len(chosen) else np.zeros(0, np.int64)
        for low, high in zip(cuts, [*cuts[1:], len(chosen)]):
            own = chosen[low:high]
            size = np.diff(bounds)[own]
            part = np.concatenate([[0], np.cumsum(size)])
            bytes_ = gather_runs(data, bounds[own], size)
            places, common = suffix_order(bytes_, part, length)
            if len(places):
                first = np.flatnonzero(common == 0)
                string = np.searchsorted(part, places, "right") - 1
                same = np.minimum.reduceat(holder[own][string], first)
                least[bounds[own][string] + places - part[string]] = np.repeat(same, np.diff(np.append(first, len(places))))
        starts = np.diff(bounds) - length + 1
        places = gather_runs(np.arange(len(data)), bounds[:-1], starts)
        string = np.searchsorted(bounds, places, "right") - 1
        value = least[places]
        new = np.ones(len(places), bool)
        new[1:] = (string[1:] != string[:-1]) | (value[1:] != value[:-1])
        head = np.flatnonzero(new)
        string = string[head]
        count = np.diff(np.append(head, len(places)))
        return pa.table({"code": code[string], "key": found.column("key").take(pa.array(string)),
                         "shift": places[head] - bounds[string], "size": count + length - 1, "holder": value[head]})

    named = segments.where("segment is not null").select("code", "key", F.col("doc").alias("first"), "segment")
    crowded = stored(named.groupBy("code").count().where(F.col("count") > COLLECTION).select("code"), "crowded")
    several = not crowded.isEmpty()
    others = named.join(crowded, "code", "left_anti") if several else named
    holders = others.select("code", "key", "first", "segment", F.pmod(F.xxhash64("code"), F.lit(parts)).alias("part")).groupBy("part").applyInArrow(
        first_holders, "code bigint, key bigint, shift bigint, size bigint, holder bigint")
    if several:
        holders = holders.union(_holders_by_run(stored(_distinct_segments(named.join(crowded, "code", "left_semi")), "segments"), length))
    holders = stored(holders, "holders")
    block = block_of("doc", BLOCKS * parts).alias("_block")
    differing = stored(segments.where("not alike").select("doc", "start", "code", "key").join(holders, ["code", "key"]).where("holder < doc").select(
        block, "doc", (F.col("start") + F.col("shift")).alias("start"), F.col("size").cast("int")), "spans")
    discard(crowded, holders)
    # An anchor with one segment everywhere needs no more than the first document that has it.
    alike = segments.where("alike")
    earliest = alike.where("first").groupBy("code").agg(F.min("doc").alias("holder"))
    whole = stored(alike.select("code", "doc", "start", F.col("size").cast("int")).join(earliest, "code").where("holder < doc").select(block, "doc", "start", "size"), "spans")
    discard(segments)
    spans = differing.union(whole)

    result = widened(blocks.drop("_block"), "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")

    @frugal
    def remove(texts: pa.Table, spans: pa.Table) -> pa.Table:
        texts = texts.drop_columns("_block")
        data, offsets = text_bytes(texts.column("text"))
        doc = spans.column("doc").to_numpy()
        order = np.argsort(doc, kind="stable")
        doc, start, size = doc[order], spans.column("start").to_numpy()[order], spans.column("size").to_numpy()[order]
        ids = texts.column("doc_id").fill_null(-1).to_numpy()
        low, high = np.searchsorted(doc, ids), np.searchsorted(doc, ids, "right")
        high = np.where(texts.column("doc_id").is_valid().to_numpy(), high, low)
        mine = gather_runs(np.arange(len(doc)), low, high - low)
        base = np.repeat(np.arange(len(ids)), high - low)
        begin = offsets[base] + start[mine]
        end = np.minimum(begin + size[mine], offsets[base + 1])
        begin = np.minimum(begin, end)
        depth = np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
        gone = np.cumsum(depth)[:-1] > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        edge = offsets[:-1][np.diff(offsets) > 0]
        opens[edge] = gone[edge]
        removed, spans_before = np.concatenate([[0], np.cumsum(gone)]), np.concatenate([[0], np.cumsum(opens)])
        kept = binaries(data[~gone], offsets - removed[offsets])
        for name, value in (("n_bytes", np.diff(offsets)), ("n_removed", np.diff(removed[offsets])), ("n_spans", np.diff(spans_before[offsets])), ("kept", kept)):
            texts = texts.append_column(name, pa.array(value) if isinstance(value, np.ndarray) else value)
        return texts

    return blocks.groupBy("_block").cogroup(spans.groupBy("_block")).applyInArrow(remove, result)


def text_bytes_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column end to end, and each value's start."""
    column = column.combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """docs with repeated passages cut from text.  A character of which a byte
    goes is cut whole, and a document with nothing left goes too, unless it was
    empty before."""
    columns = docs.columns
    left = mark_repeats(docs, length).where((F.col("n_removed") < F.col("n_bytes")) | (F.col("n_bytes") == 0))

    @frugal
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if not t.is_valid else k.as_py().decode("utf-8", "ignore") if n else t.as_py()
                     for t, k, n in zip(batch.column("text"), batch.column("kept"), batch.column("n_removed").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in columns], columns)

    return left.mapInArrow(whole, docs.schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    return mark_repeats(table(spark, tables_dir, "documents", "doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
