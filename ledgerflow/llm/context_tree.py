"""Language-model scores by context-tree weighting over bytes.

Each byte is eight binary decisions.  For every decision, a tree of contexts (the
0 to DEPTH bytes before) holds how often it went either way in the training
texts.  A node's Krichevsky-Trofimov estimate is mixed with those of its longer
contexts by how well each explains the counts below it, so all depths count.  A
context that the training texts don't hold has the estimate of the next shorter one.

Texts are kept in blocks.  A block asks for the probabilities of its own n-grams
and for the counts of its own words; trees and counts stay spread by key.  The
trees are parted by their nearest NEAR bytes; the nodes above are few and shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import in_blocks
from ledgerflow.llm.memory import frugal
from ledgerflow.llm.session import partitions, stored, table
from ledgerflow.llm.textbytes import NOT_SPACE, SPACED_WORDS, distinct, mix, pieces_of, run_sums, span_hashes, text_bytes, word_spans

DEPTH = 7  # with the byte itself, an n-gram fills 64 bits
NEAR = 3
PIECE = 512 << 10  # bytes of text looked at together
RANGES = 8  # a block's n-grams are put in order by so many ranges
SPREAD = 4  # parts of trees and counts for each part of a shuffle, so that one is small
_END = np.uint64(0)  # stands for the end of a text among the word hashes
_HALF = np.log(0.5)
_ASKED = pa.schema({"kind": pa.int32(), "part": pa.int32(), "_block": pa.int32(), "keys": pa.binary(), "counts": pa.binary()})


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte: the bytes before it, the nearest first, then the byte itself."""
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    grams = data.astype(np.uint64)
    for back in range(1, DEPTH + 1):
        before = np.zeros(len(data), np.uint64)
        before[back:] = data[:-back] if back < len(data) else before[back:]
        before[place < back] = 0
        grams |= before << np.uint64(8 * (DEPTH + 1 - back))
    return grams


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and the texts' bounds in them."""
    starts, ends, first = word_spans(SPACED_WORDS[data], offsets, NOT_SPACE[data])
    return np.insert(span_hashes(SPACED_WORDS[data], starts, ends), first[1:], _END), first + np.arange(len(first))


def _counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's weights."""
    if len(keys) == 0:
        return keys, np.zeros(0, np.int64)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    head = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[head], np.add.reduceat(weights[order], head)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = sum(np.log(x + k) for k in range(6))
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) - shift


# Log gamma of n + 1/2 and of n + 1 for the counts that are common.
_HALVES, _WHOLES = _log_gamma(np.arange(1 << 16) + 0.5), _log_gamma(np.arange(1 << 16) + 1.0)


def _log_gamma_of(counts: np.ndarray, known: np.ndarray, shift: float) -> np.ndarray:
    found = known[np.minimum(counts, len(known) - 1).astype(np.int64)]
    large = np.flatnonzero(counts >= len(known))
    found[large] = _log_gamma(counts[large] + shift)
    return found


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives the counts."""
    return _log_gamma_of(zeros, _HALVES, 0.5) + _log_gamma_of(ones, _HALVES, 0.5) - _log_gamma_of(zeros + ones, _WHOLES, 1.0) - np.log(np.pi)


def _mixed(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of nodes whose longer contexts have the one given, and the share of their own estimate in it."""
    own = _HALF + _estimate(zeros, ones)
    log = np.logaddexp(own, _HALF + longer)
    return log, np.exp(own - log)


def _shorter(keys: np.ndarray) -> np.ndarray:
    """The keys without the farthest byte of their context."""
    return keys >> np.uint64(16) << np.uint64(8) | keys & np.uint64(255)


class Trees:
    """The trees of n-grams, in order and each once, down from contexts of NEAR bytes."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels, self.above = [(grams, counts.astype(np.float64))], []
        for _ in range(DEPTH - NEAR):
            keys, place = np.unique(_shorter(self.levels[-1][0]), return_inverse=True)
            self.levels.append((keys, np.bincount(place, self.levels[-1][1], len(keys))))
            self.above.append(place.astype(np.int32))

    def _decision(self, bit: int):
        """For each depth, the longest first: each n-gram's node for this decision,
        and the nodes' zeros, ones and shares.  Then the last nodes' keys and log probabilities."""
        nodes, log, first = [], None, None
        for depth, (keys, counts) in enumerate(self.levels):
            prefix = keys >> np.uint64(8 - bit)
            head = np.concatenate([[True], prefix[1:] != prefix[:-1]])
            below, first = first, np.flatnonzero(head)
            node = np.cumsum(head, dtype=np.int32) - np.int32(1)
            ones = np.add.reduceat(counts * (keys >> np.uint64(7 - bit) & np.uint64(1)), first)
            zeros = np.add.reduceat(counts, first) - ones
            if depth == 0:
                log, share = _estimate(zeros, ones), np.ones(len(first))
            else:
                log, share = _mixed(zeros, ones, np.bincount(node[self.above[depth - 1][below]], log, len(first)))
            nodes.append((node, zeros, ones, share))
        keys = _shorter(self.levels[-1][0][first])
        return nodes, keys >> np.uint64(8) << np.uint64(8) | np.uint64(1 << bit) | (keys & np.uint64(255)) >> np.uint64(8 - bit), log

    def summary(self) -> tuple[np.ndarray, ...]:
        """Keys, zeros, ones and log probabilities that these trees add to the nodes above them."""
        found = []
        for bit in range(8):
            nodes, keys, log = self._decision(bit)
            keys, place = np.unique(keys, return_inverse=True)
            found.append((keys, *[np.bincount(place, x, len(keys)) for x in (nodes[-1][1], nodes[-1][2], log)]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def scores(self, crown: tuple[np.ndarray, ...]) -> np.ndarray:
        """log10 probability of each n-gram's byte."""
        total = np.zeros(len(self.levels[0][0]))
        for bit in range(8):
            nodes, keys, _ = self._decision(bit)
            at = np.searchsorted(crown[0], keys)[nodes[-1][0]]
            one = (self.levels[-1][0] >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
            gained, left, own = (x[at] for x in crown[1:])
            gained, own = np.where(one, gained, 1 - left - gained), np.where(one, own, 1 - own)
            for depth in range(DEPTH - NEAR, -1, -1):
                node, zeros, ones, share = nodes[depth]
                seen = (zeros + ones)[node]
                own = np.where(seen > 0, (np.where(one, ones[node], zeros[node]) + 0.5) / (seen + 1), own)
                gained, left = gained + left * share[node] * own, left * (1 - share[node])
                if depth:
                    up = self.above[depth - 1]
                    gained, left, own, one = gained[up], left[up], own[up], one[up]
            total += np.log10(gained)
        return total


def crown_of(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nodes above all trees, by key: the part of a one's probability that
    contexts shorter than NEAR give, the share left to longer ones, and the last estimate."""
    order = np.argsort(keys)
    keys, zeros, ones, longer = keys[order], zeros[order], ones[order], longer[order]
    lowest, levels = keys, []
    for depth in range(NEAR - 1, -1, -1):
        log, share = _mixed(zeros, ones, longer)
        keys, up = np.unique(_shorter(keys), return_inverse=True)
        levels.append((zeros, ones, share, up))
        if depth:
            zeros, ones, longer = (np.bincount(up, x, len(keys)) for x in (zeros, ones, log))
    gained, left, own = np.zeros(len(keys)), np.ones(len(keys)), np.full(len(keys), 0.5)
    for zeros, ones, share, up in reversed(levels):
        own = np.where(zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), own[up])
        gained, left = gained[up] + left[up] * share * own, left[up] * (1 - share)
    return lowest, gained, left, own


def _packed(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones and so on, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(column, kind: str) -> Iterator[np.ndarray]:
    size = np.dtype(kind).itemsize
    return (np.ascontiguousarray(np.frombuffer(x.as_buffer(), np.uint8).reshape(size, -1).T).view(kind).ravel() for x in column)


def _packed_keys(keys: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(column) -> Iterator[np.ndarray]:
    return (np.cumsum(x, dtype=np.uint64) for x in _unpacked(column, "<u8"))


def _merged(found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all requests in order, and their counts."""
    return _counted(np.concatenate([*_unpacked_keys(found.column("keys"))]), np.concatenate([*_unpacked(found.column("counts"), "<u4")]).astype(np.int64))


def _united(ordered: list[np.ndarray]) -> np.ndarray:
    """The distinct keys of sorted arrays, in order; empties the list.  Keys are put
    together range by range, and what a range no longer needs is freed."""
    longest = max(ordered, key=len, default=np.zeros(0, np.uint64))
    bounds = longest[np.arange(1, RANGES) * len(longest) // RANGES] if len(longest) else longest
    ranges = [[longest[:0].copy()] for _ in range(RANGES)]
    del longest
    while ordered:
        keys = ordered.pop()
        for mine, some in zip(ranges, np.split(keys, np.searchsorted(keys, bounds))):
            mine.append(some.copy())
    found = []
    while ranges:
        keys = np.concatenate(ranges.pop(0))
        keys.sort()
        found.append(distinct(keys))
    return np.concatenate(found)


def _questions(texts: pa.Table, parts: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A block's distinct words, then its n-grams: the keys in order, their parts,
    and the order that puts them by part."""
    found = ([], [])
    for batch in pieces_of(iter(texts.to_batches()), PIECE):
        data, offsets = text_bytes(batch.column("text"))
        for keys, mine in zip((_words(data, offsets)[0], _grams(data, offsets)), found):
            keys.sort()
            mine.append(distinct(keys))
    out = []
    for kind, mine in enumerate(found):
        keys = _united(mine)
        part = np.empty(len(keys), np.min_scalar_type(parts))
        for i in range(0, len(keys), PIECE):
            some = keys[i : i + PIECE]
            part[i : i + PIECE] = (mix(some >> np.uint64(8 * (DEPTH + 1 - NEAR))) if kind else some) % np.uint64(parts)
        out.append((keys, part, np.argsort(part, kind="stable").astype(np.int32)))
    return out


def _training_counts(texts: pa.Table, words: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each of a block's words and n-grams occurs in training texts."""
    counts = np.zeros(len(words), np.uint32), np.zeros(len(grams), np.uint32)
    for batch in pieces_of(iter(texts.to_batches()), PIECE):
        batch = batch.filter(batch.column("train"))
        data, offsets = text_bytes(batch.column("text"))
        for known, total, keys in zip((words, grams), counts, (_words(data, offsets)[0], _grams(data, offsets))):
            keys.sort()
            head = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
            total[np.searchsorted(known, keys[head])] += np.diff(np.append(head, len(keys))).astype(np.uint32)
    return counts


def _scored(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key; looked up in order, which is faster in a long list."""
    order = np.argsort(wanted)
    found = np.empty(len(wanted), values.dtype)
    found[order] = values[np.searchsorted(keys, wanted[order])]
    return found


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores for docs (doc_id, text, train); rows with train true teach the model.

    Returns doc_id, train, n_tokens, n_known, train_tokens, base_score, score and
    bits_per_byte.  Tokens are the words in lower case and the text's end.  base_score is the
    text's log10 probability by smoothed token counts, score that of its bytes by
    context-tree weighting.  A null or empty text has one token, no bytes and
    score 0.  A null in train counts as false.  Other columns are ignored.
    """
    tasks = partitions(docs.sparkSession)
    parts = SPREAD * tasks
    blocks = in_blocks(docs.select("doc_id", "text", F.coalesce("train", F.lit(False)).alias("train")), tasks, tasks)

    @frugal
    def ask(texts: pa.Table) -> pa.Table:
        """The block's distinct words and n-grams, by part, with their training counts.

        Each part is a batch of its own, so that neither side of the exchange holds all at once again."""
        block, rows = texts.column("_block")[0].as_py(), []
        asked = _questions(texts, parts)
        for kind, ((keys, part, order), counts) in enumerate(zip(asked, _training_counts(texts, *[x[0] for x in asked]))):
            cuts = np.flatnonzero(np.diff(part[order])) + 1
            for places in np.split(order, cuts) if len(order) else []:
                row = kind, int(part[places[0]]), block, _packed_keys(keys[places]), _packed(counts[places])
                rows.append(pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, _ASKED.types)], schema=_ASKED))
        return pa.Table.from_batches(rows, _ASKED)

    asked = stored(blocks.groupBy("_block").applyInArrow(ask, "kind int, part int, _block int, keys binary, counts binary"), "keys")
    words, grams = asked.where("kind = 0").drop("kind"), asked.where("kind = 1").drop("kind")

    @frugal
    def merge(found: pa.Table) -> pa.Table:
        keys, counts = _merged(found)
        return pa.table([found.column("part")[:1], pa.array([_packed_keys(keys)], pa.binary()), pa.array([_packed(counts)], pa.binary())], ["part", "keys", "counts"])

    @frugal
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                keys, *sums = Trees(*_unpacked_keys(row.column("keys")), *_unpacked(row.column("counts"), "<i8")).summary()
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys.astype(np.int64), *sums)], ["node", "zeros", "ones", "longer"])

    trees = stored(grams.groupBy("part").applyInArrow(merge, "part int, keys binary, counts binary"), "trees")
    # Nodes with contexts shorter than NEAR bytes: their number is bounded, however long the texts are.
    above = trees.mapInArrow(summarise, "node bigint, zeros double, ones double, longer double").groupBy("node").agg(
        *[F.sum(c).alias(c) for c in ("zeros", "ones", "longer")]).toArrow()
    crown = crown_of(above.column("node").to_numpy().astype(np.uint64), *[above.column(c).to_numpy() for c in ("zeros", "ones", "longer")])

    answer = "_block int, kind int, part int, answers binary"

    def answers_to(found: pa.Table, kind: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
        answers = [_packed(values[np.searchsorted(keys, k)]) for k in _unpacked_keys(found.column("keys"))]
        return pa.table([found.column("_block"), pa.array([kind] * len(found), pa.int32()), found.column("part"), pa.array(answers, pa.binary())], ["_block", "kind", "part", "answers"])

    @frugal
    def gram_answers(found: pa.Table, tree: pa.Table) -> pa.Table:
        keys = next(_unpacked_keys(tree.column("keys")))
        return answers_to(found, 1, keys, Trees(keys, *_unpacked(tree.column("counts"), "<i8")).scores(crown).astype("<f4"))

    @frugal
    def word_answers(found: pa.Table) -> pa.Table:
        keys, counts = _merged(found)
        n = len(found)
        return answers_to(found, 0, keys, counts).append_column("tokens", pa.array(np.full(n, counts.sum()))).append_column("words", pa.array(np.full(n, (counts > 0).sum())))

    by_gram = grams.select("part", "_block", "keys").groupBy("part").cogroup(trees.groupBy("part")).applyInArrow(gram_answers, answer)
    by_word = stored(words.groupBy("part").applyInArrow(word_answers, f"{answer}, tokens bigint, words bigint"), "words")
    totals = by_word.groupBy("part").agg(F.max("tokens").alias("tokens"), F.max("words").alias("words")).agg(F.sum("tokens"), F.sum("words")).first()
    tokens, distinct_words = totals[0] or 0, totals[1] or 0

    @frugal
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        known = []
        answers = answers.sort_by("part")
        for kind, (keys, _, order) in enumerate(_questions(texts, parts)):
            mine = answers.filter(pa.array(answers.column("kind").to_numpy() == kind))
            values = np.zeros(len(keys), "<f4" if kind else "<i8")
            values[order] = np.concatenate([values[:0], *_unpacked(mine.column("answers"), values.dtype)])
            known.append((keys, values))
        out = []
        for batch in pieces_of(iter(texts.to_batches()), PIECE):
            data, offsets = text_bytes(batch.column("text"))
            hashes, first = _words(data, offsets)
            count = _scored(*known[0], hashes)
            base = run_sums(np.log10((count + 0.5) / (tokens + 0.5 * (distinct_words + 1))), first)
            total = run_sums(_scored(*known[1], _grams(data, offsets)), offsets)
            size = np.diff(offsets)
            out.append(pa.table({
                "doc_id": batch.column("doc_id"), "train": batch.column("train"), "n_tokens": np.diff(first), "n_known": run_sums(count > 0, first).astype(np.int64),
                "train_tokens": np.full(len(size), tokens), "base_score": base, "score": total, "bits_per_byte": -total / np.log10(2) / np.maximum(size, 1)}))
        return pa.concat_tables(out)

    scores = "doc_id bigint, train boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, bits_per_byte double"
    every = by_gram.union(by_word.drop("tokens", "words"))
    return blocks.groupBy("_block").cogroup(every.groupBy("_block")).applyInArrow(score, scores)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(docs.withColumn("train", ~held_out)).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
