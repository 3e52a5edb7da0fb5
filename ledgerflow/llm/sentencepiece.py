"""SentencePiece encoding and decoding with a finite-state transducer.

The transducer is compiled from a model file in three parts.  The normaliser
writes spaces as the piece mark and puts one in front.  The piece acceptor has
one arc for each piece and a state for the piece read last: two pieces may
follow each other only if the model's merges would leave the boundary between
them.  Characters outside the vocabulary go through byte arcs.  Composed with a
text, exactly one path is left for every prefix, so the shortest path is found
in one sweep, and its ids are those of the original encoder.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.memory import frugal
from ledgerflow.llm.session import table, widened
from ledgerflow.llm.textbytes import pieces_of

MARK = "▁"
# A segment is a run of marks with the text up to the next mark; no piece spans two.
_SEGMENT = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
_NORMAL, _BYTE = 1, 6
_START, _BYTES, _PART = -1, -2, -3


class _Memory(dict):
    """The value of a function for each key asked for, up to a bounded number of keys."""

    def __init__(self, function, limit: int = 200_000, longest: int = 64):
        super().__init__()
        self.function, self.limit, self.longest = function, limit, longest

    def __missing__(self, key):
        value = self.function(key)
        if not isinstance(key, str) or len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


class PieceSpeller:
    """Decoder of a model: what its piece ids spell."""

    def __init__(self, spelling: list[bytes], prefix: str):
        self.spelling, self.prefix = spelling, prefix

    def decode(self, ids) -> str:
        text = b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


class PieceTransducer(PieceSpeller):
    """Encoder and decoder of one SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only BPE models with byte fallback that keep characters and white space as they are")
        super().__init__([b""] * len(proto.pieces), MARK if rules.add_dummy_prefix else "")
        self.byte_ids = [0] * 256
        self.arcs: dict[str, int] = {}
        self.cost = [-p.score for p in proto.pieces]
        for i, p in enumerate(proto.pieces):
            if p.type == _BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
                self.spelling[i] = bytes([int(p.piece[1:-1], 16)])
            elif p.type == _NORMAL:
                self.arcs[p.piece] = i
                self.spelling[i] = p.piece.replace(MARK, " ").encode()
        self.text = {i: p for p, i in self.arcs.items()}
        if any(MARK in p.lstrip(MARK) for p in self.arcs):
            raise ValueError("a piece spans a word boundary")
        # Down a piece's left and right edge: the parts it grew from, each with the cost of the part it went into.
        self.edges: dict[int, tuple[list, list]] = {}
        for piece in sorted(self.arcs, key=len):
            self._compile(piece)
        # The piece acceptor read backwards: every ending of a piece, with the piece's id if it is one itself.
        self.endings = {p[k:]: _PART for p in self.arcs for k in range(1, len(p))} | self.arcs
        self._start()

    def _start(self) -> None:
        self.follows = _Memory(self._follows)
        self.segments = _Memory(self._shortest_path)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("follows", "segments")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _compile(self, piece: str) -> None:
        """Find the last merge that makes the piece; drop one that merges never make."""
        i = self.arcs[piece]
        if len(piece) == 1:
            self.edges[i] = [(piece, float("inf"))], [(piece, float("inf"))]
            return
        parts = list(piece)
        while len(parts) > 2:
            costs = [self.cost[self.arcs[a + b]] if a + b in self.arcs else float("inf") for a, b in zip(parts, parts[1:])]
            k = costs.index(min(costs))
            if costs[k] == float("inf"):
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        left, right = (self.edges.get(self.arcs.get(p, -1)) for p in (parts[0], parts[-1]))
        if len(parts) > 2 or not left or not right:
            del self.arcs[piece]
            return
        self.edges[i] = tuple([(piece, float("inf")), (side[0][0], self.cost[i]), *side[1:]] for side in (left[0], right[1]))

    def _follows(self, pair: tuple[int, int]) -> bool:
        """Whether the merges leave the boundary between two pieces: no parts that
        meet there make a piece that is cheaper than what they go into."""
        for a, a_until in self.edges[pair[0]][1]:
            for b, b_until in self.edges[pair[1]][0]:
                both = self.arcs.get(a + b)
                if both is not None and self.cost[both] < a_until and self.cost[both] <= b_until:
                    return False
        return True

    def _shortest_path(self, text: str) -> tuple[int, ...]:
        endings, follows = self.endings, self.follows
        last, length = [_START], [0]
        for end in range(1, len(text) + 1):
            found, start = _BYTES, end
            while start:
                start -= 1
                piece = endings.get(text[start:end])
                if piece is None:
                    break
                if piece >= 0 and (last[start] < 0 or follows[last[start], piece]):
                    found = piece
                    break
            last.append(found)
            length.append(end - start if found >= 0 else 1)
        path, end = [], len(text)
        while end:
            if last[end] == _BYTES:
                path.extend(self.byte_ids[b] for b in reversed(text[end - 1].encode("utf-8", "replace")))
            else:
                path.append(last[end])
            end -= length[end]
        return tuple(reversed(path))

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        found = _SEGMENT.findall(self.prefix + text.replace(" ", MARK))
        return list(chain.from_iterable(map(self.segments.__getitem__, found)))


def encode_pieces(docs: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """docs with `ids`, the piece ids of each whole text.

    A null or empty text has no ids.  Repeated rows stay.  An input column named
    ids is replaced; all others are kept.
    """
    kept = docs.drop("ids")

    @frugal
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches):
            coded = [np.array(transducer.encode(t.as_py() or ""), np.int32) for t in batch.column("text")]
            bounds = np.cumsum([0, *map(len, coded)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(bounds, np.concatenate([np.zeros(0, np.int32), *coded]))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])

    return kept.mapInArrow(encode, widened(kept, "ids array<int>"))


def decode_pieces(coded: DataFrame, transducer: PieceSpeller) -> DataFrame:
    """coded with `decoded`, the text that its ids spell; null ids give an empty text."""
    kept = coded.drop("decoded")
    speller = PieceSpeller(transducer.spelling, transducer.prefix)  # tasks that decode need no more of the model

    @frugal
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([speller.decode(i.values.to_numpy()) if i.is_valid else "" for i in batch.column("ids")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return kept.mapInArrow(decode, widened(kept, "decoded string"))


def read_model(path: str) -> PieceTransducer:
    with open(path, "rb") as f:
        return PieceTransducer(f.read())


def document_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text again."""
    transducer = read_model(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = encode_pieces(table(spark, tables_dir, "documents", "doc_id", "text"), transducer)
    return decode_pieces(coded, transducer).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_ids"), "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored")
    )
