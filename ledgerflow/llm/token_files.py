"""Token-id files: documents encoded by a tokenizer and stored in Simple-8b words.

A store is a folder of Parquet files in ascending document order.  Each row is
one document: its id, its number of token ids, its coded words and the word at
which each block starts (see simple8b).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm import simple8b
from ledgerflow.llm.session import partitions, table
from ledgerflow.llm.textbytes import binaries, distinct_words, gather_runs, pieces_of
from ledgerflow.runtime import new_work_dir

_WORDS_PER_CALL = 256
# A tokenizer remembers about so many words, in some 40 MB.
_REMEMBERED = 1_000_000
# Documents are decoded together up to about so many ids.
_DECODED = 1 << 20


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space, by encoding each
    distinct word once and remembering it.  Such a tokenizer never joins what white
    space parts, so the ids are those of the whole texts."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        size = self.tokenizer.get_vocab_size()
        pieces = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        # Byte-level pieces write each byte as one character; a word's last piece ends in </w>.
        self.piece_bytes = np.array([len(p.removesuffix("</w>")) for p in pieces])
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.ends = pa.array([], pa.large_string()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Each word's place among those remembered, to which new ones are added."""
        if len(self.words) > _REMEMBERED:
            self._forget()
        place = pc.index_in(words, self.words)
        new = pc.is_null(place)
        added = words.filter(new)
        place, new = place.fill_null(0).to_numpy().astype(np.int64), new.to_numpy(zero_copy_only=False)
        place[new] = np.arange(len(added)) + len(self.words)
        ids, ends = self._encode_words(added)
        self.words = pa.concat_arrays([self.words, added])
        self.ids, self.ends = np.concatenate([self.ids, ids]), np.concatenate([self.ends, ends + len(self.ids)])
        return place

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and the end of each word's ids.

        Words go to the tokenizer in lines; the bytes that the pieces stand for
        show where each word ends.  Lines where they don't fit are encoded word
        by word."""
        texts = words.to_pylist()
        spelled = np.array([len(t) if t.isascii() else len(normalize("NFC", t).lower().encode()) for t in texts], np.int64)
        lines = [texts[i : i + _WORDS_PER_CALL] for i in range(0, len(texts), _WORDS_PER_CALL)]
        ids, counts = [], []
        for k, coded in enumerate(self.tokenizer.encode_batch_fast([" ".join(x) for x in lines], add_special_tokens=False)):
            got = np.array(coded.ids, np.uint32)
            written = np.cumsum(self.piece_bytes[got])
            wanted = np.cumsum(spelled[k * _WORDS_PER_CALL : (k + 1) * _WORDS_PER_CALL])
            ends = np.searchsorted(written, wanted)
            if len(got) and written[-1] == wanted[-1] and (written[np.minimum(ends, len(got) - 1)] == wanted).all():
                ids.append(got)
                counts.append(np.diff(ends + 1, prepend=0))
                continue
            for one in self.tokenizer.encode_batch_fast(lines[k], add_special_tokens=False):
                ids.append(np.array(one.ids, np.uint32))
                counts.append(np.array([len(one.ids)]))
        none = np.zeros(0, np.int64)
        return np.concatenate([none.astype(np.uint32), *ids]), np.cumsum(np.concatenate([none, *counts]))

    def encode(self, column, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each followed by end_id, and their bounds."""
        word, words, first = distinct_words(column)
        place = self._places(words)
        ids, ends = np.append(self.ids, np.uint32(end_id)), np.append(self.ends, len(self.ids) + 1)
        lengths = np.diff(ends, prepend=0)
        stream = np.insert(place[word], first[1:], len(self.words))  # the end id is one more word
        sizes = lengths[stream]
        bounds = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], first[1:] + np.arange(1, len(first))])]
        return gather_runs(ids, (ends - lengths)[stream], sizes), bounds


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this process, which keeps its words from task to task."""
    return WordTokenizer(definition)


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int) -> None:
    """Encode docs (doc_id, text) and write a token store at path.

    definition is the JSON text of a tokenizer that drops white space.  A null
    text is an empty one; an empty one has the end id alone.  Rows that repeat a
    doc_id are all kept.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in pieces_of(batches):
            ids, bounds = tokenizer.encode(batch.column("text"), end_id)
            words, blocks, first = simple8b.encode(ids, bounds)
            start = np.append(blocks, len(words))[first]
            blocks = blocks - np.repeat(start[:-1], np.diff(first))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), binaries(words.view(np.uint8), start * 8), binaries(blocks.astype("<u4").view(np.uint8), first * 4)],
                ["doc_id", "n_tokens", "words", "blocks"],
            )

    # Ranges are found from the ids alone, so each text is encoded once.
    ordered = docs.select("doc_id", "text").repartitionByRange(partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, "doc_id bigint, n_tokens bigint, words binary, blocks binary").withColumn("file", F.spark_partition_id()).withColumn(
        "place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token store: doc_id, start (ids before it in the
    store), n_tokens and ids_crc32 (of its ids as little-endian 32-bit numbers),
    decoded from the files."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            ends = np.cumsum(batch.column("n_tokens").to_numpy())
            cuts = np.flatnonzero(np.diff(ends // _DECODED)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                ids = simple8b.decode(np.frombuffer(b"".join(batch.column("words")[start:end].to_pylist()), "<u8")).astype("<u4")
                sums.extend(zlib.crc32(x) for x in np.split(ids, ends[start:end] - (ends[start - 1] if start else 0))[: end - start])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "n_tokens", "file", "place")] + [pa.array(sums, pa.int64())],
                ["doc_id", "n_tokens", "file", "place", "ids_crc32"],
            )

    stored = spark.read.parquet(path)
    totals = {r["file"]: r["n"] for r in stored.groupBy("file").agg(F.sum("n_tokens").alias("n")).collect()}
    before = np.concatenate([[0], np.cumsum([totals.get(f, 0) for f in range(max(totals, default=0) + 1)])]).tolist()
    digests = stored.mapInArrow(decode, "doc_id bigint, n_tokens bigint, file int, place bigint, ids_crc32 bigint")
    in_file = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.element_at(F.lit(before).cast("array<bigint>"), F.col("file") + 1) + F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0))
    return digests.select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def token_ids(spark: SparkSession, path: str) -> DataFrame:
    """doc_id and its ids as an array, for every document of a token store."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, words in zip(batch.column("doc_id"), batch.column("words")):
                ids = simple8b.decode(np.frombuffer(words.as_buffer(), "<u8")).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([doc_id.as_py()], pa.int64()), pa.array([ids])], ["doc_id", "ids"])

    return spark.read.parquet(path).select("doc_id", "words").mapInArrow(decode, "doc_id bigint, ids array<bigint>")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all documents as token files and return each one's place and digest."""
    path = new_work_dir(spark, "tokens")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    write_token_files(table(spark, tables_dir, "documents", "doc_id", "text"), definition, path, end_id=2)
    return read_token_files(spark, path)
