"""Vectorised access to the bytes, words and hashes of a batch of texts.

An Arrow string column already stores its texts as one byte buffer with
offsets.  The helpers here find words and hash any of them with whole-array
operations, so no Python code runs per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
_LONG_SPAN = 512

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's start (plus the
    total length).  A null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces_of(batches: Iterator[pa.RecordBatch], limit: int = 4 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches in slices of about `limit` bytes of text, one row at least."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def byte_table(separators: bytes) -> np.ndarray:
    """A 256-entry table that maps separators to 0 and A-Z to lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


SPACED_WORDS = byte_table(b"\x00" + WHITE_SPACE)


def word_spans(folded: np.ndarray, offsets: np.ndarray, is_word: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word.

    folded holds 0 at separators; pass is_word where 0 can be part of a word.
    """
    inside = folded != 0 if is_word is None else is_word
    n = len(inside)
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(n + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """A view with the eight bytes from every position on as one number; data
    must end with eight spare bytes."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, 0, (1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for every span."""
    at = eight_bytes(np.concatenate([data, np.zeros(8, np.uint8)]))
    length = ends - starts
    total = mix((at[starts] & _KEEP[np.minimum(length, 8)]) + length.astype(np.uint64) * _FACTOR)
    rest = np.flatnonzero(length > 8)
    done = 8
    while len(rest) and done < _LONG_SPAN:
        more = at[starts[rest] + done] & _KEEP[np.minimum(length[rest] - done, 8)]
        total[rest] = mix(total[rest] * _FACTOR + more)
        done += 8
        rest = rest[length[rest] > done]
    for i in rest:
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        total[i] = int.from_bytes(digest, "little")
    return total


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of `length` consecutive word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total *= _FACTOR
        total += words[k : k + n]
    return mix(total)


NOT_SPACE = SPACED_WORDS != 0
NOT_SPACE[0] = True


def as_words(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow column of the texts that lie end to end in data."""
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data)))


def distinct_words(column, fold: np.ndarray | None = None) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The texts as runs of words: a number for each word, the distinct words
    these number, and each text's first word (plus the number of words).

    fold maps bytes and gives 0 for separators; without it, words are the runs
    between white space."""
    data, offsets = text_bytes(column)
    if fold is None:
        is_word = NOT_SPACE[data]
    else:
        data = fold[data]
        is_word = data != 0
    starts, ends, first = word_spans(data, offsets, is_word)
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    coded = as_words(data[is_word], bounds).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary, first


def distinct(ordered: np.ndarray) -> np.ndarray:
    """The sorted values, each once."""
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is among the sorted ones."""
    if len(ordered) == 0:
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[start:start + length] of every run, end to end."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return values[shift + np.arange(len(shift))]


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of values[bounds[i]:bounds[i + 1]] for every i; 0 for no values."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow binary column of the byte strings data[bounds[i]:bounds[i + 1]]."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    ).cast(pa.binary())
