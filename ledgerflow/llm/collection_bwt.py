"""Order of all suffixes of a collection of short strings, built column by column.

Every round puts one more symbol in front of each string's growing suffix.  The
collection's Burrows-Wheeler transform of the round before already has the
suffixes in order, so a stable sort by its symbols gives the new order.  Each
round passes over its columns from front to back.
"""

from __future__ import annotations

import numpy as np

def suffix_order(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in data where suffixes of `length` bytes or more start, in
    alphabetical order, and for each how many of its first `length` bytes it
    shares with the one before (`length` at most, or 0 where they differ).

    String i is data[bounds[i]:bounds[i + 1]].
    """
    bounds = bounds.astype(np.int32)
    ends = bounds[1:]
    padded = np.concatenate([np.zeros(1, np.uint8), data])
    start = ends  # of each suffix in the collection; at first all are empty
    string = every = np.arange(len(ends), dtype=np.int32)
    rounds = int(np.diff(bounds).max(initial=0))
    for shortest in range(length - rounds, length):
        # Suffixes that the rounds left can't bring to `length` are no longer needed.
        more = (start > bounds[string]) & (ends[string] - start >= shortest)
        begun, owner = start[more], string[more]
        order = np.argsort(padded[begun], kind="stable")  # the transform: the symbol before each suffix
        # Empty suffixes stay in front; all others are those of the last round, one symbol longer.
        start, string = begun[order] - np.int32(1), owner[order]
        if shortest < 0:
            start, string = np.concatenate([ends, start]), np.concatenate([every, string])
    found = start[ends[string] - start >= length]
    return found, common_prefixes(data, found, length)


def common_prefixes(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """`length` where the bytes from a place on equal those from the place before
    for so long, else 0."""
    if len(places) == 0:
        return np.zeros(0, np.int64)
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), 0, (1,))
    same = np.ones(len(places), bool)
    same[0] = False
    for k in [*range(0, length - 8, 8), length - 8]:
        here = words[places + k]
        same[1:] &= here[1:] == here[:-1]
    return np.where(same, length, 0)
