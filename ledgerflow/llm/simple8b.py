"""Simple-8b coding of token ids in 64-bit words.

Four selector bits of each word say how many ids it holds and how wide they
are; the other 60 bits hold the ids, the first in the lowest bits.  Ids go in
blocks of BLOCK, and each block starts a new word, so its place in the words is
enough to decode it alone.  All steps are whole-array operations.

An id of more than 60 bits takes two words: selector 0 with its low 60 bits,
then selector 1 with its high 4 bits.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
# Ids in a word and bits of each, for the selectors from 2 on.
COUNTS = np.array([1, 0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 4, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_PIECE = BLOCK << 12


def _selectors(ids: np.ndarray, block_end: np.ndarray) -> np.ndarray:
    """For every id, the selector of the fullest word that can start there."""
    n = len(ids)
    places = np.arange(n)
    out = np.zeros(n, np.uint8)
    for selector in range(15, 1, -1):  # a fuller word overwrites an emptier one
        too_wide = ids >> np.uint64(WIDTHS[selector]) != 0
        end = np.minimum.accumulate(np.where(too_wide, places, n)[::-1])[::-1]
        out[np.minimum(end, block_end) - places >= COUNTS[selector]] = selector
    return out


def encode(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code several id sequences that lie end to end.

    ids[bounds[i]:bounds[i + 1]] is sequence i.  Returns the words, the word at
    which each block starts, and the first block of each sequence (plus the
    number of blocks).  An empty sequence has no blocks.
    """
    ids = np.ascontiguousarray(ids, np.uint64)
    blocks = -(-np.diff(bounds) // BLOCK)
    first_block = np.concatenate([[0], np.cumsum(blocks)]).astype(np.int64)
    order = np.arange(first_block[-1]) - np.repeat(first_block[:-1], blocks)
    starts = np.repeat(bounds[:-1], blocks) + order * BLOCK
    ends = np.minimum(starts + BLOCK, np.repeat(bounds[1:], blocks))
    words, at = [], []
    written = 0
    step = _PIECE // BLOCK
    for k in range(0, len(starts), step):
        low, high = starts[k], ends[min(k + step, len(ends)) - 1]
        part, where = _encode_blocks(ids[low:high], starts[k : k + step] - low, ends[k : k + step] - low)
        words.append(part)
        at.append(where + written)
        written += len(part)
    none = np.zeros(0, np.int64)
    return np.concatenate([np.zeros(0, np.uint64), *words]), np.concatenate([none, *at]), first_block


def _encode_blocks(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    selector = _selectors(ids, np.repeat(ends, ends - starts))
    opens = np.zeros(len(ids), bool)
    at, end = starts, ends
    while len(at):  # the next word of all blocks at once
        opens[at] = True
        at = at + COUNTS[selector[at]]
        at, end = at[at < end], end[at < end]
    first = np.flatnonzero(opens)
    chosen = selector[first]
    place = np.arange(len(first)) + np.cumsum(chosen == 0) - (chosen == 0)
    words = np.zeros(len(first) + int((chosen == 0).sum()), np.uint64)
    for s in np.unique(chosen):
        here = first[chosen == s]
        word = np.full(len(here), int(s) << 60, np.uint64)
        for k in range(COUNTS[s]):
            word |= (ids[here + k] & np.uint64((1 << 60) - 1)) << np.uint64(k * WIDTHS[s])
        words[place[chosen == s]] = word
        if s == 0:
            words[place[chosen == 0] + 1] = ids[here] >> np.uint64(60) | np.uint64(1 << 60)
    return words, place[np.searchsorted(first, starts)]


def decode(words: np.ndarray) -> np.ndarray:
    """All ids in the words, in order.  Any run of whole blocks can be given."""
    words = np.ascontiguousarray(words, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.uint8)
    after = np.cumsum(COUNTS[selector])
    ids = np.zeros(int(after[-1]) if len(after) else 0, np.uint64)
    first = after - COUNTS[selector]
    for s in np.unique(selector):
        here = selector == s
        if s == 1:
            ids[after[here] - 1] |= words[here] << np.uint64(60)
            continue
        for k in range(COUNTS[s]):
            ids[first[here] + k] = words[here] >> np.uint64(k * WIDTHS[s]) & np.uint64((1 << int(WIDTHS[s])) - 1)
    return ids
