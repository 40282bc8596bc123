"""Simple-8b coding of token ids: as many ids as fit into each 64-bit word.

The top four bits of a word say how many ids it holds and how wide each is. A sequence is
coded in blocks of ``BLOCK`` ids, and the word at which each block starts is kept, so all
blocks are coded and decoded side by side, and one sequence can be read alone. Selector 15 is an
escape: its word gives the place of an id over 60 bits in a separate list.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
ESCAPE = 15
# Ids in a word and bits for each, by selector.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0, 1], np.int64)
WIDTHS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 60], np.int64)


def encode(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code sequences that lie end to end in ``ids``; each starts a block of its own.

    Returns the words, the word at which each block starts, and the escaped ids.
    """
    ids = ids.astype(np.uint64)
    blocks = -(-lengths // BLOCK)
    owner = np.repeat(np.arange(len(lengths)), blocks)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begin = np.repeat(np.cumsum(lengths) - lengths, blocks) + number * BLOCK
    size = np.minimum(BLOCK, lengths[owner] - number * BLOCK)
    grid = np.full((len(owner), BLOCK + 60), 255, np.uint8)
    inside = np.arange(BLOCK) < size[:, None]
    bits = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    grid[:, :BLOCK][inside] = np.where(bits == 0, 1, bits)
    # For each place, the selector with the most ids that fit when a word starts there.
    best = np.where(grid[:, :BLOCK] <= 60, 0, ESCAPE).astype(np.uint8)
    widest, reach = grid[:, :BLOCK].copy(), 1
    for selector in range(1, 14):
        while reach < COUNTS[selector]:
            np.maximum(widest, grid[:, reach : reach + BLOCK], out=widest)
            reach += 1
        fits = widest <= WIDTHS[selector]
        if not fits.any():
            break
        best[fits] = selector
    place, live = np.zeros(len(owner), np.int64), np.arange(len(owner))
    opens = np.zeros((len(owner), BLOCK), bool)
    while len(live):
        at = place[live]
        opens[live, at] = True
        place[live] = at + COUNTS[best[live, at]]
        live = live[place[live] < size[live]]
    block, at = np.nonzero(opens)
    selector = best[block, at].astype(np.int64)
    first = begin[block] + at
    words = selector.astype(np.uint64) << np.uint64(60)
    raw = selector == ESCAPE
    more, j = np.flatnonzero(~raw), 0
    while len(more):
        words[more] |= ids[first[more] + j] << (j * WIDTHS[selector[more]]).astype(np.uint64)
        j += 1
        more = more[COUNTS[selector[more]] > j]
    words[raw] |= np.arange(int(raw.sum()), dtype=np.uint64)
    in_block = np.bincount(block, minlength=len(owner))
    return words, np.cumsum(in_block) - in_block, ids[first[raw]]


def decode(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The ids of any run of words."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    of = np.repeat(np.arange(len(words)), counts)
    place = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    width = WIDTHS[selector][of]
    ids = (words[of] >> (place * width).astype(np.uint64)) & ((np.uint64(1) << width.astype(np.uint64)) - np.uint64(1))
    raw = selector[of] == ESCAPE
    if raw.any():
        ids[raw] = escaped[ids[raw].astype(np.int64)]
    return ids


def decode_one(number: int, lengths: np.ndarray, words: np.ndarray, starts: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The ids of one sequence, found by its blocks' offsets."""
    reach = np.concatenate(([0], np.cumsum(-(-lengths // BLOCK))))
    ends = np.append(starts, len(words))
    return decode(words[ends[reach[number]] : ends[reach[number + 1]]], escaped)
