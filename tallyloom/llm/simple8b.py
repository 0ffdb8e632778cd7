"""Simple-8b: unsigned integers packed into 64-bit words.

The top four bits of a word select how many equally wide values the other 60
bits hold.  Values go into blocks of ``BLOCK`` with a table of word offsets, so
any block decodes on its own.  A value that needs more than 60 bits is an
escape: its word has selector 0 and an index into a list of plain values.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
# Values per word by selector, from the widest to the narrowest; 60 // count bits each.
COUNTS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
ESCAPE_FROM = np.uint64(1) << np.uint64(60)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``words, block_offsets, escapes`` of an array of uint64 values.

    ``block_offsets`` has the first word of each block and, at its end, the
    number of words.  The last block may be short.
    """
    n = len(values)
    blocks = -(-n // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint64)
    escaped = values >= ESCAPE_FROM
    escapes = values[escaped]
    # Padding beyond the end is infinitely wide, so no word reaches into it.
    width = np.full((blocks, BLOCK + COUNTS[-1]), 99, np.uint8)
    bits = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    bits[(bits > 1) & (values < (np.uint64(1) << (np.maximum(bits, 1) - 1).astype(np.uint64)))] -= 1
    bits[escaped] = 61
    flat = np.full(blocks * BLOCK, 99, np.uint8)
    flat[:n] = bits
    width[:, :BLOCK] = flat.reshape(blocks, BLOCK)

    # selector[b, i]: the word that starts at value i of block b takes as many values as fit.
    selector = np.where(width[:, :BLOCK] == 61, 0, 1).astype(np.uint8)
    widest = width[:, :BLOCK].copy()
    reach = 1
    for s, count in enumerate(COUNTS[1:], start=2):
        for step in range(reach, count):
            np.maximum(widest, width[:, step : step + BLOCK], out=widest)
        reach = count
        selector[widest <= 60 // count] = s
    taken = np.array([1, *COUNTS], np.int64)

    # All blocks advance by one word at a time, side by side.
    length = np.full(blocks, BLOCK)
    length[-1] = n - (blocks - 1) * BLOCK
    at, rows, starts = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(rows):
        starts.append(rows * BLOCK + at[rows])
        at[rows] += taken[selector[rows, at[rows]]]
        rows = rows[at[rows] < length[rows]]
    start = np.sort(np.concatenate(starts))
    chosen = selector.reshape(-1)[start]
    offsets = np.append(np.searchsorted(start, np.arange(blocks) * BLOCK), len(start))

    words = chosen.astype(np.uint64) << np.uint64(60)
    words[chosen == 0] |= np.arange(len(escapes), dtype=np.uint64)
    for s, count in enumerate(COUNTS, start=1):
        own = np.flatnonzero(chosen == s)
        for k in range(count):
            words[own] |= values[start[own] + k] << np.uint64(k * (60 // count))
    return words, offsets, escapes


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The values of whole blocks."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    taken = np.array([1, *COUNTS, 0], np.int64)[selector]
    start = np.cumsum(taken) - taken
    values = np.empty(int(taken.sum()), np.uint64)
    own = selector == 0
    values[start[own]] = escapes[(words[own] & (ESCAPE_FROM - np.uint64(1))).astype(np.int64)]
    for s, count in enumerate(COUNTS, start=1):
        own = np.flatnonzero(selector == s)
        bits = 60 // count
        mask = np.uint64((1 << bits) - 1)
        for k in range(count if len(own) else 0):
            values[start[own] + k] = (words[own] >> np.uint64(k * bits)) & mask
    return values
