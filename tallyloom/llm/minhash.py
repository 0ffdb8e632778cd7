"""Shingle sets and MinHash signatures of texts, with numpy.

A signature has ``CHUNKS`` chunks of ``CHUNK`` values, each cut to eight bits.
Two signatures that differ in fewer than ``CHUNKS * (CHUNK_ERRORS + 1)`` values
have a chunk with at most ``CHUNK_ERRORS`` differences, and then share a key.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE = 5
CHUNKS, CHUNK, CHUNK_ERRORS = 14, 7, 1
VALUES = CHUNKS * CHUNK
# A key holds its chunk and the value left out above the other values.
KEY_POSITION_BIT = 8 * (CHUNK - 1)
# Longer signatures tell similarities apart more finely; they have no keys.
LONG_VALUES = 512

_numbers = np.random.default_rng(20)
WORD_FACTORS = _numbers.integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = (_numbers.integers(0, 2**31, LONG_VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
SHIFTS = _numbers.integers(0, 2**32, LONG_VALUES, dtype=np.uint32)[:, None]
# So many shingles at once, to bound memory for long texts.
SLICE = 4096
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words; of the whole text if it has fewer.

    Only A to Z are lower-cased, and only ASCII white space separates words.
    """
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in text.lower().split()], np.uint64)
    n = min(len(words), SHINGLE)
    if not n:
        return words
    hashes = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        hashes += words[k : len(words) - n + 1 + k] * WORD_FACTORS[k]
    hashes ^= hashes >> np.uint64(29)
    return np.unique(hashes * SPREAD)


def signature(hashes: np.ndarray, values: int = VALUES) -> bytes:
    """The MinHash signature of a non-empty set."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(values, 2**32 - 1, np.uint32)
    for start in range(0, len(short), SLICE):
        part = short[start : start + SLICE] * FACTORS[:values] + SHIFTS[:values]
        np.minimum(least, part.min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """Keys of each signature: every chunk with each of its values left out in turn."""
    chunks = signatures.reshape(len(signatures), CHUNKS, CHUNK).astype(np.int64)
    keys = []
    for left_out in range(CHUNK):
        key = np.broadcast_to(np.arange(CHUNKS) * CHUNK + left_out, chunks.shape[:2])
        for k in range(CHUNK):
            if k != left_out:
                key = key << 8 | chunks[:, :, k]
        keys.append(key)
    return np.concatenate(keys, axis=1)


def allowed_differences(values: int, similarity: float) -> float:
    """Four standard deviations above the mean number of differing values at that similarity."""
    return values * (1 - similarity) + 4 * (values * similarity * (1 - similarity)) ** 0.5
