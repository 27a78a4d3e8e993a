"""Hashes of words and byte strings for whole batches of texts at once.

A polynomial hash modulo 2**64 of every prefix of a buffer is one cumulative
sum; the hash of any stretch of it is then a difference, scaled back by the
inverse power of the base at its start.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
MIX = np.uint64(0xBF58476D1CE4E5B9)
BYTE_VALUES = np.random.default_rng(1).integers(1, 2 ** 63, 256, dtype=np.uint64) | np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@lru_cache(maxsize=1)
def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and its inverse for i below ``count``, a power of two."""
    factors = np.full((2, count), 1, np.uint64)
    factors[0, 1:] = BASE
    factors[1, 1:] = pow(BASE, -1, 2 ** 64)
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * MIX
    return hashes ^ (hashes >> np.uint64(31))


def stretch_hashes(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each ``buffer[start:end]``; equal bytes have equal hashes."""
    up, down = powers(1 << int(len(buffer)).bit_length())
    sums = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[buffer] * up[:len(buffer)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(buffer: np.ndarray, width: int) -> np.ndarray:
    """The hash of ``width`` bytes from every position that has so many left."""
    up, down = powers(1 << int(len(buffer)).bit_length())
    sums = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[buffer] * up[:len(buffer)], out=sums[1:])
    return mixed((sums[width:] - sums[:-width]) * down[:len(buffer) - width + 1])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, in two running minima over blocks."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(after[:count], before[width - 1:width - 1 + count])


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Each text's distinct ``words``-word shingles as sorted 64-bit hashes.

    A-Z count as lower case. A text with fewer words is one shingle; a text
    without words has none.
    """
    buffer = LOWER[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    inside = np.zeros(len(buffer) + 2, bool)
    inside[1:-1] = ~SPACE[buffer]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = stretch_hashes(buffer, starts, ends) if len(starts) else np.zeros(0, np.uint64)
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    found = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = hashes[first:last]
        size = min(words, len(own))
        if size == 0:
            found.append(own)
            continue
        joined = np.full(len(own) - size + 1, size, np.uint64)
        for i in range(size):
            joined = mixed(joined * MIX + own[i:len(own) - size + 1 + i])
        joined.sort()
        found.append(joined[np.r_[True, joined[1:] != joined[:-1]]])
    return found
