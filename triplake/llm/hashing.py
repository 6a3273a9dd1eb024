"""Vectorised 64-bit hashes of words and byte ranges.

A range of bytes is hashed as a polynomial in an odd base, from running sums
over the whole buffer, so that the hashes of millions of overlapping ranges
take a few passes.  Equal content has equal hashes wherever it lies.
"""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20_240_229)
BYTE = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + _random.integers(0, 2, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


_powers = np.ones((2, 1), dtype=np.uint64)


def powers(count: int) -> np.ndarray:
    """At least ``count`` powers of the base, and of its inverse; one table is kept and grows as needed."""
    global _powers
    if count > _powers.shape[1]:
        steps = np.ones((2, ((count >> 20) + 1) << 20), dtype=np.uint64)
        steps[:, 1:] = np.array([[BASE], [pow(BASE, -1, 2**64)]], dtype=np.uint64)
        _powers = np.cumprod(steps, axis=1, out=steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHasher:
    """Hashes of byte ranges of one buffer."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE[data] * power[:len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.inverse[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every range of ``width`` bytes, by its start."""
        count = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:count]) * self.inverse[:count])


def hash_words(data: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of texts that lie end to end in ``data``, A-Z as a-z; and each text's word count."""
    stops = np.cumsum(sizes)
    buffer = np.frombuffer(data, np.uint8)
    if not len(buffer):
        return np.zeros(0, np.uint64), np.zeros(len(sizes), np.int64)
    inside = ~BLANK[buffer]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    borders = stops[(stops > 0) & (stops < len(buffer))]
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    return (RangeHasher(LOWER[buffer])(start, stop),
            np.diff(np.searchsorted(start, stops, "left"), prepend=0))
