"""Word and shingle hashes of whole texts, as numpy arrays.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z and all other characters
as they are. Hashes depend on the text alone, so every task computes the same.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def scrambled(x: np.ndarray) -> np.ndarray:
    """64-bit integers spread evenly over all 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = scrambled(np.arange(1, 257))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below ``size``."""
    def table(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)
    return table(_BASE), table(pow(_BASE, -1, 2**64))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word of ``text``, in order; empty for null or blank text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(max(1 << 17, 1 << len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    return scrambled((sums[ends] - sums[starts]) * down[starts])


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` words in a row; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    rows = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        rows = rows * np.uint64(_BASE) + words[i:len(words) - size + 1 + i]
    return np.unique(scrambled(rows))
