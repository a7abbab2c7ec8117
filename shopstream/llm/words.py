"""Word and word n-gram hashes of one text, as NumPy arrays.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Hashes have 64 bits.
"""

from __future__ import annotations

import numpy as np
import xxhash

_A = np.uint64(0x9E3779B97F4A7C15)
_B = np.uint64(0xC2B2AE3D27D4EB4F)


class Memo(dict):
    """Results of ``function`` by key, for one Python worker; starts again once it holds ``most``."""

    def __init__(self, function, most: int = 150_000):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.function(key)
        return value


_hash_of = Memo(xxhash.xxh3_64_intdigest)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * _A
    x = (x ^ (x >> np.uint64(29))) * _B
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word, in order."""
    words = text.split()
    return np.fromiter(map(_hash_of.__getitem__, words), np.uint64, len(words))


def ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words, built from runs of doubling length."""
    if len(hashes) < size:
        return hashes[:0]
    block, width, out, done = hashes, 1, None, 0
    while True:
        if size & width:
            out = block if out is None else mixed(out[: len(block) - done] * _B + block[done:])
            done += width
        if done == size:
            return out[: len(hashes) - size + 1]
        block = mixed(block[:-width] * _A + block[width:])
        width *= 2


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The sorted set of ``size``-word shingles; a shorter text is one shingle, no words give none."""
    if 0 < len(hashes) < size:
        return ngrams(hashes, len(hashes)) ^ np.uint64(len(hashes))
    return np.unique(ngrams(hashes, size))
