"""A wavelet matrix: a sequence of integers as one plane of bits for each binary digit.

Plane 0 holds the highest digit of each value.  Each further plane holds the
next digit, with the values that had a 0 in the plane before in front of the
others.  With counts of the ones before each 64-bit word, a value at a place,
the number of times a value occurs before a place, and the place of its k-th
occurrence take one step per plane, without unpacking the rest.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    def __init__(self, planes: list[bytes], length: int):
        self.length = length
        self.planes = [np.frombuffer(p, np.uint64) for p in planes]
        self.before = [np.append(0, np.cumsum(np.bitwise_count(p), dtype=np.int64)) for p in self.planes]
        self.zeros = [length - int(b[-1]) for b in self.before]

    @staticmethod
    def planes_of(values: np.ndarray, digits: int) -> list[bytes]:
        """The planes of ``values``, each padded to whole 64-bit words."""
        planes = []
        for shift in range(digits - 1, -1, -1):
            ones = (values >> shift & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            planes.append(packed.tobytes() + bytes(-len(packed) % 8))
            values = np.concatenate([values[~ones], values[ones]])
        return planes

    def _ones(self, plane: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        word, bit = divmod(end, 64)
        rest = int(self.planes[plane][word]) & ((1 << bit) - 1) if bit else 0
        return int(self.before[plane][word]) + rest.bit_count()

    def access(self, place: int) -> int:
        """The value at ``place``."""
        value = 0
        for k in range(len(self.planes)):
            one = int(self.planes[k][place // 64]) >> place % 64 & 1
            ones = self._ones(k, place)
            place = self.zeros[k] + ones if one else place - ones
            value = value << 1 | one
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` stand after the last plane."""
        start = 0
        for k in range(len(self.planes)):
            a, b = self._ones(k, start), self._ones(k, end)
            one = value >> (len(self.planes) - 1 - k) & 1
            start, end = (self.zeros[k] + a, self.zeros[k] + b) if one else (start - a, end - b)
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before ``end`` (default: at all)."""
        start, end = self._range(value, self.length if end is None else end)
        return end - start

    def _select(self, plane: int, one: int, k: int) -> int:
        """Place of the k-th one or zero of a plane, from 0."""
        before = self.before[plane] if one else 64 * np.arange(len(self.before[plane])) - self.before[plane]
        word = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.planes[plane][word : word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits == one)[k - int(before[word])])

    def find(self, value: int, k: int) -> int:
        """Place of the k-th occurrence of ``value``, from 0."""
        place = self._range(value, self.length)[0] + k
        for plane in range(len(self.planes) - 1, -1, -1):
            one = value >> (len(self.planes) - 1 - plane) & 1
            place = self._select(plane, one, place - self.zeros[plane] * one)
        return place

    def values(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.length, np.uint32)
        for k in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[k].view(np.uint8), count=self.length, bitorder="little").astype(bool)
            back = np.empty_like(out)
            back[~ones] = out[: self.zeros[k]]
            back[ones] = out[self.zeros[k] :] | np.uint32(1 << (len(self.planes) - 1 - k))
            out = back
        return out
