"""Links between similar token sets of one block, found with a signature tree.

A leaf holds one set's token bitmap and size.  An inner node holds the OR of
its children's bitmaps, their size range and their fewest set bits.  Two nodes
are walked down together; a pair is dropped when the sizes or the shared bits
leave no room for the overlap that a link needs, or when all below it is
connected already.  Sets that remain are compared exactly.
"""

from __future__ import annotations

import numpy as np

#: Bits of a bitmap for each token of the largest set: the OR of several sets still tells them apart.
_SPARSE = 32
#: Bits of the smallest and of the largest bitmaps, as powers of 2.
_LEAST, _MOST = 9, 16
_FANOUT = 8


def _bitmap(tokens: np.ndarray, power: int) -> np.ndarray:
    bits = np.zeros(1 << power, np.uint8)
    bits[(tokens >> np.uint64(64 - power)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.uint64)


class _Union:
    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, i: int, others: np.ndarray) -> None:
        roots = np.unique(np.append(self.root[others], self.root[i]))
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[0]


def _levels(sets: list[np.ndarray]) -> list[dict]:
    """The tree from its leaves (sets in the given order) up to one root."""
    power = min(_MOST, max(_LEAST, (_SPARSE * max(map(len, sets))).bit_length()))
    level = {
        "bits": np.stack([_bitmap(s, power) for s in sets]),
        "low": np.array([len(s) for s in sets]),
    }
    level["high"], level["fewest"] = level["low"], np.bitwise_count(level["bits"]).sum(1).astype(int)
    levels = [level]
    while len(level["low"]) > 1:
        at = np.arange(0, len(level["low"]), _FANOUT)
        level = {
            "bits": np.bitwise_or.reduceat(level["bits"], at),
            "low": np.minimum.reduceat(level["low"], at),
            "high": np.maximum.reduceat(level["high"], at),
            "fewest": np.minimum.reduceat(level["fewest"], at),
        }
        levels.append(level)
    return levels


def _may_link(level: dict, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether some set below node i and some set below node j may be similar enough."""
    shared = np.bitwise_count(level["bits"][i] & level["bits"][j]).sum(1)
    able = (100 * level["high"][i] >= percent * level["low"][j]) & (100 * level["high"][j] >= percent * level["low"][i])
    for k in (i, j):  # a set may lack at most this share of its tokens in the other
        able &= 100 * (level["fewest"][k] - shared) <= (100 - percent) * level["high"][k]
    return able


class _Overlaps:
    """Exact comparison of one set with many at once."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes, self.percent = np.array([len(s) for s in sets]), percent
        distinct, number = np.unique(np.concatenate(sets), return_inverse=True)
        self.numbers = np.split(number, np.cumsum(self.sizes)[:-1])
        self.marked = np.zeros(len(distinct), bool)

    def near(self, i: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` that are similar enough to set i."""
        sizes = self.sizes[others]
        self.marked[self.numbers[i]] = True
        found = self.marked[np.concatenate([self.numbers[k] for k in others])]
        self.marked[self.numbers[i]] = False
        both = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
        return others[100 * both >= self.percent * (sizes + self.sizes[i] - both)]


def _link_by_pivots(overlaps: _Overlaps, union: _Union) -> None:
    """Connect large groups of near copies in a few passes: compare one set with all, while that links many."""
    every = np.arange(len(overlaps.sizes))
    free = np.ones(len(every), bool)
    while free.any():
        i = int(np.argmax(free))
        near = overlaps.near(i, every)
        union.join(i, near)
        gone = int(free[near].sum())
        free[near] = free[i] = False
        if gone * 16 < free.sum():
            return


def _link_leaves(i: np.ndarray, j: np.ndarray, overlaps: _Overlaps, union: _Union) -> None:
    """Compare the pairs (i, j) that are left, all of one i together."""
    small, large = np.minimum(overlaps.sizes[i], overlaps.sizes[j]), np.maximum(overlaps.sizes[i], overlaps.sizes[j])
    able = 100 * small >= overlaps.percent * large
    if not able.any():
        return
    i, j = i[able], j[able]
    by_i = np.argsort(i, kind="stable")
    firsts, starts = np.unique(i[by_i], return_index=True)
    for one, others in zip(firsts, np.split(j[by_i], starts[1:]), strict=True):
        others = others[union.root[others] != union.root[one]]
        if len(others) and len(near := overlaps.near(one, others)):
            union.join(one, near)


def links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each non-empty sorted set its component's first index, linking Jaccard >= percent / 100."""
    union = _Union(len(sets))
    if len(sets) < 2:
        return union.root
    overlaps = _Overlaps(sets, percent)
    _link_by_pivots(overlaps, union)
    if not union.root.any():
        return union.root
    order = np.lexsort(([int(s[0]) for s in sets], [len(s) for s in sets]))
    levels = _levels([sets[k] for k in order])
    todo = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while todo:
        depth, i, j = todo.pop()
        if depth == 0:
            _link_leaves(order[i], order[j], overlaps, union)
            continue
        if len(i) > 1024:
            half = len(i) // 2
            todo += [(depth, i[half:], j[half:]), (depth, i[:half], j[:half])]
            continue
        width = _FANOUT**depth
        first = np.arange(0, len(order), width)
        least, most = (f.reduceat(union.root[order], first) for f in (np.minimum, np.maximum))
        connected = (least[i] == most[i]) & (least[j] == most[j]) & (least[i] == least[j])
        keep = ~connected & _may_link(levels[depth], i, j, percent)
        i, j = i[keep], j[keep]
        if len(i):
            step = np.arange(_FANOUT)
            a = (i[:, None, None] * _FANOUT + step[None, :, None]) + 0 * step[None, None, :]
            b = (j[:, None, None] * _FANOUT + step[None, None, :]) + 0 * step[None, :, None]
            inside = (a <= b) & (b < len(levels[depth - 1]["low"]))
            todo.append((depth - 1, a[inside], b[inside]))
    return union.root
