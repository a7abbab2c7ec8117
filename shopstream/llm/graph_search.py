"""A hierarchical navigable small-world graph over unit vectors, built and searched in NumPy.

Every vector stands on level 0, one in ``THIN`` of these on level 1, and so on.
Each keeps links to near vectors of its level.  A search starts on the top
level and walks down; on each level it keeps the best ``beam`` vectors seen and
follows the links of the best one not yet followed.  Many queries walk at once.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
THIN = 16
_BLOCK = 1024


def _search(vectors, links, queries, entry, beam):
    """The ``beam`` best vectors of one level for each query, best first: (indexes, cosines); -1 where there are fewer."""
    n, seen = len(queries), np.zeros((len(queries), len(vectors)), bool)
    row = np.arange(n)[:, None]
    ids = np.full((n, beam), -1)
    near = np.full((n, beam), -2.0, np.float32)
    done = np.zeros((n, beam), bool)
    width = min(beam, entry.shape[1])
    ids[:, :width] = entry[:, :width]
    near[:, :width] = np.where(ids[:, :width] >= 0, np.einsum("qkd,qd->qk", vectors[ids[:, :width]], queries), -2)
    seen[row, ids[:, :width]] = True
    live = np.arange(n)
    while len(live):
        open_ = np.where(done[live] | (ids[live] < 0), -3, near[live])
        best = open_.argmax(1)
        on = open_[np.arange(len(live)), best] > -3
        live, best = live[on], best[on]
        if not len(live):
            break
        done[live, best] = True
        new = links[ids[live, best]]
        fresh = (new >= 0) & ~seen[live[:, None], new]
        seen[live[:, None], new] = True
        cosine = np.where(fresh, np.einsum("qkd,qd->qk", vectors[new], queries[live]), -2).astype(np.float32)
        all_near = np.concatenate([near[live], cosine], 1)
        keep = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        take = lambda a, b: np.take_along_axis(np.concatenate([a, b], 1), keep, 1)
        ids[live] = take(ids[live], np.where(fresh, new, -1))
        done[live] = take(done[live], np.zeros_like(fresh))
        near[live] = np.take_along_axis(all_near, keep, 1)
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def _spread(vectors, found, cosines, most):
    """Of each row's candidates (best first) keep those nearer to it than to a kept one, then fill up with the best."""
    n, k = found.shape
    between = np.einsum("nid,njd->nij", vectors[found], vectors[found])
    kept = np.zeros((n, k), bool)
    for j in range(k):
        hidden = (kept & (between[:, j] > cosines[:, j, None])).any(1)
        kept[:, j] = ~hidden & (found[:, j] >= 0) & (kept.sum(1) < most)
    order = np.argsort(~kept, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(found, order, 1)


class Graph:
    """The graph of one shard; ``vectors`` are float32 rows of length 1."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors = vectors
        order = np.random.default_rng(seed).permutation(len(vectors))
        #: Members of each level from the top; a level begins with those of the level above.
        sizes = [len(vectors)]
        while sizes[0] > 4 * THIN:
            sizes.insert(0, sizes[0] // THIN)
        self.order, self.levels = order, []
        for size in sizes:
            self.levels.append(np.full((size, 2 * LINKS), -1))
            self._fill(size)

    def _fill(self, size: int) -> None:
        """Insert the level's vectors in blocks that double, linking each to what a search finds among the earlier ones."""
        level, rows = self.levels[-1], self.vectors[self.order[:size]]
        at = 0
        while at < size:
            end = min(size, max(2 * at, 64), at + _BLOCK)
            block = np.arange(at, end)
            own = rows[block] @ rows[block].T
            np.fill_diagonal(own, -2)
            close = np.argsort(-own, axis=1)[:, :LINKS]
            found, cosines = block[close], np.take_along_axis(own, close, 1)
            if at:
                ids, near = self._walk(rows[block], 2 * LINKS, len(self.levels) - 1, at)
                found, cosines = np.concatenate([found, ids], 1), np.concatenate([cosines, near], 1)
                order = np.argsort(-cosines, axis=1, kind="stable")
                found, cosines = np.take_along_axis(found, order, 1), np.take_along_axis(cosines, order, 1)
            chosen = _spread(rows, found, cosines, min(LINKS, found.shape[1]))
            level[block, : chosen.shape[1]] = chosen
            self._link_back(level, rows, block, chosen)
            at = end
        self._link_orphans(size)

    def _link_back(self, level, rows, block, chosen) -> None:
        """Add the reverse links; a vector with too many keeps a spread-out choice."""
        to, of = chosen.ravel(), np.repeat(block, chosen.shape[1])
        to, of = to[to >= 0], of[to >= 0]
        order = np.argsort(to, kind="stable")
        to, of = to[order], of[order]
        who, start, count = np.unique(to, return_index=True, return_counts=True)
        for node, s, c in zip(who, start, count, strict=True):
            old = level[node][level[node] >= 0]
            both = np.union1d(old, of[s : s + c])
            if len(both) > 2 * LINKS:
                cosines = rows[both] @ rows[node]
                best = np.argsort(-cosines)[: 6 * LINKS]
                both = _spread(rows, both[best][None], cosines[best][None], 2 * LINKS)[0]
            level[node] = -1
            level[node, : len(both)] = both

    def _link_orphans(self, size: int) -> None:
        """Give a link from its nearest neighbour to each vector that no other links to any more."""
        level = self.levels[-1]
        orphans = np.setdiff1d(np.arange(size), level[level >= 0])
        orphans = orphans[level[orphans, 0] >= 0]
        # A vector's own links may have been rearranged since; the nearest one leads to it best.
        near = self.vectors[self.order[np.maximum(level[orphans], 0)]]
        cosines = np.einsum("nkd,nd->nk", near, self.vectors[self.order[orphans]])
        best = level[orphans, np.where(level[orphans] >= 0, cosines, -2).argmax(1)]
        order = np.argsort(best, kind="stable")
        best, orphans = best[order], orphans[order]
        column = np.arange(len(best)) - np.searchsorted(best, best)
        more = np.full((size, column.max(initial=-1) + 1), -1)
        more[best, column] = orphans
        self.levels[-1] = np.concatenate([level, more], 1)

    def _walk(self, queries, beam, down_to, inserted=None):
        """Search from the top to one level; there only the first ``inserted`` vectors are linked."""
        entry = np.zeros((len(queries), 1), int)
        for depth in range(down_to + 1):
            level = self.levels[depth]
            size = inserted if depth == down_to and inserted else len(level)
            width = beam if depth == down_to else 4
            entry = np.where(entry < size, entry, 0)
            found = _search(self.vectors[self.order[:size]], level[:size], queries, entry, width)
            entry = found[0]
        return found

    def near(self, queries: np.ndarray, least: float, beam: int) -> list[np.ndarray]:
        """For each query the vectors found with cosine >= least; its beam doubles while such vectors fill it."""
        out: list[np.ndarray] = [np.zeros(0, int)] * len(queries)
        todo = np.arange(len(queries))
        while len(todo):
            beam = min(beam, len(self.vectors))
            full = []
            for at in range(0, len(todo), 256):
                block = todo[at : at + 256]
                ids, cosines = self._walk(queries[block], beam, len(self.levels) - 1)
                for q, i, c in zip(block, ids, cosines, strict=True):
                    out[q] = self.order[i[(c >= least) & (i >= 0)]]
                full.append(block[(cosines[:, -1] >= least) & (beam < len(self.vectors))])
            todo, beam = np.concatenate(full), 2 * beam
        return out
