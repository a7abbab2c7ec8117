"""Counts of phrases of one to three words as a weighted acyclic automaton.

The words of a phrase lead from the start over at most three arcs.  What may
follow a pair of words, with the counts, is a state of its own; pairs that are
followed by the same words equally often share it.  Automata are built from
sorted n-grams, added up by :func:`union`, and answer how often a phrase occurs.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from shopstream.llm.words import mixed

#: Stands for the end of a piece of text where a third word would be.
END = -1


def slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of all slices, one slice after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def summed(keys: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sorted distinct rows of ``keys``, whose values are from -1 up, with the sum of their counts."""
    code, size = np.zeros(len(counts), np.int64), 1
    for key in keys:
        width = int(key.max(initial=0)) + 2
        if size * width >= 2**63:
            code = np.unique(code, return_inverse=True)[1]
            size = len(code)
        code = code * width + key + 1
        size *= width
    _, first, row = np.unique(code, return_index=True, return_inverse=True)
    total = np.zeros(len(first), np.int64)
    np.add.at(total, row, counts)
    return [key[first] for key in keys], total


@dataclass
class PhraseCounts:
    """Words in order; counts of single words; pairs with their states; arcs of each state."""

    words: list[bytes]
    single: np.ndarray
    first: np.ndarray
    second: np.ndarray
    state: np.ndarray
    starts: np.ndarray
    third: np.ndarray
    count: np.ndarray

    @classmethod
    def build(cls, words: list[bytes], single: np.ndarray, ngrams: list[np.ndarray], counts: np.ndarray) -> PhraseCounts:
        """From sorted, distinct triples of word numbers; the third may be END."""
        first, second, third = ngrams
        changes = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        starts = np.flatnonzero(np.append(True, changes)[: len(first)])
        sizes = np.diff(np.append(starts, len(first)))
        arcs = mixed(mixed(third.astype(np.uint64)) + counts.astype(np.uint64))
        looks = np.add.reduceat(arcs, starts) if len(starts) else arcs
        _, chosen, state = np.unique(looks, return_index=True, return_inverse=True)
        again = slices(starts[chosen][state], sizes[chosen][state])
        if len(again) != len(third) or (third[again] != third).any() or (counts[again] != counts).any():
            chosen = state = np.arange(len(starts))  # two different states look alike: share none
        arcs = slices(starts[chosen], sizes[chosen])
        ends = np.append(0, np.cumsum(sizes[chosen]))
        return cls(words, single, first[starts], second[starts], state, ends, third[arcs], counts[arcs])

    def ngrams(self) -> tuple[list[np.ndarray], np.ndarray]:
        """The triples and counts that the automaton was built from."""
        sizes = np.diff(self.starts)[self.state]
        arcs = slices(self.starts[self.state], sizes)
        return [np.repeat(self.first, sizes), np.repeat(self.second, sizes), self.third[arcs]], self.count[arcs]

    def pair_counts(self) -> np.ndarray:
        """How often each pair of words occurs."""
        totals = np.append(0, np.cumsum(self.count))
        return (totals[self.starts[1:]] - totals[self.starts[:-1]])[self.state]

    def lookup(self, phrases: Iterable[bytes]) -> list[int]:
        """How often each space-joined phrase occurs; 0 if it doesn't."""
        number = {word: i for i, word in enumerate(self.words)}
        width = len(self.words) + 1
        pairs, pair_counts, found = self.first.astype(np.int64) * width + self.second, self.pair_counts(), []
        for phrase in phrases:
            word, *more = (number.get(w, -1) for w in phrase.split(b" "))
            if min(word, *more, 0) < 0:
                found.append(0)
            elif not more:
                found.append(int(self.single[word]))
            else:
                at = np.searchsorted(pairs, word * width + more[0])
                if at == len(pairs) or pairs[at] != word * width + more[0]:
                    found.append(0)
                elif len(more) == 1:
                    found.append(int(pair_counts[at]))
                else:
                    begin, end = self.starts[self.state[at]], self.starts[self.state[at] + 1]
                    found.append(int(self.count[begin:end][self.third[begin:end] == more[1]].sum()))
        return found

    def frequent(self, least: int) -> list[tuple[bytes, int]]:
        """Phrases of two and three words that occur ``least`` times or more, with their counts."""
        word, out = self.words, []
        pair_counts = self.pair_counts()
        for i in np.flatnonzero(pair_counts >= least):
            pair = word[self.first[i]] + b" " + word[self.second[i]]
            out.append((pair, int(pair_counts[i])))
            for arc in range(self.starts[self.state[i]], self.starts[self.state[i] + 1]):
                if self.count[arc] >= least and self.third[arc] != END:
                    out.append((pair + b" " + word[self.third[arc]], int(self.count[arc])))
        return out

    def tobytes(self) -> bytes:
        arrays = (self.single, self.first, self.second, self.state, self.starts, self.third, self.count)
        # Numbers take as many bytes as the largest needs.
        small = [a.astype(np.promote_types(np.min_scalar_type(a.max(initial=0)), np.min_scalar_type(a.min(initial=0)))) for a in arrays]
        return pickle.dumps((b"\n".join(self.words), [(a.dtype.str, a.tobytes()) for a in small]))

    @classmethod
    def frombytes(cls, data: bytes) -> PhraseCounts:
        words, arrays = pickle.loads(data)
        return cls(words.split(b"\n") if words else [], *(np.frombuffer(a, kind).astype(np.int64) for kind, a in arrays))


def union(automata: Iterable[PhraseCounts], least: int = 1) -> PhraseCounts:
    """One automaton with the summed counts; only n-grams and pairs that reach ``least`` stay in it.

    A pair that reaches it keeps its count: the triples that don't are added up as if the text ended there.
    """
    automata = list(automata)
    words = sorted(set().union(*(a.words for a in automata)))
    number = {word: i for i, word in enumerate(words)}
    single, ngrams, counts = np.zeros(len(words), np.int64), [], []
    for a in automata:
        here = np.fromiter((number[w] for w in a.words), np.int64, len(a.words))
        single[here] += a.single
        (first, second, third), count = a.ngrams()
        ngrams.append(np.stack([here[first], here[second], np.where(third == END, END, here[third])]))
        counts.append(count)
    keys, count = summed(list(np.concatenate(ngrams, 1)), np.concatenate(counts))
    keys[2] = np.where(count >= least, keys[2], END)
    keys, count = summed(keys, count)
    both = PhraseCounts.build(words, single, keys, count)
    enough = np.repeat(both.pair_counts() >= least, np.diff(both.starts)[both.state])
    return trimmed(words, np.where(single >= least, single, 0), [k[enough] for k in keys], count[enough])


def trimmed(words: list[bytes], single: np.ndarray, ngrams: list[np.ndarray], counts: np.ndarray) -> PhraseCounts:
    """The automaton of sorted n-grams with only the words that occur in it."""
    used = np.unique(np.concatenate([np.flatnonzero(single), *ngrams]))
    used = used[used != END]
    ngrams = [np.where(k == END, END, np.searchsorted(used, k)) for k in ngrams]
    return PhraseCounts.build([words[i] for i in used], single[used], ngrams, counts)
