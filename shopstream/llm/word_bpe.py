"""BPE encoding that guesses first and merges only where the guess is wrong.

Each new word is cut greedily into the longest tokens.  Such a guess is right
if every two neighbouring tokens could stand side by side after merging, which
is tested for all pairs of a batch at once.  Only words with a pair that fails
are merged step by step.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shopstream.llm.shared import texts
from shopstream.llm.tokenizer_files import byte_names, parsed, special_tokens

_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: White space as tokenizers see it; str.split() would also split at U+001C to U+001F.
_SPACE = regex.compile(r"[\s--[\x1c-\x1f]]+", regex.V1)
_CONTROL = regex.compile(r"[\x1c-\x1f]")
_END = "</w>"
_NEVER = np.iinfo(np.int64).max
#: Words whose ids a worker remembers, about 180 MB.
_REMEMBERED = 450_000


class WordEncoder:
    """Ids and tokens of texts under a word-level BPE file with word ends, lower case and no white space."""

    def __init__(self, tokenizer: dict):
        vocabulary = tokenizer["model"]["vocab"]
        self.special = special_tokens(tokenizer)
        self.is_special = regex.compile("(" + ("|".join(map(regex.escape, self.special)) or "(?!)") + ")")
        self.ids = {t: i for t, i in vocabulary.items() if t not in self.special}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        #: Length of the longest token that begins with two given characters: inside words, and up to their end.
        self.inside, self.at_end = {}, {}
        for token in sorted(self.ids, key=len):
            if token.endswith(_END):
                self.at_end[token[: -len(_END)][:2]] = len(token) - len(_END)
            self.inside[token[:2]] = len(token)
        self.names = byte_names()
        self.ranks = {tuple(m): r for r, m in reversed([*enumerate(tokenizer["model"]["merges"])])}
        size = max(self.tokens) + 1
        self.size, self.made = size, np.full(size, -1)
        self.left, self.right = np.zeros(size, int), np.zeros(size, int)
        for (a, b), rank in self.ranks.items():
            whole = self.ids[a + b]
            if self.made[whole] < 0 or rank < self.made[whole]:
                self.made[whole], self.left[whole], self.right[whole] = rank, self.ids[a], self.ids[b]
        pairs = sorted((self.ids[a] * size + self.ids[b], r) for (a, b), r in self.ranks.items())
        self.pair, self.pair_rank = (np.array(x) for x in zip(*pairs, strict=True))
        self.words: dict[str, tuple[int, str, str]] = {}

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        return np.where(self.pair[at] == key, self.pair_rank[at], _NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of tokens, whether merging leaves them side by side.

        Goes back in time through the parts that touch at the border: they must
        never be merged with each other before their own tokens take them up.
        """
        good, at = np.ones(len(a), bool), np.arange(len(a))
        taken_a = np.full(len(a), _NEVER)
        taken_b = taken_a.copy()
        while len(at):
            rank = self._rank(a, b)
            bad = (rank < taken_a) & (rank <= taken_b) & (rank < _NEVER)
            good[at[bad]] = False
            made_a, made_b = self.made[a], self.made[b]
            on = ~bad & ((made_a >= 0) | (made_b >= 0))
            undo = made_a > made_b
            taken_a, taken_b = np.where(undo, made_a, taken_a), np.where(undo, taken_b, made_b)
            a, b = np.where(undo, self.right[a], a), np.where(undo, b, self.left[b])
            at, a, b, taken_a, taken_b = (x[on] for x in (at, a, b, taken_a, taken_b))
        return good

    def guess(self, word: str) -> list[int]:
        """The longest token from each place on."""
        out, at, ids, size = [], 0, self.ids, len(word)
        while True:
            start = word[at : at + 2]
            if size - at <= self.at_end.get(start, 1) and (whole := ids.get(word[at:] + _END)) is not None:
                out.append(whole)
                return out
            end = min(size - 1, at + self.inside.get(start, 1))
            while (token := ids.get(word[at:end])) is None:
                end -= 1
            out.append(token)
            at = end

    def merge(self, word: str) -> list[int]:
        """Merge the pair of lowest rank, the leftmost first, until no pair can be merged."""
        parts, rank_of = [*word[:-1], word[-1] + _END], self.ranks.get
        ranks = [rank_of(pair, _NEVER) for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (least := min(ranks)) < _NEVER:
            at = ranks.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), _NEVER)
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), _NEVER)
        return [self.ids[p] for p in parts]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word, given in byte names."""
        guesses = [self.guess(w) for w in words]
        flat = np.fromiter((i for g in guesses for i in g), np.int64)
        word = np.repeat(np.arange(len(words)), [len(g) for g in guesses])
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, of = np.unique(flat[inside] * self.size + flat[inside + 1], return_inverse=True)
        good = self.compatible(pairs // self.size, pairs % self.size)
        for w in np.unique(word[inside][~good[of]]):
            guesses[w] = self.merge(words[w])
        return guesses

    def _pieces(self, chunk: str) -> list[str | int]:
        """Words of a chunk without white space in byte names, and ids of special tokens."""
        if chunk.isascii() and chunk.isprintable() and not self.is_special.search(chunk):  # each byte's name is its own character
            return _PIECE.findall(chunk.lower())
        out: list[str | int] = []
        for part in self.is_special.split(chunk):
            if part in self.special:
                out.append(self.special[part])
                continue
            # Character by character: a capital sigma is never a final one.
            lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            out += [p.encode().decode("latin-1").translate(self.names) for p in _PIECE.findall(lowered)]
        return out

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks that are new."""
        if len(self.words) + len(chunks) > _REMEMBERED:
            self.words.clear()
        new = [c for c in chunks if c not in self.words]
        pieces = [self._pieces(c) for c in new]
        words = [*{p for ps in pieces for p in ps if isinstance(p, str)}]
        ids_of = dict(zip(words, self.encode_words(words), strict=True)) if words else {}
        for chunk, ps in zip(new, pieces, strict=True):
            ids = [i for p in ps for i in (ids_of[p] if isinstance(p, str) else [p])]
            self.words[chunk] = (len(ids), " ".join(map(str, ids)), " ".join(self.tokens[i] for i in ids))

    def encode(self, text: str) -> tuple[int, str, str]:
        """Number of ids, the ids in decimal and the decoded text, each joined by single spaces."""
        chunks = [c for c in _SPACE.split(text) if c] if _CONTROL.search(text) else text.split()
        try:
            found = [self.words[c] for c in chunks]
        except KeyError:
            self.learn(set(chunks))
            found = [self.words[c] for c in chunks]
        if not found:
            return 0, "", ""
        sizes, ids, tokens = zip(*found, strict=True)
        return sum(sizes), " ".join(ids), " ".join(tokens)


@cache
def encoder(tokenizer: str) -> WordEncoder:
    """One encoder per tokenizer file and worker."""
    return WordEncoder(parsed(tokenizer))


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, digest: bool) -> Iterator[pa.RecordBatch]:
    own = encoder(tokenizer)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for batch in batches:
        size = 512  # texts whose new words are encoded together
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            read = [t.decode() for t in part.column("text").to_pylist()]
            own.learn({c for t in read for c in t.split()} if not any(map(_CONTROL.search, read)) else set())
            rows = [own.encode(t) for t in read]
            columns = {"doc_id": part.column("doc_id"), "n_tokens": pa.array([r[0] for r in rows], pa.int64())}
            if digest:
                columns |= {"ids_sha256": [sha(r[1]) for r in rows], "decoded_sha256": [sha(r[2]) for r in rows]}
            else:
                ids = [np.fromstring(r[1], np.int32, sep=" ") for r in rows]
                columns |= {"ids": pa.array(ids, pa.list_(pa.int32()))}
            yield pa.record_batch(columns)


def encoded(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_tokens and ids of every document; ``tokenizer`` is the text of the file.  Null texts are empty."""
    return texts(documents).mapInArrow(lambda b: _encoded(b, tokenizer, False), "doc_id long, n_tokens long, ids array<int>")


def encoding_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_tokens, and the SHA-256 of the ids in decimal and of the decoded text, for comparing two encoders."""
    return texts(documents).mapInArrow(
        lambda b: _encoded(b, tokenizer, True), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
