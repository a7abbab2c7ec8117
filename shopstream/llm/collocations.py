"""Word pairs and triples that occur together more often than apart, for each language.

Every task builds automata of the phrases in its documents (see
:mod:`shopstream.llm.phrase_counts`), cut into ranges of phrase prefixes, so that
a phrase meets itself in one range.  The automata of a range are added up, and
answer how often the parts of a candidate occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.phrase_counts import END, PhraseCounts, summed, union
from shopstream.llm.shared import stored
from shopstream.llm.words import mixed

#: Words whose phrases are counted before they leave a task.
SHARD_WORDS = 2_000_000
#: Bytes of text for each range of phrase prefixes, about a million distinct phrases.
RANGE_BYTES = 16_000_000
_BREAK = b"\xff"  # no byte of UTF-8 text
_CODES = bytes.maketrans(
    bytes(range(0x41, 0x5B)) + b"\t.,;:!?\n\x0b\x0c\r", bytes(range(0x61, 0x7B)) + b" " + _BREAK * 10
)
_COUNTS = "lang string, range long, counts binary"
_A = np.uint64(0x9E3779B97F4A7C15)


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _range(first: np.ndarray, second: np.ndarray | int, ranges: int) -> np.ndarray:
    """The range of phrases that begin with these two words, given by hashes; 0 where there is one word only."""
    return (mixed(first * _A + np.uint64(1) + second) % np.uint64(ranges)).astype(np.int64)


def _pieces(lang: str, words: list[bytes], hashes: np.ndarray, ids: np.ndarray, ranges: int) -> Iterator[dict]:
    """One automaton for each range of the phrases in a text of word numbers, END between pieces of text."""
    after = np.append(ids[1:], END)
    third = np.where(after == END, END, np.append(after[1:], END))
    inside = ids != END
    single = np.bincount(ids[inside], minlength=len(words))
    pairs = inside & (after != END)
    ngrams, counts = summed([ids[pairs], after[pairs], third[pairs]], np.ones(pairs.sum(), np.int64))
    alone, of_pair = _range(hashes, np.uint64(0), ranges), _range(hashes[ngrams[0]], hashes[ngrams[1]], ranges)
    order, by_word = np.argsort(of_pair, kind="stable"), np.argsort(alone, kind="stable")
    edges = np.arange(ranges + 1)
    cuts, word_cuts = np.searchsorted(of_pair[order], edges), np.searchsorted(alone[by_word], edges)
    for i in range(ranges):
        rows, own = order[cuts[i] : cuts[i + 1]], by_word[word_cuts[i] : word_cuts[i + 1]]
        own = own[single[own] > 0]
        if len(rows) or len(own):
            used = np.unique(np.concatenate([own, *(k[rows] for k in ngrams)]))
            used = used[used != END]
            here = np.zeros(len(used), np.int64)
            here[np.searchsorted(used, own)] = single[own]
            keys = [np.where(k[rows] == END, END, np.searchsorted(used, k[rows])) for k in ngrams]
            yield {"lang": lang, "range": i, "counts": PhraseCounts.build([words[j] for j in used], here, keys, counts[rows]).tobytes()}


def _shards(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """Automata of the phrases of a task's documents, by language and range."""
    numbers, of_lang, n_words = _Numbers(), {}, 0

    def counted() -> Iterator[pa.RecordBatch]:
        # In order, so that sorted numbers are sorted phrases.
        words = sorted(numbers)
        place = np.empty(len(words) + 1, np.int64)
        place[np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))] = np.arange(len(words))
        place[END] = END
        hashes = _hashes(words)
        for lang, ids in of_lang.items():
            pieces = list(_pieces(lang, words, hashes, place[np.concatenate(ids)], ranges))
            if pieces:
                yield pa.RecordBatch.from_pylist(pieces, pa.schema({"lang": pa.string(), "range": pa.int64(), "counts": pa.binary()}))

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            found = text.translate(_CODES).replace(_BREAK, b" \xff ").split()
            ids = np.fromiter(map(numbers.__getitem__, found), np.int64, len(found))
            ids[ids == numbers[_BREAK]] = END
            of_lang.setdefault(lang, []).append(np.append(ids, END))
            n_words += len(ids)
            if n_words >= SHARD_WORDS:
                yield from counted()
                numbers, of_lang, n_words = _Numbers(), {}, 0
    if of_lang:
        yield from counted()


def _united(key: tuple, pieces: pa.Table, least: int) -> pa.Table:
    """The automaton of a range over all tasks, and how many words its single words stand for."""
    automata = [PhraseCounts.frombytes(piece) for piece in pieces.column("counts").to_pylist()]
    n_words = int(sum(a.single.sum() for a in automata))
    columns = {"lang": [key[0].as_py()], "range": [key[1].as_py()], "n": [n_words], "counts": [union(automata, least).tobytes()]}
    return pa.table(columns, pa.schema({"lang": pa.string(), "range": pa.int64(), "n": pa.int64(), "counts": pa.binary()}))


def phrase_table(documents: DataFrame, min_count: int = 10) -> tuple[DataFrame, int]:
    """Automata of all phrases that occur ``min_count`` times or more, and the number of ranges.

    Columns: lang (null: ``und``), range, n (words counted in the range), counts.
    """
    text = F.coalesce(documents["text"], F.lit("")).cast("binary")
    texts = documents.select(F.coalesce(documents["lang"], F.lit("und")).alias("lang"), text.alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + size // RANGE_BYTES
    shards = texts.mapInArrow(lambda batches: _shards(batches, ranges), _COUNTS)
    united = shards.groupBy("lang", "range").applyInArrow(
        lambda key, pieces: _united(key, pieces, min_count), "lang string, range long, n long, counts binary"
    )
    return stored(united, "phrase-counts"), ranges


def _frequent(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, counts in zip(batch.column("lang").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            found = PhraseCounts.frombytes(counts).frequent(least)
            phrases = pa.array([p for p, _ in found], pa.binary()).cast(pa.string())
            yield pa.record_batch([pa.array([lang] * len(found), pa.string()), phrases, pa.array([a for _, a in found], pa.int64())], ["lang", "phrase", "a"])


def _with_range(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = [part.encode().split(b" ")[:2] for part in batch.column("part").to_pylist()]
        second = np.where([len(s) > 1 for s in starts], _hashes([s[-1] for s in starts]), np.uint64(0))
        yield batch.append_column("range", pa.array(_range(_hashes([s[0] for s in starts]), second, ranges), pa.int64()))


def _answers(parts: pa.Table, automata: pa.Table) -> pa.Table:
    """How often each part occurs, by the automaton of its range."""
    asked, counts = [p.encode() for p in parts.column("part").to_pylist()], np.zeros(parts.num_rows, np.int64)
    for automaton in automata.column("counts").to_pylist():
        counts += np.array(PhraseCounts.frombytes(automaton).lookup(asked), np.int64)
    return pa.table({"lang": parts.column("lang"), "part": parts.column("part"), "f": counts})


def collocations(documents: DataFrame, min_count: int = 10, top: int = 2000, contained_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of two and three words of each language, by how closely their parts belong together.

    Words are lower-cased (A-Z) and separated by spaces and tabs; phrases don't
    reach over ``.,;:!?`` or a line break.  Columns: lang, rank, phrase, a (how
    often it occurs), l and r (how often the two parts occur), n (words of the
    language), score = floor(1,000,000 * a * a / (l * r)) for the cut with the lowest score.

    A phrase goes if a longer one that holds it occurs at least
    ``contained_percent`` % as often.  Equal scores are ordered by a, then by the
    phrase's bytes.  A null language counts as ``und``; null and empty texts hold
    no phrase, and repeated rows count as often as they come.
    """
    table, ranges = phrase_table(documents, min_count)
    candidates = stored(table.mapInArrow(lambda b: _frequent(b, min_count), "lang string, phrase string, a long"), "phrases")
    words, phrase = F.split("phrase", " "), F.col("phrase")
    cut = F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    cuts = candidates.select("lang", "phrase", "a", cut.alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice(words, 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, 2), " ").alias("right"),
    )
    parts = cuts.select("lang", F.explode(F.array("left", "right")).alias("part")).distinct()
    asked = parts.mapInArrow(lambda b: _with_range(b, ranges), "lang string, part string, range long")
    counts = stored(
        asked.groupBy("lang", "range").cogroup(table.groupBy("lang", "range")).applyInArrow(_answers, "lang string, part string, f long"), "parts"
    )
    scored = cuts.join(counts.select("lang", F.col("part").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    scored = scored.join(counts.select("lang", F.col("part").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    a, left, right = (F.col(c).cast("decimal(19,0)") for c in "alr")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, left * right)
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    longer = candidates.where(F.size(words) == 3).select(
        "lang", F.explode(F.array(F.substring_index(phrase, " ", 2), F.substring_index(phrase, " ", -2))).alias("phrase"), F.col("a").alias("f")
    )
    held = longer.groupBy("lang", "phrase").agg(F.max("f").alias("f"))
    kept = best.join(held, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("f") < contained_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = table.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
