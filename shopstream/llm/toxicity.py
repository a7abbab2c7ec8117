"""Toxicity of documents, learned from document labels alone by multiple-instance learning.

A document is a bag of sentences.  Each sentence that holds evidence gets a
probability of being toxic, and the document is toxic if any of them is
(noisy-or): 1 - product of (1 - p).  Fitting this to document labels also
teaches which sentences carry the blame, and these are located in the result.

Evidence are whole words and their beginnings, so that inflected forms count
together.  Clean words that begin like toxic ones are evidence, too, against it.
In scripts without spaces, all short runs of characters are evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.shared import stored, texts
from shopstream.llm.words import Memo

#: Labelled documents that the model is fitted on at most, and evidence that it may use for and against toxicity each.
TRAINING_DOCUMENTS, EVIDENCE = 12_000, 2_000
#: Log-likelihood that evidence must gain over chance; there is much that few documents have.
LEAST_GAIN = 5.0
_SENTENCE = re.compile(r"[^.!?\n]+")
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese, with their vowel signs.
_UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_ASCII_WORD, _WORD = re.compile(r"\w+"), re.compile(rf"[{_UNSPACED}]+|[^\W{_UNSPACED}]+")
_IS_UNSPACED = re.compile(f"[{_UNSPACED}]").match
#: Lengths of word beginnings, and of runs of characters in scripts without spaces.
_STARTS, _RUNS = (4, 5), (2, 3, 4)


def _words(text: str) -> list[str]:
    return (_ASCII_WORD if text.isascii() else _WORD).findall(text)


def _parts(word: str) -> set[str]:
    """The evidence in one word; a space marks the end of a whole word."""
    if _IS_UNSPACED(word):
        return {word[i : i + n] for n in _RUNS for i in range(len(word) - n + 1)} | {f"{word} "}
    return {word[:n] for n in _STARTS} | {f"{word} "}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each piece of evidence, toxic and in all."""
    parts = Memo(_parts, 700_000)
    for batch in batches:
        toxic, total = Counter(), Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            found = set().union(*map(parts.__getitem__, set(_words(text.decode().lower()))))
            total.update(found)
            if label:
                toxic.update(found)
        columns = [pa.array([*total], pa.string()), pa.array([toxic[s] for s in total], pa.int64()), pa.array([*total.values()], pa.int64())]
        yield pa.record_batch(columns, ["part", "toxic", "total"])


def _bags(batches: Iterator[pa.RecordBatch], evidence: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """The distinct sentences of each document, as the evidence they hold."""
    for batch in batches:
        bags = []
        for text in batch.column("text").to_pylist():
            sentences = (_words(s) for s in _SENTENCE.findall(text.decode().lower()))
            held = {tuple(sorted({evidence[b] for w in s for b in _parts(w) if b in evidence})) for s in sentences}
            bags.append([list(s) for s in held if s])
        yield pa.record_batch({"toxic": batch.column("toxic"), "bag": pa.array(bags, pa.list_(pa.list_(pa.int32())))})


def _fit(bags: list[list[list[int]]], toxic: np.ndarray, size: int) -> np.ndarray:
    """Weights of the evidence, and last the weight that every sentence has, by gradient ascent with Adam."""
    sentences = [(d, s) for d, bag in enumerate(bags) for s in bag]
    weights = np.full(size + 1, 1.0)
    weights[-1] = -2.0
    if not sentences:
        return weights
    document = np.array([d for d, _ in sentences])
    row = np.repeat(np.arange(len(sentences)), [len(s) for _, s in sentences])
    column = np.array([e for _, s in sentences for e in s])
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, 301):
        p = 1 / (1 + np.exp(-np.bincount(row, weights[column], len(sentences)) - weights[-1]))
        clean = np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-9)), len(bags))  # log probability of no toxic sentence
        # The likelihood's slope is p for a toxic document, scaled by the odds that it is clean, and -p for a clean one.
        odds = np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9)
        slope = p * np.where(toxic[document], odds[document], -1.0)
        gradient = np.append(np.bincount(column, slope[row], size), slope.sum()) / len(bags)
        gradient -= 1e-4 * np.append(weights[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        weights += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def fit(documents: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Weight of each piece of evidence, and of "" for every sentence with evidence.

    ``labels`` has doc_id and toxic (0 or 1).  Of repeated ids the highest label
    counts; null ids and labels don't.  Training takes the
    ``TRAINING_DOCUMENTS`` ids of lowest hash.  Without any toxic document the
    model is empty and all scores are 0.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy(labels["doc_id"].cast("long").alias("doc_id"))
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_DOCUMENTS)
    )
    training = texts(documents).join(F.broadcast(chosen), "doc_id").select("text", (F.col("toxic") == 1).alias("toxic"))
    n, n_toxic = training.agg(F.count("*"), F.count_if("toxic")).first()
    if not n_toxic:
        return {}
    counts = stored(
        training.mapInArrow(_count, "part string, toxic long, total long")
        .groupBy("part")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total")),
        "toxicity-evidence",
    )
    # How much likelier the evidence's documents are toxic than all documents.
    gain = F.col("toxic") * F.log(F.col("toxic") / (F.col("total") + 0.5) * F.lit(n / n_toxic))
    best = counts.where("toxic > 0").where(gain > LEAST_GAIN).orderBy(gain.desc(), "part").limit(EVIDENCE)
    parts = [r["part"] for r in best.collect()]
    alike = F.lit(False)
    for length in _STARTS:
        alike |= F.col("part").substr(1, length).isin([p for p in parts if len(p) == length])
    clean = counts.where(F.col("part").endswith(" ") & alike & (F.col("toxic") * n <= F.col("total") * n_toxic))
    parts += [r["part"] for r in clean.orderBy(F.desc("total"), "part").limit(EVIDENCE).collect()]
    evidence = {p: i for i, p in enumerate(parts)}
    bags = training.mapInArrow(lambda b: _bags(b, evidence), "toxic boolean, bag array<array<int>>").collect()
    weights = _fit([r["bag"] for r in bags], np.array([r["toxic"] for r in bags]), len(evidence))
    return {s: float(weights[i]) for s, i in evidence.items()} | {"": float(weights[-1])}


def _score(batches: Iterator[pa.RecordBatch], weights: dict[str, float]) -> Iterator[pa.RecordBatch]:
    word_parts = Memo(lambda word: tuple(p for p in _parts(word) if p in weights), 700_000)
    for batch in batches:
        scores, worst = [], []
        for raw in batch.column("text").to_pylist():
            text, clean, found = raw.decode(), 1.0, []
            lowered = text.lower()
            if any(map(word_parts.__getitem__, _words(lowered))):
                lowered = lowered if len(lowered) == len(text) else "".join(c.lower()[0] for c in text)  # keeps places
                for sentence in _SENTENCE.finditer(lowered):
                    held = {p for w in _words(sentence[0]) for p in word_parts[w]}
                    if held:
                        p = 1 / (1 + np.exp(-weights[""] - sum(weights[p] for p in held)))
                        clean *= 1 - p
                        if p >= 0.5:
                            found.append({"begin": sentence.start(), "finish": sentence.end(), "p": float(p)})
            scores.append(float(1 - clean))
            worst.append(found)
        kind = pa.list_(pa.struct({"begin": pa.int32(), "finish": pa.int32(), "p": pa.float64()}))
        yield pa.record_batch(
            {"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64()), "sentences": pa.array(worst, kind)}
        )


def score(documents: DataFrame, weights: dict[str, float]) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and its toxic sentences.

    Each sentence comes with begin and finish (characters, the end excluded) and
    its own probability, where that is 0.5 or more.  Empty and null texts score 0.
    """
    return texts(documents).mapInArrow(
        lambda b: _score(b, weights), "doc_id long, score double, sentences array<struct<begin:int,finish:int,p:double>>"
    )
