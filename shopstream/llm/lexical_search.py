"""The best documents for each query of a stated set, by one scan of the texts.

An Aho-Corasick automaton of all query terms, each between boundaries, is
broadcast and counts the terms in every text; no index of the documents is
built.  The counts are stored with document lengths, and scored once the
corpus totals are known.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.shared import stored

#: Terms of the queries that are searched in one scan; more queries take more scans.
SCAN_TERMS = 200_000
#: Scores of documents by queries held at once in a task.
_CELLS = 4_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of terms as they are compared, and a space for all others.
_CODES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
_COUNTED = "doc_id long, n long, terms array<int>, counts array<int>"


def _query_terms(queries: DataFrame) -> DataFrame:
    """item_id, term and how often the item has it."""
    terms = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(_TERM), F.lit(0))
    return queries.select("item_id", "text").distinct().select("item_id", F.explode(terms).alias("term")).groupBy("item_id", "term").count()


def _automaton(terms: list[str]) -> ahocorasick.Automaton:
    """Finds the terms, by number, in text of one character per byte; a space on both sides makes them whole."""
    automaton = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        automaton.add_word(f" {term.encode().decode('latin-1')} ", i)
    automaton.make_automaton()
    return automaton


def _scan(batches: Iterator[pa.RecordBatch], automaton: ahocorasick.Automaton) -> Iterator[pa.RecordBatch]:
    """Number of terms of each text, and how often it has each query term."""
    for batch in batches:
        lengths, terms, counts = [], [], []
        for text in batch.column("text").to_pylist():
            plain = text.translate(_CODES)
            lengths.append(len(plain.split()))
            found = Counter(map(itemgetter(1), automaton.iter(f" {plain.decode('latin-1')} ")))
            terms.append(list(found))
            counts.append(list(found.values()))
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
            ["doc_id", "n", "terms", "counts"],
        )


def term_weights(terms: int, df: dict[int, int], n_documents: int) -> np.ndarray:
    """Weight of each term; one that no document has weighs nothing."""
    weights = np.zeros(terms, np.int64)
    for term, documents in df.items():
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * documents + 1)))
    return weights


def _best(doc: np.ndarray, item: np.ndarray, score: np.ndarray, top: int) -> np.ndarray:
    """Rows of the ``top`` highest scores of each item, ties to the smaller document."""
    order = np.lexsort((doc, -score, item))
    item = item[order]
    starts = np.flatnonzero(np.append(True, item[1:] != item[:-1])[: len(item)])
    rank = np.arange(len(item)) - np.repeat(starts, np.diff(np.append(starts, len(item))))
    return order[rank < top]


def _score(batches: Iterator[pa.RecordBatch], lists: tuple[np.ndarray, ...], n_items: int, totals: tuple[int, int], top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a task for each item.

    ``lists`` holds, term by term, the items that have the term and what it adds to them at full frequency.
    """
    starts, items, weights = lists
    n_documents, n_terms = totals
    best = [np.zeros(0, np.int64)] * 3
    floor = np.ones(n_items, np.int64)
    step = max(1, _CELLS // max(n_items, 1))
    for batch in batches:
        for begin in range(0, batch.num_rows, step):
            part = batch.slice(begin, step)
            doc, n = part.column("doc_id").fill_null(-(2**63)).to_numpy(), part.column("n").to_numpy()
            sizes = part.column("terms").value_lengths().to_numpy(zero_copy_only=False)
            term = part.column("terms").flatten().to_numpy()
            tf = part.column("counts").flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(doc)), sizes)
            m = 75 + 25 * n * n_documents // max(n_terms, 1)
            share = 1_000_000_000 * tf // (1000 * tf + 12 * m[row])
            many = np.diff(starts)[term]
            at = np.repeat(starts[term] - (np.cumsum(many) - many), many) + np.arange(many.sum())
            # Sums stay below 2**53, so that they are exact in doubles.
            cells = np.repeat(row, many) * n_items + items[at]
            scores = np.bincount(cells, (weights[at] * np.repeat(share, many)).astype(float), len(doc) * n_items).astype(np.int64)
            d, i = np.nonzero(scores.reshape(len(doc), n_items) >= floor)
            found = [np.concatenate(x) for x in zip(best, (doc[d], i, scores[d * n_items + i]), strict=True)]
            kept = _best(*found, top)
            best = [x[kept] for x in found]
            # Later documents have to reach the lowest score of a full list.
            full = np.bincount(best[1], minlength=n_items) == top
            lowest = np.full(n_items, 2**62)
            np.minimum.at(lowest, best[1], best[2])
            floor = np.where(full, lowest, 1)
    doc, item, score = best
    yield pa.record_batch([pa.array(doc, mask=doc == -(2**63)), pa.array(item), pa.array(score)], ["doc_id", "item", "score"])


def _answers(documents: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """The best documents for one set of queries, whose terms fit one automaton."""
    spark: SparkSession = documents.sparkSession
    wanted = queries.collect()
    if not wanted:
        return spark.createDataFrame([], "item_id long, doc_id long, score long")
    terms, item_ids = sorted({q["term"] for q in wanted}), sorted({q["item_id"] for q in wanted})
    number, place = {t: i for i, t in enumerate(terms)}, {q: i for i, q in enumerate(item_ids)}
    automaton = spark.sparkContext.broadcast(_automaton(terms))
    counted = stored(documents.mapInArrow(lambda b: _scan(b, automaton.value), _COUNTED), "term-counts")
    n_documents, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = term_weights(len(terms), df, n_documents)
    pairs = sorted((number[q["term"]], place[q["item_id"]], q["count"]) for q in wanted)
    term, item, repeats = np.array(pairs, np.int64).reshape(-1, 3).T
    lists = np.searchsorted(term, np.arange(len(terms) + 1)), item, repeats * weights[term]
    shared, n_items = spark.sparkContext.broadcast(lists), len(item_ids)
    found = counted.mapInArrow(
        lambda b: _score(b, shared.value, n_items, (n_documents, n_terms), top), "doc_id long, item long, score long"
    )
    names = spark.createDataFrame(list(enumerate(item_ids)), "item long, item_id long")
    return found.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def ranked_documents(documents: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents for each query: item_id, rank (from 1), doc_id and score.

    Terms are runs of letters and digits of any script (ASCII marks and controls
    separate them), with A-Z in lower case.  A term counts for more the fewer
    documents have it, and the more often it stands in a text that is short
    for the corpus.  Only scores above 0 are listed; equal ones by doc_id.

    Equal rows of ``queries`` count once, and different texts of one item_id are
    one query; without terms or with a null item_id a query has no answer.
    Every row of ``documents`` is a document of its own; null and empty texts have no terms.
    """
    terms = stored(_query_terms(queries.where("item_id is not null")), "query-terms")
    scans = 1 + terms.count() // SCAN_TERMS
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    answers = [_answers(texts, terms.where(F.pmod(F.xxhash64("item_id"), F.lit(scans)) == i), top) for i in range(scans)]
    found = answers[0]
    for more in answers[1:]:
        found = found.union(more)
    best = [F.desc("score"), F.col("doc_id")]
    # Each task sends its best; groups of tasks settle theirs first, so that no query gathers those of all tasks.
    by_group = Window.partitionBy("item_id", "tasks").orderBy(*best)
    ranked = found.withColumn("tasks", F.spark_partition_id() % 256)
    ranked = ranked.withColumn("rank", F.row_number().over(by_group)).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
