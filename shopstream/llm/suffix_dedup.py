"""Passages that repeat across documents, from a sparse suffix array.

Suffixes are kept only at content-selected positions: where the hash of the
next ``SEED`` words is the least among ``WINDOW`` neighbours.  Any two copies of
a passage of ``min_words`` words or more keep a suffix at the same place in it.
The kept suffixes of all documents are sorted together, over many partitions.
Matches are extended to both sides by comparing all passages of ``min_words``
words around suffixes that start alike: inside a partition at once, and for
seeds that lie in several partitions by a second exchange of the passages alone.
Before that exchange, passages go that reach beyond the words which a suffix
shares with its neighbours in sorted order, since no other text holds them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.shared import stored, texts
from shopstream.llm.words import mixed, ngrams, word_hashes

#: Words that a suffix is first sorted by.
SEED = 20
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_NO_ID = -(2**63)
#: Words that one byte of ``before`` and ``after`` stands for.
_RUN = 2
_SUFFIX = "seed long, windows binary, before binary, after binary, doc_id long, place int, last int"
_FREQUENT = f"{_SUFFIX}, chunk long"
#: Suffixes of seeds in several partitions that are compared in one piece.
_CHUNK = 4096
_SPAN = "doc_id long, begin int, finish int, first_doc_id long"
_REPEAT = f"{_SPAN}, seed long, part int"
_KINDS = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32()]
_NAMES = "doc_id begin finish first_doc_id seed part".split()
_SURPLUS = "__surplus"
_SPANS = "array<struct<begin:int,finish:int>>"
_FOUND = f"doc_id long, first_doc_id long, n_repeated_words long, passages {_SPANS}, surplus {_SPANS}"


def _windows(hashes: np.ndarray, at: np.ndarray, min_words: int) -> list[bytes]:
    """For each seed, fingerprints of the passages that begin 0, 1, 2, ... words before it and hold it.

    A fingerprint has 24 bits of the hash of all ``min_words`` words; 0 stands for no passage.
    """
    if not len(at):
        return []
    passages = ngrams(hashes, min_words)
    begin = at[:, None] - np.arange(min_words - SEED + 1)
    inside = (begin >= 0) & (begin < len(passages))
    code = (passages[np.where(inside, begin, 0)] >> np.uint64(32)) % np.uint64(2**24 - 1) + np.uint64(1)
    code = np.where(inside, code, 0).astype("<u4")
    return [row.tobytes() for row in code.view(np.uint8).reshape(*code.shape, 4)[:, :, :3]]


def _around(hashes: np.ndarray, at: np.ndarray, reach: int) -> tuple[list[bytes], list[bytes]]:
    """For each seed, a byte for each ``_RUN`` of the words before it, the nearest first, and of those after it."""
    runs = (ngrams(hashes, _RUN) % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    onward, backward = runs.tobytes(), runs[::-1].tobytes()
    before = [len(runs) - 1 + _RUN - place for place in at.tolist()]
    after = (at + SEED).tolist()
    return [backward[i : i + reach : _RUN] for i in before], [onward[i : i + reach : _RUN] for i in after]


def selected(seeds: np.ndarray, window: int) -> np.ndarray:
    """Positions that are the leftmost least of some ``window`` neighbouring seeds."""
    if len(seeds) < window:
        return np.zeros(0, int)
    order = mixed(seeds)
    least = np.lib.stride_tricks.sliding_window_view(order, window).argmin(1)
    return np.unique(least + np.arange(len(least)))


def _periodic(hashes: np.ndarray, at: np.ndarray, seeds: np.ndarray, reach: int) -> np.ndarray:
    """Which places have the same seed and the same ``reach`` words on both sides as the place before them."""
    out = np.zeros(len(at), bool)
    again = np.flatnonzero(seeds[at[1:]] == seeds[at[:-1]]) + 1
    period = at[again] - at[again - 1]
    for step in np.unique(period):
        unlike = np.append(0, np.cumsum(hashes[step:] != hashes[:-step]))
        rows = again[period == step]
        rows = rows[(at[rows - 1] >= reach) & (at[rows] + SEED + reach <= len(hashes))]
        begin = at[rows - 1] - reach
        out[rows] = unlike[begin + SEED + 2 * reach] == unlike[begin]
    return out


def _suffixes(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    reach = min_words - SEED
    for batch in batches:
        seed, windows, docs, place, last = [np.zeros(0, np.uint64)], [], [], [np.zeros(0, int)], [np.zeros(0, int)]
        before, after = [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            hashes = word_hashes(text)
            seeds = ngrams(hashes, SEED)
            at = selected(seeds, reach + 1)
            # Inside a text that runs the same words over and over, one suffix stands for all places up to the last.
            starts = np.flatnonzero(~_periodic(hashes, at, seeds, reach))
            last.append(at[np.append(starts[1:], len(at))[: len(starts)] - 1])
            at = at[starts]
            seed.append(seeds[at])
            windows += _windows(hashes, at, min_words)
            for column, runs in zip((before, after), _around(hashes, at, reach), strict=True):
                column += runs
            docs += [_NO_ID if doc_id is None else doc_id] * len(at)
            place.append(at)
        yield pa.record_batch(
            {
                "seed": np.concatenate(seed).view(np.int64),
                "windows": pa.array(windows, pa.binary()),
                "before": pa.array(before, pa.binary()),
                "after": pa.array(after, pa.binary()),
                "doc_id": pa.array(docs, pa.int64()),
                "place": pa.array(np.concatenate(place), pa.int32()),
                "last": pa.array(np.concatenate(last), pa.int32()),
            }
        )


def _parts(suffixes: pa.Table, min_words: int) -> np.ndarray:
    """The bytes of all fingerprints: suffixes x passages x 3."""
    return np.frombuffer(b"".join(suffixes.column("windows").to_pylist()), np.uint8).reshape(-1, min_words - SEED + 1, 3)


def _passages(suffixes: pa.Table, min_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, hashes) of the passages that begin 0, 1, 2, ... words before the seed."""
    seed = mixed(suffixes.column("seed").to_numpy().view(np.uint64))
    parts = _parts(suffixes, min_words)
    for left in range(parts.shape[1]):
        code = parts[:, left].astype(np.uint64) @ np.array([1, 2**8, 2**16], np.uint64)
        rows = np.flatnonzero(code)
        yield rows, mixed(seed[rows] + code[rows] + np.uint64(left << 24))


def _holders(passage: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct passages in order, with the smallest and the largest doc_id of each."""
    order = np.argsort(passage, kind="stable")
    passage, doc = passage[order], doc[order]
    starts = np.flatnonzero(np.append(True, passage[1:] != passage[:-1])[: len(passage)])
    if not len(starts):
        return passage, doc, doc
    return passage[starts], np.minimum.reduceat(doc, starts), np.maximum.reduceat(doc, starts)


def _first_docs(passage: np.ndarray, shared: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which passages are among the ``shared`` ones, which are in order, and the first document of each that is."""
    if not len(shared):
        return np.zeros(0, int), first
    at = np.minimum(np.searchsorted(shared, passage), len(shared) - 1)
    found = np.flatnonzero(shared[at] == passage)
    return found, first[at[found]]


def _spans(found: Iterator[tuple[np.ndarray, np.ndarray]], doc, place, last, min_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(doc, begin, finish, first doc) from the (rows, first docs) of shared passages that begin 0, 1, 2, ... words before the seed.

    Passages of one suffix that follow each other and have the same first document make one span.
    """
    since, keeper = np.full(len(doc), -1), np.zeros(len(doc), np.int64)
    for left, (rows, first) in enumerate(chain(found, [(np.zeros(0, int), np.zeros(0, np.int64))])):
        shared, now = np.zeros(len(doc), bool), np.zeros(len(doc), np.int64)
        shared[rows], now[rows] = True, first
        ended = np.flatnonzero((since >= 0) & ~(shared & (now == keeper)))
        yield doc[ended], place[ended] - left + 1, last[ended] - since[ended] + min_words, keeper[ended]
        since[ended] = -1
        new = shared & (since < 0)
        since[new], keeper[new] = left, now[new]


def _local_spans(suffixes: pa.Table, min_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The spans that documents of one table of suffixes share."""
    doc, place, last = (suffixes.column(c).to_numpy() for c in ("doc_id", "place", "last"))

    def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, passage in _passages(suffixes, min_words):
            distinct, least, most = _holders(passage, doc[rows])
            at, first = _first_docs(passage, distinct[least != most], least[least != most])
            yield rows[at], first

    return _spans(found(), doc, place, last, min_words)


def _rows(columns: dict, n: int) -> pa.Table:
    full = [columns.get(name, pa.nulls(n, kind)) for name, kind in zip(_NAMES, _KINDS, strict=True)]
    return pa.table([(c if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c)).cast(k) for c, k in zip(full, _KINDS, strict=True)], _NAMES)


def _repeats(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """The spans that documents of a sorted partition share.

    The first and the last seed may go on in other partitions.  Their spans name
    them, and each comes once more with the number of the partition.
    """
    table = pa.Table.from_batches(batches)
    if not table.num_rows:
        return
    seed = table.column("seed").to_numpy()
    border = (seed == seed[0]) | (seed == seed[-1])
    same = seed[1:] == seed[:-1]
    repeated = np.append(False, same) | np.append(same, False)
    for ends in (None, *np.unique(seed[border])):
        rows = repeated & (~border if ends is None else seed == ends)
        for span in _local_spans(table.filter(pa.array(rows)), min_words):
            named = {} if ends is None else {"seed": np.full(len(span[0]), ends)}
            yield from _rows(dict(zip(_NAMES, span, strict=False)) | named, len(span[0])).to_batches()
    ends = np.unique(seed[border])
    yield from _rows({"seed": ends, "part": np.full(len(ends), TaskContext.get().partitionId())}, len(ends)).to_batches()


def _trimmed(batches: Iterator[pa.RecordBatch], side: str, min_words: int) -> Iterator[pa.RecordBatch]:
    """Suffixes without the passages that reach further to one side than the words shared with any other suffix, in chunks.

    They come sorted by seed and the words on that side, so none shares more than a
    neighbour does.  The first and the last may have neighbours in other partitions
    and keep all their passages.
    """
    table = pa.Table.from_batches(batches)
    if not table.num_rows:
        return
    reach, seed = min_words - SEED, table.column("seed").to_numpy()
    # No run is 0, and the last column always is, so it ends every match.
    runs = np.array(table.column(side).to_pylist(), f"S{reach // _RUN + 2}").view(np.uint8).reshape(len(seed), -1)
    alike = ((runs[1:] == runs[:-1]) & (runs[1:] > 0)).argmin(1) * _RUN + _RUN - 1
    alike = np.where(seed[1:] == seed[:-1], alike, -1)
    most = np.maximum(np.append(reach, alike), np.append(alike, reach))
    left = np.arange(reach + 1)
    inside = (left if side == "before" else reach - left) <= most[:, None]
    parts = _parts(table, min_words) * inside[:, :, None]
    rows = np.flatnonzero(parts.any((1, 2)))
    windows = pa.array([row.tobytes() for row in parts[rows]], pa.binary())
    table = table.take(pa.array(rows)).set_column(table.schema.get_field_index("windows"), "windows", windows)
    chunk = (TaskContext.get().partitionId() << 33) + np.arange(len(rows)) // _CHUNK
    yield from table.append_column("chunk", pa.array(chunk, pa.int64())).to_batches(_CHUNK)


def _chunk_passages(chunk: pa.Table, min_words: int) -> pa.Table:
    """All passages of a chunk, with the smallest and the largest doc_id that has each."""
    doc = chunk.column("doc_id").to_numpy()
    held = [_holders(passage, doc[rows]) for rows, passage in _passages(chunk, min_words)]
    passage, least, most = (np.concatenate(x) for x in zip(*held, strict=True))
    ids = np.full(len(passage), chunk.column("chunk")[0].as_py())
    return pa.table({"passage": passage.view(np.int64), "chunk": ids, "least": least, "most": most})


def _chunk_spans(chunk: pa.Table, shared: pa.Table, min_words: int) -> pa.Table:
    """The spans of a chunk that other documents share, given its shared passages."""
    doc, place, last = (chunk.column(c).to_numpy() for c in ("doc_id", "place", "last"))
    passages, first = shared.column("passage").to_numpy().view(np.uint64), shared.column("first_doc_id").to_numpy()
    order = np.argsort(passages)
    passages, first = passages[order], first[order]

    def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, passage in _passages(chunk, min_words) if chunk.num_rows else ():
            at, first_docs = _first_docs(passage, passages, first)
            yield rows[at], first_docs

    spans = [np.concatenate(x) for x in zip(*_spans(found(), doc, place, last, min_words), strict=True)]
    return pa.table([pa.array(c).cast(k) for c, k in zip(spans, _KINDS, strict=False)], _NAMES[:4])


def _across_partitions(suffixes: DataFrame, min_words: int) -> DataFrame:
    """The shared spans of suffixes whose seeds occur in several partitions.

    Each chunk sends every passage once, so a frequent one is no large group, and
    passages that only one suffix can hold stay out.
    """
    columns = suffixes.columns
    for side in ("after", "before"):
        order = ["seed", side, "doc_id", "place"]
        ordered = suffixes.select(*columns).repartitionByRange(*order).sortWithinPartitions(*order)
        suffixes = ordered.mapInArrow(lambda b, side=side: _trimmed(b, side, min_words), _FREQUENT)
    frequent = stored(suffixes, "frequent")
    shared = (
        frequent.groupBy("chunk")
        .applyInArrow(lambda t: _chunk_passages(t, min_words), "passage long, chunk long, least long, most long")
        .groupBy("passage")
        .agg(F.min("least").alias("first_doc_id"), F.max("most").alias("most"), F.collect_list("chunk").alias("chunks"))
        .where("first_doc_id <> most")
        .select("passage", "first_doc_id", F.explode("chunks").alias("chunk"))
    )
    return (
        frequent.groupBy("chunk")
        .cogroup(shared.groupBy("chunk"))
        .applyInArrow(lambda suffixes, passages: _chunk_spans(suffixes, passages, min_words), _SPAN)
    )


def _joined(spans: list[int]) -> list[tuple[int, int]]:
    """Spans, each begin * 2**32 + finish, in order and with those that touch joined."""
    out: list[tuple[int, int]] = []
    for begin, finish in (divmod(span, 2**32) for span in sorted(spans)):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], finish)
        else:
            out.append((begin, finish))
    return out


def _outside(spans: list[tuple[int, int]], kept: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The parts of ``spans`` that no span of ``kept`` covers; both are in order."""
    out, at = [], 0
    for begin, finish in spans:
        while at < len(kept) and kept[at][0] < finish:
            if kept[at][0] > begin:
                out.append((begin, kept[at][0]))
            begin = max(begin, kept[at][1])
            if begin >= finish:
                break
            at += 1
        if begin < finish:
            out.append((begin, finish))
    return out


def _of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans of each document, and leave out of the surplus what the document itself has to keep."""
    kind = pa.list_(pa.struct({"begin": pa.int32(), "finish": pa.int32()}))
    for batch in batches:
        spans, again, kept = ([_joined(x) for x in batch.column(c).to_pylist()] for c in ("spans", "again", "kept"))
        surplus = [_outside(a, k) for a, k in zip(again, kept, strict=True)]
        listed = [pa.array([[{"begin": b, "finish": f} for b, f in x] for x in column], kind) for column in (spans, surplus)]
        n_words = pa.array([sum(f - b for b, f in x) for x in spans], pa.int64())
        yield pa.record_batch(
            [batch.column("doc_id"), batch.column("first_doc_id"), n_words, *listed],
            ["doc_id", "first_doc_id", "n_repeated_words", "passages", "surplus"],
        )


def repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """One row per document that shares a passage of ``min_words`` words or more with another document.

    * doc_id; null ids count as one document,
    * first_doc_id: the smallest doc_id that it shares a passage with, itself included,
    * n_repeated_words: words in such passages,
    * passages: their spans as word positions, the end excluded,
    * surplus: the spans of which a document with a smaller doc_id keeps a copy.

    Of every ``min_words`` words that documents share, the smallest doc_id that
    holds them all keeps them in one piece, also where they overlap a passage
    that an even smaller doc_id holds.

    Words are compared as they stand.  Passages that repeat only inside one
    document don't count.  Empty, null and shorter texts give no row.
    """
    suffixes = stored(
        texts(documents).mapInArrow(lambda b: _suffixes(b, min_words), _SUFFIX), "suffixes"
    )
    order = ["seed", "windows", "doc_id", "place"]
    compared = stored(
        suffixes.drop("before", "after").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(lambda b: _repeats(b, min_words), _REPEAT),
        "repeats",
    )
    # At most two seeds of each partition; those of several are compared across all of them.
    ends = compared.where("part is not null")
    several = F.broadcast(ends.groupBy("seed").count().where("count > 1").select("seed"))
    local = compared.where("part is null").join(several, "seed", "left_anti")
    across = _across_partitions(suffixes.join(several, "seed", "left_semi"), min_words)
    spans = local.select("doc_id", "begin", "finish", "first_doc_id").union(across)
    first, span = F.col("first_doc_id"), F.shiftleft(F.col("begin").cast("long"), 32) + F.col("finish")
    return (
        spans.groupBy(F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"))
        .agg(
            F.nullif(F.min(first), F.lit(_NO_ID)).alias("first_doc_id"),
            F.collect_set(span).alias("spans"),
            F.collect_set(F.when(first < F.col("doc_id"), span)).alias("again"),
            F.collect_set(F.when(first == F.col("doc_id"), span)).alias("kept"),
        )
        .mapInArrow(_of_documents, _FOUND)
    )


def _without(raw: bytes, spans: list[dict]) -> bytes:
    """The text without the words of the given spans."""
    words, kept, at = [m.span() for m in _WORD.finditer(raw)], [], 0
    for span in spans:
        kept.append(raw[at : words[span["begin"]][0]])
        at = words[span["finish"] - 1][1]
    return b"".join([*kept, raw[at:]])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column(_SURPLUS).to_pylist()
        texts_of = batch.column("text").to_pylist()
        for i in (i for i, s in enumerate(spans) if s and texts_of[i] is not None):
            texts_of[i] = _without(texts_of[i].encode(), spans[i]).decode()
        at = batch.schema.get_field_index("text")
        left = pa.array([not s or t is None or bool(t.encode().split()) for t, s in zip(texts_of, spans, strict=True)])
        yield batch.set_column(at, "text", pa.array(texts_of, pa.string())).drop_columns([_SURPLUS]).filter(left)


def without_repeats(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """The documents with one copy left of each passage that repeats across them.

    The smallest doc_id that holds the whole passage keeps it.  A document of which
    nothing but white space is left goes; all others stay, with their columns.
    """
    found = repeated_passages(documents, min_words).where("size(surplus) > 0")
    surplus = found.select("doc_id", F.col("surplus").alias(_SURPLUS))
    joined = documents.join(surplus, "doc_id", "left").select(*documents.columns, _SURPLUS)
    return joined.mapInArrow(_cut, documents.schema)
