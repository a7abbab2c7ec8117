"""Groups of documents whose word n-grams overlap, by an exact Jaccard join.

1. Every shingle set is cut into parts by hash range.  Two sets that are
   similar enough differ in few shingles, so they agree on most parts; each set
   sends the contents of its fullest parts as keys, enough that a similar set
   sends one of them too.  Sets that share a key are candidates.
2. Candidates that hang together form a block; a large one is dealt out in
   pairs of sub-blocks, so that no task gets more than a set amount of text.
3. In each block a signature tree finds the links (see ``signature_tree``).

Copies that meet in one batch are linked there and send one key, which keeps
large groups of copies small in the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm import signature_tree
from shopstream.llm.components import components, smallest_ids
from shopstream.llm.shared import stored, texts
from shopstream.llm.words import mixed, shingles, word_hashes

#: Shingles that a sub-block holds on average at most.
BLOCK_SHINGLES = 2_000_000
#: Rows of the broadcast filter on candidates at most.
FILTER_WORDS = 1 << 20


def _set_id(tokens: np.ndarray) -> int:
    """One id for equal sets."""
    return int(mixed(np.array([mixed(tokens).sum() + np.uint64(len(tokens))], np.uint64)).view(np.int64)[0])


@cache
def _classes(percent: int) -> np.ndarray:
    """First sizes of size classes, such that similar sets lie in one class or in neighbouring ones."""
    first = [1]
    while first[-1] < 2**40:
        first.append(first[-1] * 100 // percent + 1)
    return np.array(first)


def part_keys(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of one sorted set; sets with Jaccard >= percent / 100 have a key in common."""
    size, first = len(tokens), _classes(percent)
    own = int(np.searchsorted(first, size, side="right"))
    running = np.append(np.uint64(0), np.cumsum(mixed(tokens)))
    keys = []
    for size_class in (own, own + 1):  # of the larger set of a pair
        largest = int(first[size_class]) - 1
        differ = (size + min(largest, size * 100 // percent)) * (100 - percent) // (100 + percent)
        # More parts than shingles that any similar pair of this class differs by, so that one part is always equal.
        parts = 1 + 3 * ((2 * largest * (100 - percent) // (100 + percent) + 1) // 2)
        part = ((tokens >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        edge = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
        count = np.diff(edge)
        content = mixed(running[edge[1:]] - running[edge[:-1]] + np.arange(parts, dtype=np.uint64))
        content = mixed(content + np.uint64(size_class))
        keys.append(content[np.lexsort((content, -count))[: differ + 1]])
    return np.concatenate(keys)


def _keys(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sets = [np.zeros(0, np.uint64)], []
        seen = set()
        for text in batch.column("text").to_pylist():
            tokens = shingles(word_hashes(text.lower()), words)
            if len(tokens) and (own := _set_id(tokens)) not in seen:
                seen.add(own)
                keys.append(part_keys(tokens, percent))
                sets.append((own, len(keys[-1])))
        key = np.concatenate(keys).view(np.int64)
        node = np.repeat(np.array([s for s, _ in sets], np.int64), [n for _, n in sets])
        order = np.argsort(key, kind="stable")
        key, node = key[order], node[order]
        new = np.append(True, key[1:] != key[:-1])[: len(key)]
        leader = node[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
        # A repeated key of this batch becomes a link to the first set that has it.
        pairs = np.unique(np.stack([leader[~new], node[~new]], 1), axis=0)
        link = mixed(mixed(pairs[:, 0].view(np.uint64)) + pairs[:, 1].view(np.uint64)).view(np.int64)
        yield pa.record_batch(
            {"key": np.concatenate([key[new], link, link]), "node": np.concatenate([node[new], pairs[:, 0], pairs[:, 1]])}
        )


def _digests(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(word_hashes(t.lower()), words) for t in batch.column("text").to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
            }
        )


def _block_links(block: pd.DataFrame, words: int, percent: int) -> pd.DataFrame:
    sets = [shingles(word_hashes(t.lower()), words) for t in block["text"]]
    own = [len(s) > 0 and _set_id(s) == node for s, node in zip(sets, block["node"], strict=True)]
    nodes = block["node"].to_numpy()[own]
    root = signature_tree.links([s for s, keep in zip(sets, own, strict=True) if keep], percent)
    linked = root != np.arange(len(root))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})


def _likely(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose doc_id is in ``wanted``, and a few others: their texts alone are then shuffled.

    Broadcasts a bitmap of hashed ids in words of 64 bits, at most ``FILTER_WORDS`` rows at any size.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(64 * FILTER_WORDS))
    word, bit = F.floor(slot / 64).alias("word"), (slot % 64).cast("int")
    bitmap = wanted.select(word, F.expr("1L").alias("one"), bit.alias("bit")).groupBy("word").agg(
        F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")
    )
    marked = documents.withColumns({"word": word, "bit": bit}).join(F.broadcast(bitmap), "word")
    return marked.where(F.getbit("bits", F.col("bit")) == 1).select(documents.columns)


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents link when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; component_id is the smallest
    doc_id that links reach.  A text of fewer words is one shingle.  Empty and
    null texts have no shingles and link with nothing.  Rows that repeat a
    doc_id each get a row; a null doc_id is never a component's smallest.
    Letters A to Z count as lower case.
    """
    read = texts(documents)
    digests = stored(
        read.mapInArrow(lambda b: _digests(b, words), "doc_id long, n_shingles long, node long"), "shingle-digests"
    )
    by_key = Window.partitionBy("key").orderBy("node")
    candidates = (
        read.mapInArrow(lambda b: _keys(b, words, percent), "key long, node long")
        .select("node", F.lag("node").over(by_key).alias("before"))
        .where("before <> node")
        .select(F.col("node").alias("a"), F.col("before").alias("b"))
    )
    groups = components(candidates)
    sets = digests.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"))
    members = stored(sets.join(groups, "node"), "candidates").where("doc_id is not null")
    sizes = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        members.join(sizes, "root")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "node", "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    links = (
        _likely(read, dealt).join(dealt, "doc_id")
        .select("root", "i", "j", "node", "text")
        .groupBy("root", "i", "j")
        .applyInPandas(lambda block: _block_links(block, words, percent), "a long, b long")
    )
    of_node = smallest_ids(sets.select("node", F.col("doc_id").alias("id")), components(links))
    return digests.join(of_node, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one left of each group of near duplicates: that of the smallest doc_id.

    Rows that repeat a kept doc_id go too.  Rows without doc_id all stay.
    """
    groups = near_duplicates(documents, words, percent)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    known = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return known.unionByName(documents.where(documents["doc_id"].isNull())).select(documents.columns)
