"""Token ids of a corpus in compressed files, in the order of doc_id.

A token table is a folder of Parquet files.  Each row holds the ids of some
whole documents as the planes of a wavelet matrix (see ``wavelet``), so that
one id, the count of an id or its occurrences can be read without the rest.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.shared import stored, texts
from shopstream.llm.tokenizer_files import byte_names, parsed, special_tokens
from shopstream.llm.wavelet import WaveletMatrix
from shopstream.llm.words import Memo

#: Ids after which a row of a token table ends with the current document.
ROW_IDS = 2_000_000
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TABLE = "partition int, before long, doc_ids array<long>, sizes array<int>, n_ids long, planes array<binary>"


class ByteEncoder:
    """Ids of texts under a byte-level BPE tokenizer file, as little-endian unsigned 32-bit integers.

    A single space between two words always starts a new piece, so words with
    the space before them are encoded once and remembered.
    """

    def __init__(self, tokenizer: dict):
        special, byte_of = special_tokens(tokenizer), {name: b for b, name in byte_names().items()}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in tokenizer["model"]["vocab"].items() if t not in special}
        self.digits = int(max([*ranks.values(), *special.values()])).bit_length()
        self.encoding = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = tuple(special)
        self.words = Memo(self._word, 1_500_000)

    def _ids(self, text: str) -> bytes:
        found = any(s in text for s in self.special)
        ids = self.encoding.encode(text, allowed_special="all") if found else self.encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes | None:
        """None where white space stands next to the space: such texts are encoded whole."""
        return None if not word or word[0].isspace() or word[-1].isspace() else self._ids(" " + word)

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        parts = list(map(self.words.__getitem__, rest))
        if None in parts or not first or first[-1].isspace():
            return self._ids(text)
        return self._ids(first) + b"".join(parts)


@cache
def encoder(tokenizer: str) -> ByteEncoder:
    """One encoder per tokenizer file and worker."""
    return ByteEncoder(parsed(tokenizer))


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    own, partition, before = encoder(tokenizer), TaskContext.get().partitionId(), 0
    end, doc_ids, ids, held = np.array([end_id], "<u4").tobytes(), [], [], 0

    def row() -> pa.RecordBatch:
        values = np.frombuffer(b"".join(ids), "<u4")
        kind = np.uint16 if own.digits <= 16 else np.uint32
        row = {
            "partition": partition,
            "before": before,
            "doc_ids": doc_ids,
            "sizes": [len(x) // 4 for x in ids],
            "n_ids": len(values),
            "planes": WaveletMatrix.planes_of(values.astype(kind), own.digits),
        }
        return pa.RecordBatch.from_pylist([row], _schema())

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            doc_ids.append(doc_id)
            ids.append(own.encode(text.as_py().decode()) + end)
            held += len(ids[-1]) // 4
            if held >= ROW_IDS:
                yield row()
                before, doc_ids, ids, held = before + held, [], [], 0
    if doc_ids:
        yield row()


def _schema() -> pa.Schema:
    whole = {"partition": pa.int32(), "before": pa.int64(), "doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int32())}
    return pa.schema(whole | {"n_ids": pa.int64(), "planes": pa.list_(pa.binary())})


def token_table(documents: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode every document, append ``end_id`` to each and write the ids in the order of doc_id.

    ``tokenizer`` is the text of a byte-level BPE file.  Null texts are empty.
    Rows without doc_id come first; rows that repeat a doc_id stand together.
    Returns the written table.
    """
    ordered = texts(documents).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(lambda b: _pack(b, tokenizer, end_id), _TABLE), "tokens")


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = WaveletMatrix(row["planes"], row["n_ids"]).values().astype("<u4")
            ends = np.cumsum(row["sizes"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": row["before"] + ends - row["sizes"],
                    "n_tokens": np.array(row["sizes"], np.int64),
                    "ids": pa.array([ids[e - n : e].tobytes() for e, n in zip(ends, row["sizes"], strict=True)], pa.binary()),
                }
            )


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _unpack(batches):
        sums = pa.array([zlib.crc32(x) for x in batch.column("ids").to_pylist()], pa.int64())
        yield batch.drop_columns(["ids"]).append_column("ids_crc32", sums)


def _placed(table: DataFrame) -> DataFrame:
    """The table's rows with the number of ids before each in the whole table."""
    totals = table.groupBy("partition").agg(F.sum("n_ids").alias("total"))
    earlier = F.sum("total").over(Window.orderBy("partition")) - F.col("total")
    offsets = totals.select("partition", earlier.alias("offset"))  # one row for each partition that wrote
    placed = table.join(F.broadcast(offsets), "partition")
    return placed.select("doc_ids", "sizes", "n_ids", "planes", (F.col("before") + F.col("offset")).alias("before"))


def read_tokens(table: DataFrame) -> DataFrame:
    """Documents of a token table: doc_id, start (ids of all documents before it), n_tokens and ids (4 bytes each)."""
    return _placed(table).mapInArrow(_unpack, "doc_id long, start long, n_tokens long, ids binary")


def token_checksums(table: DataFrame) -> DataFrame:
    """As ``read_tokens``, with the crc32 of the ids in place of the ids."""
    return _placed(table).mapInArrow(_checked, "doc_id long, start long, n_tokens long, ids_crc32 long")
