"""Mix the sources of a corpus by temperature, within a limit on repetition or up to a wanted evenness.

A source's weight is its share of the words to the power of an exponent between
0 (all sources alike) and 1 (shares as they are).  Bisection finds the exponent.
The budget of words is such that the source that is repeated least comes once,
so nothing is lost.  Each source is cut into blocks; a block's documents come in
one random order after another until the block's part of the budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words that a block holds on average at most.
BLOCK_WORDS = 500_000


def _repeats(words: list[int], exponent: float) -> list[float]:
    """How often each source comes, the least often exactly once."""
    raw = [(w / max(words)) ** (exponent - 1) for w in words]
    return [r / min(raw) for r in raw]


def entropy(weights: list[float]) -> float:
    """Of the weights' shares, as a part of the most that so many sources can have."""
    shares = [w / sum(weights) for w in weights if w > 0]
    return -sum(s * math.log(s) for s in shares) / math.log(len(shares)) if len(shares) > 1 else 1.0


def exponent(words: list[int], max_repeats: float, min_entropy: float = 1.0) -> float:
    """The largest exponent that reaches ``min_entropy``, or else the smallest that keeps to ``max_repeats``."""

    def enough(x: float) -> bool:
        repeats = _repeats(words, x)
        return max(repeats) >= max_repeats or entropy([r * w for r, w in zip(repeats, words, strict=True)]) >= min_entropy

    low, high = 0.0, 1.0
    if not enough(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if enough(middle) else (low, middle)
    return high


def schedule(documents: DataFrame, max_repeats: float = 2.0, min_entropy: float = 1.0, seed: int = 1) -> DataFrame:
    """One row for each time a document comes: doc_id, source, round, block, place.

    ``place`` is the position in the order of its block and round.  Documents
    without words come once.  A null source is a source of its own.  Rows that
    repeat a doc_id (null included) come together, under their first source.
    The totals per source, one row each, are gathered to choose the exponent.
    """
    counted = documents.select(
        documents["doc_id"].alias("doc_id"),
        documents["source"].cast("string").alias("source"),
        F.coalesce(F.regexp_count(documents["text"], F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).alias("words"),
    )
    sized = counted.groupBy("doc_id").agg(F.min("source").alias("source"), F.sum("words").alias("words"))
    totals = sized.groupBy("source").agg(F.sum("words").alias("total")).where("total > 0").collect()
    words = [r["total"] for r in totals]
    repeats = _repeats(words, exponent(words, max_repeats, min_entropy)) if words else []
    plan = documents.sparkSession.createDataFrame(
        [(r["source"], float(n), -(-r["total"] // BLOCK_WORDS)) for r, n in zip(totals, repeats, strict=True)],
        "source string, repeats double, blocks long",
    ).withColumnRenamed("source", "of_source")
    planned = sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of_source")), "left").select(
        "doc_id",
        "source",
        "words",
        F.coalesce("repeats", F.lit(1.0)).alias("repeats"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.coalesce("blocks", F.lit(1))).alias("block"),
    )
    rounds = planned.withColumn("round", F.explode(F.sequence(F.lit(1), F.ceil("repeats").cast("int"))))
    group = Window.partitionBy("source", "block", "round")
    order = group.orderBy(F.xxhash64("doc_id", "round", F.lit(seed)), "doc_id")
    spent = F.sum("words").over(order) - F.col("words") / 2
    budget = F.sum("words").over(group) * F.least(F.lit(1.0), F.col("repeats") - F.col("round") + 1)
    return (
        rounds.withColumns({"spent": spent, "budget": budget, "place": F.row_number().over(order)})
        .where("round = 1 or (words > 0 and spent <= budget)")
        .select("doc_id", "source", "round", "block", "place")
    )


def mixed(documents: DataFrame, max_repeats: float = 2.0, min_entropy: float = 1.0, seed: int = 1) -> DataFrame:
    """The rows of ``documents``, each as often as ``schedule`` says."""
    times = schedule(documents, max_repeats, min_entropy, seed).where("round > 1").groupBy("doc_id").count()
    times = times.select(F.col("doc_id").alias("__doc_id"), F.col("count").cast("int").alias("__more"))
    joined = documents.join(times, documents["doc_id"].eqNullSafe(F.col("__doc_id")), "left")
    copies = F.explode(F.array_repeat(F.lit(0), F.coalesce("__more", F.lit(0)) + 1))
    return joined.withColumn("__copy", copies).select(*[documents[c] for c in documents.columns])
