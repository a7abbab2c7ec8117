"""Connected components of a graph given as an edge table.

Alternates two steps until the edges stop changing: every node passes its
smallest neighbour to its larger neighbours, then to its smaller ones.  Each
component ends as a star around its smallest node after a number of steps that
grows with the logarithm of its size.  Minima are combined before each shuffle
and a hub's rows are joined, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.shared import stored


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, larger node first; loops and nulls go."""
    return (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b")
        .distinct()
    )


def _pass_to_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _ordered(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _pass_to_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _ordered(moved.union(least.select("a", "m")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node that has an edge; root is the component's smallest node.

    ``edges`` has columns a and b of type long.  No edges give no rows.
    """
    edges = stored(_ordered(edges.select("a", "b")), "edges")
    state = _state(edges)
    while state[0]:
        edges = stored(_pass_to_smaller(stored(_pass_to_larger(edges), "edges")), "edges")
        before, state = state, _state(edges)
        if state == before:
            break
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return leaves.union(edges.select("b", "b").distinct())


def smallest_ids(members: DataFrame, found: DataFrame) -> DataFrame:
    """(node, component_id) for every node of ``members`` (node, id): the smallest id of its component."""
    roots = members.join(found, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    least = roots.groupBy("root").agg(F.min("id").alias("component_id"))
    return roots.join(least, "root").select("node", "component_id")
