"""Near-duplicate embeddings, found with one small-world graph per shard.

Distinct vectors are dealt to shards and each shard's graph is built once.
Every vector is then searched for in every shard.  A task compares queries with
all vectors of the shard until it has seen enough links; while the graph misses too many of their
links, the beam widens and the search runs again.  Links are checked with
cosines in double precision, and reach the rest of the job as a forest.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.components import components, smallest_ids
from shopstream.llm.graph_search import Graph
from shopstream.llm.shared import stored

#: Shards at least, and vectors that a shard holds on average at most.
SHARDS, SHARD_VECTORS = 12, 50_000
#: Queries that one task searches for on average at most.
QUERY_VECTORS = 200_000
#: Queries that are compared with the whole shard at a time, links to other vectors that this goes on for, and the
#: share of these to be found.
AUDITED, AUDITED_LINKS, RECALL = 128, 300, 0.99


def _usable(vector: Column) -> Column:
    """Neither null, empty nor zero, and all components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _rows(vectors: pd.Series) -> np.ndarray:
    """Rows of length 1 in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _graph(shard: pd.DataFrame) -> pd.DataFrame:
    rows = _rows(shard["vector"])
    graph = pickle.dumps((Graph(rows.astype(np.float32)), rows, shard["node"].to_numpy(), shard["copies"].to_numpy()))
    return pd.DataFrame({"dims": [shard["dims"].iloc[0]], "shard": [shard["shard"].iloc[0]], "graph": [graph]})


def _pairs(
    graph: Graph, rows: np.ndarray, nodes: np.ndarray, queries: np.ndarray, asked: np.ndarray, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) of each link, with a beam that an audit by full comparison approves."""
    single, columns, near = queries.astype(np.float32), rows.astype(np.float32).T, least - 1e-5
    order, compared, seen = np.random.default_rng(0).permutation(len(queries)), 0, 0
    parts = []
    while compared < len(order) and seen < AUDITED_LINKS:
        part = order[compared : compared + AUDITED]
        query, row = np.nonzero(single[part] @ columns >= near)
        parts.append((part[query], row))
        seen += np.count_nonzero(asked[part[query]] != nodes[row])
        compared += len(part)
    query, row = (np.concatenate(x) for x in zip(*parts, strict=True))
    if compared < len(order):  # else these are all links already
        audit, other, beam = order[:compared], asked[query] != nodes[row], 16
        truth = query[other] * len(rows) + row[other]
        while True:
            found = graph.near(single[audit], near, beam)
            got = np.repeat(audit, [len(f) for f in found]) * len(rows) + np.concatenate(found)
            if np.isin(truth, got).sum() >= RECALL * len(truth) or beam >= len(rows):
                break
            beam *= 2
        found = graph.near(single, near, beam)
        query, row = np.repeat(np.arange(len(queries)), [len(f) for f in found]), np.concatenate(found)
    exact = np.concatenate(
        [np.einsum("nd,nd->n", queries[query[i : i + 65536]], rows[row[i : i + 65536]]) for i in range(0, len(row), 65536)]
        or [np.zeros(0)]
    )
    return query[exact >= least], row[exact >= least]


def _links(graphs: pd.DataFrame, queries: pd.DataFrame, least: float) -> pd.DataFrame:
    """For each node its number of links here, and a node with a smaller id that links lead to."""
    if graphs.empty or queries.empty:
        return pd.DataFrame({"node": [], "n_links": [], "to": []}).astype("int64")
    graph, rows, nodes, copies = pickle.loads(graphs["graph"].iloc[0])
    asked = queries["node"].to_numpy()
    query, row = _pairs(graph, rows, nodes, _rows(queries["vector"]), asked, least)
    other = asked[query] != nodes[row]  # a row's own copies are counted apart
    n_links = np.bincount(query[other], copies[row[other]], len(asked)).astype(np.int64)
    of_query, of_row = asked.copy(), nodes.copy()
    while True:
        before = of_query.sum(), of_row.sum()
        np.minimum.at(of_query, query, of_row[row])
        np.minimum.at(of_row, row, of_query[query])
        if before == (of_query.sum(), of_row.sum()):
            break
    return pd.DataFrame(
        {
            "node": np.concatenate([asked, nodes]),
            "n_links": np.concatenate([n_links, np.zeros(len(nodes), np.int64)]),
            "to": np.concatenate([of_query, of_row]),
        }
    )


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.9) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors of the same length link when their cosine is at least ``least``.
    n_links counts the other rows linked directly, component_id is the smallest
    vec_id that links reach, and kept tells whether it is the row's own.
    Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing.
    """
    vector = embeddings["embedding"]
    vectors = embeddings.select(
        embeddings["vec_id"].cast("long").alias("vec_id"),
        F.when(_usable(vector), F.xxhash64(vector)).alias("node"),
        vector.alias("vector"),
    )
    distinct = stored(
        vectors.where("node is not null")
        .groupBy("node")
        .agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("id"))
        .withColumn("dims", F.size("vector")),
        "vectors",
    )
    n = distinct.count()
    shards, blocks = max(SHARDS, -(-n // SHARD_VECTORS)), max(1, -(-n // QUERY_VECTORS))
    graphs = stored(
        distinct.withColumn("shard", F.pmod("node", F.lit(shards)).cast("int"))
        .groupBy("dims", "shard")
        .applyInPandas(_graph, "dims int, shard int, graph binary"),
        "graphs",
    )
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    questions = distinct.select(
        "dims", every(shards).alias("shard"), F.pmod(F.hash("node"), F.lit(blocks)).alias("block"), "node", "vector"
    )
    found = stored(
        graphs.withColumn("block", every(blocks))
        .groupBy("dims", "shard", "block")
        .cogroup(questions.groupBy("dims", "shard", "block"))
        .applyInPandas(lambda g, q: _links(g, q, least), "node long, n_links long, to long"),
        "links",
    )
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    edges = found.where("node <> to").select(F.col("node").alias("a"), F.col("to").alias("b"))
    of_node = smallest_ids(distinct.select("node", "id"), components(edges))
    of_node = of_node.join(counts, "node").join(distinct.select("node", "copies"), "node")
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(of_node, "node", "left").select(
        "vec_id",
        F.coalesce(F.col("n_links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
