"""Connected components by randomised contraction.

Each iteration assigns the nodes new pseudo-random ranks, merges every node into the lowest-ranked node it is
known to be connected to, and continues with the edges that still link different nodes. In expectation the graph
shrinks by a constant factor per iteration, regardless of its diameter (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). Each task first computes the components of its own edges, so an
iteration merges whole paths instead of single hops, and a high-degree node's edges are never gathered in one task.
"""

from collections.abc import Iterator
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from ticketlake.operators.execution import checkpoint
from ticketlake.operators.joins import join_summary

# Approximate number of edges that a task processes at a time.
EDGES_PER_CHUNK = 500_000


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column for the node in ``node_col``. An isolated node is its own component."""
    labelled = join_summary(
        df, connected_components(edges).withColumnRenamed("node", node_col), [node_col]
    )
    return labelled.withColumn("component", coalesce("component", node_col))


def connected_components(
    edges: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label every ``node`` in a two-column DataFrame of non-null edges with its ``component``.

    The label is an arbitrary node of the component.
    """
    edges = edges.toDF("a", "b")
    contractions = []
    for seed in count():
        edges = checkpoint(edges, free_shuffles=True)
        n_chunks = max(1, ceil(edges.count() / chunk_edges))
        roots = checkpoint(
            _find_local_roots(edges.coalesce(n_chunks), seed, chunk_edges)
        )
        if n_chunks == 1:
            break
        contractions.append(
            roots.groupBy("node").agg(
                F.min(struct("rank", "root"))["root"].alias("component")
            )
        )
        edges = _remaining_edges(roots, contractions[-1])
    labels = roots.select("node", col("root").alias("component"))
    for contraction in reversed(contractions):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        joined = join_summary(contraction, final_labels, ["component"])
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _find_local_roots(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Map the nodes in each chunk of edges to the lowest-ranked ``root`` reachable within that chunk."""
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.withColumns(
        {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    schema = f"node {node_type}, root {node_type}, rank bigint"
    return ranked.mapInArrow(
        lambda batches: _resolve_chunks(batches, chunk_edges), schema
    )


def _remaining_edges(roots: DataFrame, contraction: DataFrame) -> DataFrame:
    """Apply the contraction to the node-to-local-root edges, dropping self-loops and duplicates."""
    relabelled = (
        join_summary(roots, contraction.toDF("node", "a"), ["node"])
        .select("a", "root")
        .distinct()
    )
    return (
        join_summary(relabelled, contraction.toDF("root", "b"), ["root"])
        .where("a != b")
        .select("a", "b")
        .distinct()
    )


def _read_next_chunk(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> list[pa.RecordBatch]:
    chunk = []
    while n_rows > 0 and (batch := next(batches, None)) is not None:
        chunk.append(batch)
        n_rows -= len(batch)
    return chunk


def _resolve_chunks(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    while chunk := _read_next_chunk(batches, chunk_edges):
        endpoints = pa.concat_tables(
            pa.table({"rank": batch[f"rank_{endpoint}"], "node": batch[endpoint]})
            for endpoint in "ab"
            for batch in chunk
        )
        nodes = endpoints.group_by(["rank", "node"], use_threads=False).aggregate([])
        nodes = nodes.sort_by([("rank", "ascending"), ("node", "ascending")])
        src, dst = (
            pc.index_in(endpoints["node"], nodes["node"]).to_numpy().reshape(2, -1)
        )
        roots = nodes.take(label_components(len(nodes), src, dst))
        yield from pa.table(
            {"node": nodes["node"], "root": roots["node"], "rank": roots["rank"]}
        ).to_batches()


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``n_nodes - 1`` with the smallest node in its connected component."""
    parent = np.arange(n_nodes)
    while (is_unmerged := parent[src] != parent[dst]).any():
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
    return parent
