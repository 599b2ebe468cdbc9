"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every task finds the components of the edges in its partition and labels each with its
lowest-hash node. Every node then merges into the lowest label it was assigned. This shrinks any graph,
including long chains, by a constant factor, so the number of iterations is logarithmic and each is cheaper
than the last. High-degree nodes cause no skew, since their edges are partitioned like any others.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from axlemart.operators.joins import lookup
from axlemart.storage.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the graph defined by the two bigint columns of ``edges``.

    Returns a materialized table of ``node`` and ``component``, where each component is identified by one of
    its nodes. Isolated nodes are omitted.
    """
    edges = edges.toDF("a", "b").filter("a != b")
    leader_mappings = []
    for seed in itertools.count():
        edges = materialize(
            edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(),
            "edges",
        )
        num_partitions = 1 + edges.count() // EDGES_PER_TASK
        if num_partitions == 1:
            leader_mappings.append(
                materialize(_find_local_roots(edges.coalesce(1), seed), "roots")
            )
            break
        # Range partitioning co-locates adjacent edges, so each task can merge more nodes.
        roots = materialize(
            _find_local_roots(edges.repartitionByRange(num_partitions, "a", "b"), seed),
            "roots",
        )
        leaders = roots.groupBy("node").agg(
            min_by("root", _priority("root", seed)).alias("leader"),
            (F.min("root") != F.max("root")).alias("disputed"),
        )
        leaders = materialize(leaders, "leaders")
        leader_mappings.append(leaders.drop("disputed"))
        if leaders.filter("disputed").isEmpty():
            break
        edges = _contract_edges(roots, leader_mappings[-1])

    labels = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        labelled = lookup(leaders, labels.toDF("leader", "component"), ["leader"])
        component = coalesce("component", "leader").alias("component")
        labels = materialize(labelled.select("node", component), "components")
    return labels


def _priority(node_col: str, seed: int) -> Column:
    """Return a pseudorandom node rank. The hash is one-to-one on a single bigint, so there are no ties."""
    return xxhash64(lit(seed), node_col)


def _contract_edges(roots: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their leaders and drop self-loops."""
    leader_to_root = (
        roots.join(leaders, "node").select(col("leader").alias("a"), "root").distinct()
    )
    return lookup(
        leader_to_root, leaders.toDF("root", "b"), ["root"], like=roots
    ).filter("a != b")


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Yield tables of just over ``chunk_size`` rows to bound task memory regardless of partition size."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Find the ``root`` of each ``node`` within a partition, using tree hooking and pointer jumping."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _iter_chunks(batches, 2 * EDGES_PER_TASK):
            endpoints = np.concatenate([table["a"], table["b"]])
            ranks = np.concatenate([table["rank_a"], table["rank_b"]])
            # Index the nodes by rank, so that the lowest index in a tree is its root.
            _, first_indices, node_indices = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            nodes, (a, b) = endpoints[first_indices], node_indices.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
            yield pa.record_batch({"node": nodes, "root": nodes[root]})

    ranked = edges.select(
        "a",
        "b",
        _priority("a", seed).alias("rank_a"),
        _priority("b", seed).alias("rank_b"),
    )
    return ranked.mapInArrow(find_roots, "node bigint, root bigint")
