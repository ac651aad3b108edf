"""Connected components and tree traversal, with iteration counts logarithmic in the path length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismicspark.operators.skew import lookup_join
from seismicspark.session import (
    materialize_with_count,
    materialize_measured,
    short_lived_intermediates,
)

EDGES_PER_TASK = 250_000


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    undirected = edges.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_with_count(undirected.distinct())


def _union_find_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find on one partition's edges, choosing the lowest-hash node as each local component's leader."""
    frames = list(batches)
    if not frames:
        return
    edges = pd.concat(frames)
    endpoints = pd.DataFrame({"node": np.concatenate([edges["a"], edges["b"]])})
    endpoints["hash"] = np.concatenate([edges["a_hash"], edges["b_hash"]])
    nodes = endpoints.drop_duplicates("node").sort_values("hash", ignore_index=True)
    a, b = np.split(pd.Index(nodes["node"]).get_indexer(endpoints["node"]), 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield nodes.assign(
        leader=nodes["node"].to_numpy()[root], hash=nodes["hash"].to_numpy()[root]
    )


def _choose_leaders(edges: DataFrame, tasks: int, step: int) -> tuple[DataFrame, int]:
    """Return (`node`, `leader`) rows and their count, taking each node's lowest-hash leader across partitions."""
    node_type = edges.schema["a"].dataType.simpleString()
    partitioned = edges.repartitionByRange(tasks, "a", "b")
    candidates = partitioned.selectExpr(
        "*", f"xxhash64({step}, a) AS a_hash", f"xxhash64({step}, b) AS b_hash"
    ).mapInPandas(
        _union_find_partition, f"node {node_type}, hash bigint, leader {node_type}"
    )
    return materialize_with_count(
        candidates.groupBy("node").agg(F.expr("min_by(leader, hash) AS leader"))
    )


def connected_components(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return (`node`, `component`) rows and their count for the undirected edges (`a`, `b`).

    Each component is identified by one of its nodes; nodes with no edge to another node are omitted. Uses
    randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration splits the edges evenly into
    partitions of about `EDGES_PER_TASK` and merges every node into a leader chosen by a reseeded hash. On
    average this removes at least a quarter of the nodes for any graph, and usually nearly all of them.
    """
    edges, edge_count = _deduplicate_edges(edges)
    if edge_count < EDGES_PER_TASK:
        return _contract(edges, edge_count)
    with short_lived_intermediates(edges.sparkSession) as retain:
        labels, node_count = _contract(edges, edge_count)
        return retain(labels), node_count


def _contract(edges: DataFrame, edge_count: int) -> tuple[DataFrame, int]:
    contractions = []
    while True:
        num_partitions = edge_count // EDGES_PER_TASK + 1
        leaders, node_count = _choose_leaders(
            edges, num_partitions, step=len(contractions)
        )
        if num_partitions == 1:
            break
        contractions.append(leaders)
        merged = edges
        for endpoint in ("a", "b"):
            merged = lookup_join(
                merged,
                leaders.toDF(endpoint, f"{endpoint}_leader"),
                node_count,
                [endpoint],
                counted=edges,
            )
        edges, edge_count = _deduplicate_edges(
            merged.selectExpr("a_leader AS a", "b_leader AS b")
        )

    for previous_leaders in reversed(contractions):
        joined = lookup_join(
            previous_leaders,
            leaders.toDF("leader", "next_leader"),
            node_count,
            ["leader"],
            "left",
        )
        leaders, node_count = materialize_with_count(
            joined.selectExpr("node", "coalesce(next_leader, leader) AS leader")
        )
    return leaders.toDF("node", "component"), node_count


def with_component(df: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add the connected `component` of each row's `node` in `edges`. An isolated node is its own component."""
    labels, label_count = connected_components(edges)
    labelled_df = lookup_join(
        df, labels.withColumnRenamed("node", node), label_count, [node], "left"
    )
    return labelled_df.withColumn("component", F.coalesce("component", node))


def traverse_forest(nodes: DataFrame) -> DataFrame:
    """Return each node's `root`, `generation` and `descendant_count` from acyclic (`node`, `parent`) rows.

    Uses pointer doubling. At the start of each iteration, a node stores its ancestor `stride` generations up
    (or its root, if closer) and the number of nodes fewer than `stride` generations below it.
    """
    with short_lived_intermediates(nodes.sparkSession) as retain:
        return retain(_run_pointer_doubling(nodes))


def _run_pointer_doubling(nodes: DataFrame) -> DataFrame:
    state = nodes.selectExpr(
        "node",
        "coalesce(parent, node) AS root",
        "bigint(parent IS NOT NULL) AS generation",
        "1L AS size",
    )
    stride = 1
    while True:
        is_active = f"generation = {stride}"
        state, (node_count, active_count) = materialize_measured(
            state, F.expr(f"(count(*), count_if({is_active}))")
        )
        if not active_count:
            return state.selectExpr(
                "node", "root", "generation", "size - 1 AS descendant_count"
            )

        active_nodes = state.where(is_active).selectExpr(
            "node", "size", "root AS ancestor"
        )
        ancestors = state.selectExpr("node AS ancestor", "root", "generation")
        joined = lookup_join(active_nodes, ancestors, node_count, ["ancestor"])
        state = (
            state.where(f"NOT {is_active}")
            .union(joined.selectExpr("node", "root", f"generation + {stride}", "size"))
            .union(active_nodes.selectExpr("ancestor", "NULL", "NULL", "size"))
            .groupBy("node")
            .agg(
                F.expr("max(root) AS root"),
                F.expr("max(generation) AS generation"),
                F.expr("sum(size) AS size"),
            )
        )
        stride *= 2
