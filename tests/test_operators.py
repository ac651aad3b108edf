from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seismicspark.operators import deadband, graph, ordered, skew
from tests.support import frame, collect_sorted_rows


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = spark.range(200).selectExpr(
        "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 2 THEN id END AS k", "id % 7 AS v"
    )
    right_df = spark.range(40).selectExpr("nullif(id div 2 * 2, 4) AS k", "id AS w")
    assert collect_sorted_rows(
        skew.salted_join(left_df, right_df, ["k"], how)
    ) == collect_sorted_rows(left_df.join(right_df, "k", how))


@pytest.mark.usefixtures("as_if_huge")
def test_salted_join_distributes_hot_key_across_partitions(spark):
    left_df = spark.range(2000).selectExpr("id div 2000 AS k", "id")
    right_df = spark.range(3).toDF("k").hint("merge")
    partition_counts = (
        skew.salted_join(left_df, right_df, ["k"])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 700


@pytest.mark.parametrize(("keys", "blocks"), [(["k"], 1), (["k"], 13), ([], 5)])
def test_scans_match_window_functions(spark, keys, blocks):
    df = spark.range(300).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 40 END AS k",
        "id * 7919 % 300 AS t",
        "nullif(id % 11, 3) AS v",
    )
    value_col = F.col("v")
    scanned = ordered.build_ordered_groups(df, keys, ["t"], blocks).scan(
        so_far=ordered.running_sum(F.col("t")),
        best=ordered.running_max(value_col),
        total=ordered.group_sum(value_col),
        before=ordered.previous(value_col),
        after=ordered.next_value(value_col),
    )
    partition_clause = "PARTITION BY k" if keys else ""
    over_clause = f"OVER ({partition_clause} ORDER BY t)"
    window_exprs = [
        f"sum(t) {over_clause}",
        f"max(v) {over_clause}",
        f"sum(v) OVER ({partition_clause})",
        f"lag(v) {over_clause}",
        f"lead(v) {over_clause}",
    ]
    assert scanned.block_count == blocks
    assert collect_sorted_rows(scanned.rows) == collect_sorted_rows(
        df.selectExpr("*", *window_exprs)
    )


def _reference_kept_positions(
    values: list[float], last_kept: float | None = None
) -> list[int]:
    positions = []
    for position, value in enumerate(values):
        if last_kept is None or abs(
            Decimal(repr(value)) - Decimal(repr(last_kept))
        ) >= Decimal("0.3"):
            positions.append(position)
            last_kept = value
    return positions


_MAGNITUDES = st.integers(10, 22).map(lambda tenths: tenths / 10)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(_MAGNITUDES, min_size=1), st.none() | _MAGNITUDES)
def test_block_transitions_return_last_kept_value_for_any_initial_value(
    values, initial_value
):
    kept_positions = _reference_kept_positions(values, initial_value)
    assert deadband._apply_block_transitions(
        deadband._compute_block_transitions(values, 0.3), initial_value, 0.3
    ) == (values[kept_positions[-1]] if kept_positions else initial_value)


@pytest.mark.parametrize("blocks", [1, 17])
def test_deadband_filter_matches_sequential_reference(spark, blocks):
    rng = random.Random(1)
    series = {
        "flat": [2.0] * 60 + [2.3],
        "hot": [rng.randrange(18, 25) / 10 for _ in range(300)],
        "single": [1.0],
    }
    rows = [
        {"k": key, "t": t, "v": value}
        for key, values in series.items()
        for t, value in enumerate(values)
    ]
    groups = ordered.build_ordered_groups(
        frame(spark, rows, "k string, t int, v double"), ["k"], ["t"], blocks
    )
    expected = [
        (key, t)
        for key, values in series.items()
        for t in _reference_kept_positions(values)
    ]
    assert (
        collect_sorted_rows(deadband.apply_deadband(groups, "v", 0.3).rows, "k", "t")
        == expected
    )


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
def test_connected_components_of_long_chain_star_and_pairs(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(graph, "EDGES_PER_TASK", edges_per_task)
    chain = random.Random(1).sample(range(500), 500)
    edges = [
        *zip(chain, chain[1:]),
        *[(700, leaf) for leaf in range(600, 800)],
        (900, 901),
        (901, 900),
        (950, 950),
    ]
    labels_df, node_count = graph.connected_components(
        frame(spark, [{"a": a, "b": b} for a, b in edges], "a int, b int")
    )
    components = labels_df.toPandas().groupby("component").node.agg(set).to_dict()
    assert sorted(components.values(), key=min) == [
        set(range(500)),
        set(range(600, 800)),
        {900, 901},
    ]
    assert node_count == 702 and all(
        component_id in nodes for component_id, nodes in components.items()
    )


def test_forest_traversal_handles_arbitrary_depth(spark):
    rng = random.Random(1)
    parents = {node: max(0, node - rng.choice([1, 1, 2, 5])) for node in range(150)}
    parents |= {0: None, 90: None, 149: None}
    paths_to_root = {node: [node] for node in parents}
    for path in paths_to_root.values():
        while parents[path[-1]] is not None:
            path.append(parents[path[-1]])
    descendant_counts = Counter(
        ancestor for path in paths_to_root.values() for ancestor in path[1:]
    )
    nodes_df = frame(
        spark,
        [{"node": node, "parent": parent} for node, parent in parents.items()],
        "node int, parent int",
    )
    expected = [
        (node, path[-1], len(path) - 1, descendant_counts[node])
        for node, path in paths_to_root.items()
    ]
    assert collect_sorted_rows(graph.traverse_forest(nodes_df)) == expected
