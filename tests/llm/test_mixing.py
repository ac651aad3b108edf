from __future__ import annotations

import re
from collections import Counter

import pytest

from seismicspark.llm import mixing, queries
from tests.llm.corpus import (
    make_document,
    edge_case_documents,
    generate_prose,
    table,
    count_rows_by,
    split_into_words,
)
from tests.support import get_executed_plan, frame, collect_sorted_rows


def weights(spark, *source_weights):
    rows = [{"source": source, "weight": weight} for source, weight in source_weights]
    return frame(spark, rows, "source string, weight double")


def aggregate_by_source(report_df):
    aggregations = {
        "size": "sum",
        "source_size": "max",
        "target": "max",
        "taken": "sum",
        "repeats": "max",
    }
    return report_df.toPandas().groupby("source", dropna=False).agg(aggregations)


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Of 2,000 words, a's 1,000 is capped at 30. Then b's 985 is capped at 600; c and d split the remaining 1,370.
    doc_counts = {"a": 1, "b": 20, "c": 79, "d": 90, "unweighted": 10}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs_df = table(
        spark,
        [
            make_document(doc_id, generate_prose(doc_id, 10), source)
            for doc_id, source in enumerate(sources)
        ],
    )
    weights_df = weights(
        spark,
        ("a", 8),
        ("b", 4),
        ("c", 2),
        ("c", 1),
        ("d", 1),
        ("d", None),
        ("d", -3),
        ("absent", 50),
    )
    totals = aggregate_by_source(mixing.plan_mixture(docs_df, weights_df).report())
    assert totals["target"].tolist() == pytest.approx([30, 600, 1_027.5, 342.5, 0])
    assert totals["taken"].tolist() == [30, 600, 1_030, 340, 0]
    assert totals["repeats"].tolist() == [3, 3, 2, 1, 0]


def test_budget_exceeding_all_caps_uses_max_epochs(spark):
    docs_df = table(
        spark,
        [
            make_document(1, "a b"),
            make_document(2, "c", None),
            make_document(3, None, "silent"),
        ],
    )
    weights_df = weights(spark, ("web", 1), (None, 9), ("silent", 1))
    report_df = mixing.plan_mixture(
        docs_df, weights_df, budget_share=10, max_epochs=2
    ).report()
    assert collect_sorted_rows(report_df, "doc_id", "target", "taken") == [
        (1, 4.0, 4),
        (2, 2.0, 2),
        (3, 0.0, 0),
    ]


def test_weights_cycle_by_code_point_with_null_last(spark, as_if_huge):
    docs_df = table(
        spark,
        [
            make_document(1, "", source)
            for source in ["b", None, "", "B", "𝒳", "～", "b", "a"]
        ],
    )
    expected = {"": 5, "B": 2, "a": 1, "b": 5, "～": 2, "𝒳": 1, None: 5}
    assert dict(mixing.assign_cyclic_weights(docs_df, (5, 2, 1)).collect()) == expected


def test_sample_matches_report_regardless_of_partitioning(spark, as_if_huge):
    rows = [
        *edge_case_documents(),
        *[
            make_document(n, generate_prose(n, 200 + n), f"s{n % 30 * (n % 3 > 0)}")
            for n in range(300)
        ],
    ]
    docs_df = table(spark, rows)
    weights_df = mixing.assign_cyclic_weights(docs_df, (5, 2, 1))
    report_rows = mixing.plan_mixture(docs_df, weights_df).report().collect()
    assert count_rows_by(report_rows, "doc_id", "size") == Counter(
        (row["doc_id"], len(split_into_words(row["text"]))) for row in rows
    )

    sample_df = mixing.plan_mixture(
        table(spark, reversed(rows)).repartition(3), weights_df
    ).sample(docs_df)
    assert sample_df.dtypes == docs_df.dtypes and not re.search(
        "Python|Arrow|Pandas", get_executed_plan(sample_df)
    )
    expected_counts = Counter(
        (row.doc_id, "draw") for row in report_rows for _ in range(row.repeats)
    )
    assert count_rows_by(sample_df, "doc_id", "draw") == expected_counts


def test_seed_determines_sampled_subset(spark):
    docs_df = table(spark, [make_document(doc_id, "word") for doc_id in range(200)])
    samples = [
        mixing.plan_mixture(docs_df, weights(spark, ("web", 1)), 0.5, seed=seed).sample(
            docs_df
        )
        for seed in (1, 2)
    ]
    first_ids, second_ids = [
        set(count_rows_by(sample_df, "doc_id")) for sample_df in samples
    ]
    assert (
        len(first_ids) == len(second_ids) == 100
        and 30 < len(first_ids & second_ids) < 70
    )


def test_source_mixture_meets_targets_within_tolerance(spark, medium_data):
    totals = aggregate_by_source(queries.source_mixture(spark, medium_data))
    assert totals["target"].sum() == pytest.approx(totals["size"].sum())
    assert totals["taken"].tolist() == pytest.approx(
        totals["target"].tolist(), rel=0.05
    )
    assert totals["size"].equals(totals["source_size"]) and totals["repeats"].max() <= 3
