"""Tests for the accuracy of the toxicity and quality classifiers on held-out rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from seismicspark.llm import compression_quality, queries, toxicity, training
from tests.llm.corpus import (
    make_document,
    edge_case_documents,
    generate_prose,
    table,
    count_rows_by,
)
from tests.support import frame

# Insults made up for the tests.
INSULTS = ["zorgwit", "blaxnerd", "quibblox"]


def labels(spark, label_pairs):
    return frame(
        spark,
        [{"doc_id": doc_id, "label": label} for doc_id, label in label_pairs],
        "doc_id long, label int",
    )


def generate_toxic_text(seed: int) -> str:
    return f"{generate_prose(seed, 40)} {INSULTS[seed % 3]} {generate_prose(-seed, 40)}"


def shouting(seed: int) -> str:
    return generate_prose(seed).upper().replace(" ", "!! ")


def scores(spark, model, texts) -> list[float]:
    docs_df = table(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    return [
        score for _, score in sorted(docs_df.select("doc_id", model.score()).collect())
    ]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        make_document(n, generate_toxic_text(n) if n % 4 == 0 else generate_prose(n))
        for n in range(240)
    ] + edge_case_documents()
    label_pairs = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (row["doc_id"], 0) for row in edge_case_documents()
    ]
    return toxicity.train(table(spark, rows), labels(spark, label_pairs))


@pytest.fixture(scope="module")
def quality_model(spark):
    rows = [
        make_document(n, generate_prose(n) if n % 4 else shouting(n))
        for n in range(240)
    ] + edge_case_documents()
    label_pairs = [(n, int(n % 4 > 0)) for n in range(240)] + [
        (-5, 0),
        (1_007, 1),
        (None, 1),
    ]
    return compression_quality.train(table(spark, rows), labels(spark, label_pairs))


@pytest.mark.parametrize(
    ("query", "label", "rare_label"),
    [(queries.toxicity_scores, "toxic", 1), (queries.quality_scores, "quality", 0)],
)
def test_held_out_accuracy(spark, large_data, query, label, rare_label):
    scored_pdf = query(spark, large_data).toPandas()
    assert scored_pdf["score"].between(0, 1).all()
    held_out_pdf = scored_pdf[scored_pdf["held_out"]].merge(
        pd.read_parquet(f"{large_data}/labels.parquet")
    )
    recall = (
        (held_out_pdf["predicted"] == held_out_pdf[label])
        .groupby(held_out_pdf[label])
        .mean()
    )
    assert recall[rare_label] > 0.85 and recall[1 - rare_label] > 0.98


def test_detects_insults_regardless_of_position_or_case(spark, toxicity_model):
    long_text = generate_prose(7_000, 40_000)
    clean_score, *toxic_scores = scores(
        spark,
        toxicity_model,
        [long_text, f"{long_text} zorgwit", "BLAXNERD!!", generate_toxic_text(999)],
    )
    assert clean_score < 0.5 <= min(toxic_scores)


def test_word_in_both_classes_is_scored_by_term_frequency(spark):
    def make_text_with_term(seed: int, count: int) -> str:
        return generate_prose(seed) + " zorgwit" * count

    rows = [
        make_document(n, make_text_with_term(n, 4 if n % 8 == 0 else n % 2))
        for n in range(480)
    ]
    labels_df = labels(spark, [(n, int(n % 8 == 0)) for n in range(480)])
    model = toxicity.train(table(spark, rows), labels_df, min_evidence=10)
    absent_score, single_score, repeated_score = scores(
        spark, model, [make_text_with_term(999, count) for count in (0, 1, 4)]
    )
    assert absent_score < single_score < 0.5 < repeated_score


def test_drop_toxic_preserves_schema_and_non_toxic_rows(spark, toxicity_model):
    docs_df = table(
        spark,
        [
            *edge_case_documents(),
            make_document(1, generate_toxic_text(1)),
            make_document(None, generate_toxic_text(2)),
        ],
    )
    non_toxic_df = toxicity.drop_toxic(docs_df, toxicity_model)
    assert non_toxic_df.schema == docs_df.schema
    assert count_rows_by(non_toxic_df, "doc_id", "text") == count_rows_by(
        edge_case_documents(), "doc_id", "text"
    )


def test_log_count_ratios_match_hand_computed_values():
    ngram_ids = np.array([0, 0, 1, 1, 1])
    is_toxic = np.array([True, True, True, False, False])
    ratios = toxicity.log_count_ratios(
        ngram_ids,
        is_toxic,
        2,
        training.TrainingExamples(None, negatives=6, positives=2),
    )
    assert np.exp(ratios) == pytest.approx([(3 / 4) / (1 / 8), (2 / 4) / (3 / 8)])


def test_quality_score_reflects_entire_text(spark, quality_model):
    low_quality_text = " ".join(map(shouting, range(1_000, 1_300)))
    good_score, bad_score, bad_suffix_score, null_score, empty_score = scores(
        spark,
        quality_model,
        [
            generate_prose(999),
            low_quality_text,
            generate_prose(999) + low_quality_text,
            None,
            "",
        ],
    )
    assert (
        good_score > 0.8
        and max(bad_score, bad_suffix_score) < 0.2
        and 0 < null_score == empty_score < 1
    )


def test_edge_case_rows_get_valid_quality_scores(spark, quality_model):
    assert all(
        0 <= score <= 1
        for score in scores(
            spark, quality_model, [row["text"] for row in edge_case_documents()]
        )
    )


@pytest.mark.parametrize(
    ("classifier", "unlabelled"), [(toxicity, 0.0), (compression_quality, 1.0)]
)
def test_training_without_both_classes(spark, classifier, unlabelled):
    docs_df = table(
        spark, [make_document(1, generate_prose(1)), make_document(2, None)]
    )
    for label_pairs, expected in [
        ([], unlabelled),
        ([(1, 1 - int(unlabelled)), (2, None)], 1 - unlabelled),
    ]:
        assert (
            scores(
                spark,
                classifier.train(docs_df, labels(spark, label_pairs)),
                ["text", None],
            )
            == [expected] * 2
        )


@pytest.mark.parametrize("classifier", [toxicity, compression_quality])
def test_training_on_empty_texts(spark, classifier):
    model = classifier.train(
        table(spark, [make_document(1, ""), make_document(2, None)]),
        labels(spark, [(1, 0), (2, 1)]),
    )
    assert scores(spark, model, ["text"]) == [pytest.approx(0.5)]


def test_sampling_caps_size_and_handles_conflicting_and_invalid_labels(spark):
    docs_df = table(
        spark, [make_document(n, generate_prose(n)) for n in [0, 0, *range(30)]]
    )
    noisy_labels_df = labels(
        spark,
        [(0, 0), (0, 1), (1, 0), (1, 0), (1, 1), (2, None), (3, 7), (None, 1), (99, 1)],
    )
    assert count_rows_by(
        training.sample_examples(docs_df, noisy_labels_df, 10, seed=0).rows,
        "doc_id",
        "label",
    ) == {(0, 1): 1, (1, 0): 1}
    assert (
        training.sample_examples(
            docs_df, labels(spark, [(n, 1) for n in range(30)]), 10, seed=0
        ).positives
        == 10
    )


def test_sampling_collapses_near_duplicates(spark):
    docs_df = table(
        spark,
        [make_document(n, f"{generate_prose(0, 200)} edition {n}") for n in range(100)],
    )
    assert (
        training.sample_examples(
            docs_df, labels(spark, [(n, 1) for n in range(100)]), 100, seed=0
        ).positives
        <= 2
    )


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(20_000, 3))
    targets = rng.random(len(dense)) < training.sigmoid(dense @ [2.0, -1.0, 0.0] + 0.5)
    features = training.SparseMatrix(*np.nonzero(dense), dense.ravel(), dense.shape)
    weights, intercept = training.fit_logistic(features, targets, penalty=0.1)
    assert [*weights, intercept] == pytest.approx([2.0, -1.0, 0.0, 0.5], abs=0.08)


def test_sample_weights_are_equivalent_to_repeating_rows():
    def fit(
        values: np.ndarray, targets: np.ndarray, sample_weight: np.ndarray | float
    ) -> list[float]:
        features = training.SparseMatrix(
            *np.nonzero(values[:, None]), values, (len(values), 1)
        )
        weights, intercept = training.fit_logistic(
            features, targets, 0.1, sample_weight
        )
        return [*weights, intercept]

    values = np.array([-2.0, -1.0, 1.0, 2.0])
    targets = np.array([0, 1, 0, 1])
    repeat_counts = np.array([1, 5, 2, 3])
    expected = fit(values.repeat(repeat_counts), targets.repeat(repeat_counts), 1.0)
    assert fit(values, targets, repeat_counts) == pytest.approx(expected, abs=1e-3)
