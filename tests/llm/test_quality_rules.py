from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from seismicspark.llm import mcd, quality_rules, queries, text_statistics
from tests.llm.corpus import (
    make_document,
    edge_case_documents,
    generate_prose,
    table,
    count_rows_by,
    split_into_words,
)
from tests.support import frame


def reference_statistics(text: str | None) -> tuple:
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count, uppercase_count = [
        len(re.findall(pattern, text or "")) for pattern in (r"[#*$%&|<>]", "[A-Z]")
    ]
    base_failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        duplicate_line_count,
        repeated_word_count,
        len(lines),
        uppercase_count,
        base_failed,
    )


def make_numbered_words(count: int, start: int = 0) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


def test_statistics_and_base_rules_match_brute_force(spark):
    boundary_texts = [
        make_numbered_words(9),
        make_numbered_words(10),
        f"{make_numbered_words(45)} {make_numbered_words(5)}",
        f"{make_numbered_words(44)} {make_numbered_words(5)}",
    ]
    texts = [*boundary_texts, "a a a a a a b", "x\n\n \nx\nx \nx\r\n \nx", "#*$%&|<>!"]
    rows = [
        *edge_case_documents(),
        *[make_document(doc_id, text) for doc_id, text in enumerate(texts)],
    ]
    results = quality_rules.screen_documents(table(spark, rows)).collect()
    expected = Counter(
        (row["doc_id"], *reference_statistics(row["text"])) for row in rows
    )
    assert (
        count_rows_by(
            results, "doc_id", *text_statistics.STATISTIC_NAMES, "base_failed"
        )
        == expected
    )
    assert [reference_statistics(text)[-1] for text in boundary_texts] == [
        True,
        False,
        False,
        True,
    ]
    assert all(row.distance is None and row.kept != row.base_failed for row in results)


def test_detects_outliers_per_cohort(spark, as_if_huge):
    def generate_tabular_text(seed: int) -> str:
        return generate_prose(seed, 60 + seed % 90).replace(" ", " | ")

    inliers = [
        make_document(
            n,
            generate_prose(n, 60 + n % 90),
            "news" if n < 100 else f"blog {n % 25}",
            None,
        )
        for n in range(200)
    ]
    inliers += [
        make_document(n, generate_tabular_text(n), "tables", None)
        for n in range(200, 260)
    ]
    inliers += [make_document(260, generate_tabular_text(260), "news", "rare language")]
    duplicate_outliers = [
        make_document(n, generate_tabular_text(300), "news", None)
        for n in range(300, 600)
    ]
    distinct_outliers = [
        make_document(n, generate_tabular_text(n), "news", None)
        for n in range(600, 615)
    ]
    distinct_outliers += [
        make_document(615, generate_prose(615).upper(), "blog 1", None)
    ]
    results = quality_rules.screen_documents(
        table(spark, inliers + duplicate_outliers + distinct_outliers)
    ).collect()
    assert not any(row.base_failed for row in results)
    assert sorted(row.doc_id for row in results if not row.kept) == list(
        range(300, 616)
    )


def test_fast_mcd_finds_minimum_determinant_subset():
    rng = np.random.default_rng(3)
    points = np.vstack([rng.normal(size=(10, 2)), rng.normal(6, 1, size=(2, 2))])
    min_log_det = min(
        np.linalg.slogdet(np.cov(np.array(subset).T, bias=True))[1]
        for subset in combinations(points, 9)
    )
    assert mcd.fast_mcd(
        points, 0.75, 1.0, np.full(2, 1e-6), seed=0
    ).log_det == pytest.approx(min_log_det, abs=1e-6)


def test_multi_block_fit_recovers_cohort_distribution_despite_outliers(
    spark, monkeypatch
):
    monkeypatch.setattr(mcd, "BLOCK_POINTS", 200)
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    inliers = rng.multivariate_normal([1, -2], covariance, 8_000)
    cohorts = {
        "pure": inliers,
        "soiled": np.vstack([inliers, rng.normal([3, -5], 0.3, size=(1_000, 2))]),
    }
    rows = [
        {"cohort": name, "point": point}
        for name, points in cohorts.items()
        for point in points.tolist()
    ]
    estimates_df, cohort_count = mcd.fit(
        frame(spark, rows, "cohort string, point array<double>"), [1e-3, 1e-3]
    )
    assert cohort_count == estimates_df.count() == 2
    for estimate in estimates_df.collect():
        whitening = np.reshape(estimate.whitening, (2, 2))
        assert estimate.centre == pytest.approx([1, -2], abs=0.08)
        assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
            covariance, rel=0.12
        )


def test_chi_square_quantiles_match_reference_values():
    assert [
        mcd.chi_square_quantile(0.975, 2),
        mcd.chi_square_quantile(0.5, 5),
    ] == pytest.approx([7.378, 4.351], 1e-3)


def test_document_quality_keeps_high_quality_and_rejects_low_quality(spark, large_data):
    results_pdf = (
        queries.document_quality(spark, large_data).where("NOT base_failed").toPandas()
    )
    retention_rate = (
        results_pdf.merge(pd.read_parquet(f"{large_data}/labels.parquet"))
        .groupby("quality")["kept"]
        .mean()
    )
    assert retention_rate[1] > 0.995 and retention_rate[0] < 0.05
