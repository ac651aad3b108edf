from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from seismicspark.llm import bloom, exact_dedup
from tests.llm.corpus import (
    make_document,
    edge_case_documents,
    generate_prose,
    smallest_id,
    table,
    count_rows_by,
)
from tests.support import get_executed_plan

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n b",
    "a\x0b\x0cb",
    " a b",
    "a b ",
    "a b\n",
    "a b",
    "A b",
    "ab",
]
ROWS = [
    *edge_case_documents(),
    *[make_document(n, generate_prose(n if n % 3 else 0, 10)) for n in range(300)],
    *[make_document(500 - n, text) for n, text in enumerate(WHITESPACE_VARIANTS)],
]


def brute_force_dedup() -> Counter:
    ids_by_text = defaultdict(list)
    for row in ROWS:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", row["text"] or "")].append(
            row["doc_id"]
        )
    return Counter(
        (
            doc_id,
            smallest_id(ids),
            len(ids),
            i == ids.index(smallest_id(ids)),
            hashlib.sha256(text.encode()).digest(),
        )
        for text, ids in ids_by_text.items()
        for i, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize("max_filter_bytes", [bloom.MAX_BYTES, 1])
def test_duplicate_groups_match_brute_force_regardless_of_bloom_filter_saturation(
    spark, as_if_huge, max_filter_bytes
):
    groups_df = exact_dedup.find_duplicate_groups(table(spark, ROWS), max_filter_bytes)
    assert count_rows_by(groups_df, *groups_df.columns) == brute_force_dedup()


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = table(spark, ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert count_rows_by(deduped_df, "doc_id", "digest") == Counter(
        (row[0], "digest") for row in brute_force_dedup() if row[3]
    )
    assert get_executed_plan(deduped_df).count("Exchange") == 1


def test_bloom_filter_contains_all_duplicate_hashes_with_few_false_positives(spark):
    hashes_df = spark.range(0, 110_000, 1, 7).select(
        F.xxhash64(F.col("id") % 100_000).alias("hash")
    )
    values, counts = np.unique(
        hashes_df.toArrow()["hash"].to_numpy(), return_counts=True
    )
    duplicate_filter = bloom.build(hashes_df, F.col("hash"), 110_000, times=2)
    assert duplicate_filter.contains(values[counts > 1]).all()
    assert duplicate_filter.contains(values[counts == 1]).mean() < 0.005

    capped_filter = bloom.build(
        hashes_df, F.col("hash"), 110_000, times=2, max_bytes=5_000
    )
    assert (
        capped_filter.bits.nbytes <= 5_000
        and capped_filter.contains(values[counts > 1]).all()
    )
