from __future__ import annotations

import random
import re
from collections import Counter
from functools import cache
from itertools import combinations

import pytest
import xxhash

from seismicspark.llm import hamming, simhash
from tests.llm.corpus import (
    make_document,
    edge_case_documents,
    generate_prose,
    smallest_id,
    table,
    count_rows_by,
    split_into_words,
)
from tests.support import frame

ROWS = [
    *edge_case_documents(),
    *[make_document(n, generate_prose(n)) for n in range(40)],
    *[
        make_document(100 + n, f"{generate_prose(n % 2, 400)} Edition {n} of {n % 7}")
        for n in range(120)
    ],
]


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    words = split_into_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


@cache
def brute_force() -> list[tuple[int, frozenset[int]]]:
    """Return each row's fingerprint and the row indices of its near-duplicate group."""
    fingerprints = [reference_fingerprint(row["text"]) for row in ROWS]
    groups = [frozenset([i]) for i in range(len(ROWS))]
    for a, b in combinations(range(len(ROWS)), 2):
        if distance(fingerprints[a], fingerprints[b]) <= 2:
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    return list(zip(fingerprints, groups))


def leader(group: frozenset[int]) -> int | None:
    return smallest_id(ROWS[i]["doc_id"] for i in group)


def test_groups_match_brute_force(spark, as_if_huge):
    expected = Counter(
        (row["doc_id"], fingerprint, leader(group), len(group))
        for row, (fingerprint, group) in zip(ROWS, brute_force())
    )
    transitive_matches = [
        distance(a, b) > 2
        for (a, group_a), (b, group_b) in combinations(brute_force(), 2)
        if group_a == group_b
    ]
    assert any(transitive_matches)
    groups_df = simhash.find_near_duplicate_groups(table(spark, ROWS))
    assert count_rows_by(groups_df, *groups_df.columns) == expected


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = table(spark, ROWS)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    groups = {group for _, group in brute_force()}
    assert count_rows_by(deduplicated_df, "doc_id", "own") == Counter(
        (leader(group), "own") for group in groups
    )


@pytest.mark.parametrize(
    ("max_distance", "segments", "limit"),
    [(0, 2, 999), (2, 2, 8), (3, 2, 999), (5, 3, 60)],
)
def test_find_close_pairs_matches_brute_force(
    spark, monkeypatch, max_distance, segments, limit
):
    monkeypatch.setattr(hamming, "BUCKET_LIMIT", limit)
    rng, fingerprints = random.Random(0), {0, -1, -(2**63), 1}
    for flippable_bits in (range(64), range(12), range(50, 64), range(26, 38)):
        base_fingerprint = rng.getrandbits(64)
        flip_masks = [
            sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 4)))
            for _ in range(150)
        ]
        fingerprints |= {
            to_signed_int64(base_fingerprint ^ mask) for mask in flip_masks
        }
    df = frame(
        spark, [{"fingerprint": value} for value in fingerprints], "fingerprint long"
    )
    actual_pairs = {
        frozenset(pair)
        for pair in hamming.find_close_pairs(df, max_distance, segments).collect()
    }
    assert actual_pairs == {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    }
