"""Two-pass exact deduplication that shuffles only candidate duplicates.

The first pass builds a Bloom filter of digests seen at least twice. In the second pass, rows that miss the filter are
guaranteed unique and bypass the shuffle. The remaining rows are grouped by their full SHA-256 digest, so false
positives add work but never drop a document.

Texts are compared after collapsing each run of ASCII whitespace to a single space, without trimming. Null is treated as
empty. Each duplicate group keeps the row with the smallest id, nulls last. Only one row is kept even if that id is
duplicated.

Texts are never truncated, and empty input produces empty output. Other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.llm import bloom
from seismicspark.llm.documents import id_sort_key, row_hash
from seismicspark.operators.skew import lookup_join
from seismicspark.session import materialize, materialize_with_count

# Matches any run of whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the whitespace-normalised text."""
    return F.unhex(
        F.sha2(
            F.regexp_replace(
                F.coalesce("text", F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
            ),
            256,
        )
    )


def find_duplicate_groups(
    docs: DataFrame, max_filter_bytes: int = bloom.MAX_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for each row of `docs`, scanning the texts once."""
    digests, doc_count = materialize_with_count(
        docs.select(
            "doc_id",
            text_digest().alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    digest_hash = F.xxhash64("digest")
    is_candidate = bloom.build(
        digests, digest_hash, doc_count, times=2, max_bytes=max_filter_bytes
    ).may_hold(digest_hash)

    candidates = materialize(digests.filter(is_candidate))
    groups = candidates.groupBy("digest").agg(
        F.min(id_sort_key("row")).alias("first"), F.count("*").alias("group_size")
    )
    candidates_with_groups = lookup_join(
        candidates, *materialize_with_count(groups), ["digest"]
    )
    unique_rows = digests.filter(~is_candidate).withColumns(
        {"first": id_sort_key("row"), "group_size": F.lit(1)}
    )
    return candidates_with_groups.unionByName(unique_rows).selectExpr(
        "doc_id",
        "first.doc_id AS keep_id",
        "group_size",
        "row = first.tie_break AS kept",
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = bloom.MAX_BYTES
) -> DataFrame:
    """Deduplicate `docs` by text, preserving all columns.

    Nothing is materialized, so `docs` is recomputed on each pass and should be backed by a table. Each task shuffles at
    most one row per duplicate group.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        text_digest().alias("digest"),
        id_sort_key(row_hash(docs.dtypes)).alias("order"),
    )
    digest_hash = F.xxhash64("digest")
    is_candidate = bloom.build(
        rows, digest_hash, docs.count(), times=2, max_bytes=max_filter_bytes
    ).may_hold(digest_hash)
    deduplicated = (
        rows.filter(is_candidate)
        .groupBy("digest")
        .agg(F.min_by("row", "order").alias("row"))
    )
    return (
        rows.filter(~is_candidate).select("row.*").union(deduplicated.select("row.*"))
    )
