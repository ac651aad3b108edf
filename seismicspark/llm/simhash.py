"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Two documents share an edge if their fingerprints are within Hamming distance `max_distance`, and each connected
component forms a group. Fingerprints are deduplicated before the search, so exact duplicates never expand into pairs.

Null, empty and blank texts have a fingerprint of zero and are matched normally. A group is identified by its smallest
id, which is null only if all of its ids are null. That row is retained; if the id is duplicated, only one row is.

Texts are never truncated, and empty input produces empty output. Extra columns may have any name.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.llm import bloom
from seismicspark.llm.documents import id_sort_key, row_hash, text_or_empty
from seismicspark.llm.hamming import FINGERPRINT_BITS, find_close_pairs
from seismicspark.llm.tasks import make_sliced_udf
from seismicspark.operators.graph import with_component
from seismicspark.operators.skew import lookup_join
from seismicspark.session import materialize, materialize_with_count

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a long, by strict bitwise majority vote over its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. Shingles are weighted by frequency, and a text with
    fewer than `shingle_words` words is treated as a single shingle.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_simhash(text, shingle_words) for text in texts.to_pylist()),
                "<i8",
            )
        )

    return make_sliced_udf(simhash, "long")(text_or_empty(text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, segments: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `group_size` for each row of `docs`."""
    grouped = _assign_groups(docs, F.lit(0), shingle_words, max_distance, segments)
    return grouped.selectExpr(
        "own.doc_id", "fingerprint", "first.doc_id AS component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, segments: int = 2
) -> DataFrame:
    """Keep one row per near-duplicate group, preserving all columns.

    A Bloom filter over the rows in groups of two or more lets the remaining texts skip the shuffle. `docs` is evaluated
    more than once, so it should be backed by a table.
    """
    content_hash = row_hash(docs.dtypes)
    grouped = _assign_groups(docs, content_hash, shingle_words, max_distance, segments)
    duplicates, duplicate_count = materialize_with_count(
        grouped.filter("group_size > 1").select("own", "first")
    )
    is_candidate = bloom.build(duplicates, F.xxhash64("own"), duplicate_count).may_hold(
        F.xxhash64("own")
    )

    keyed_rows = docs.select(
        F.struct("*").alias("row"), id_sort_key(content_hash).alias("own")
    )
    candidates = keyed_rows.filter(is_candidate).dropDuplicates(["own"])
    retained = candidates.join(
        duplicates.filter("own <> first").select("own").distinct(), "own", "left_anti"
    )
    return (
        keyed_rows.filter(~is_candidate).select("row.*").union(retained.select("row.*"))
    )


def _assign_groups(
    docs: DataFrame,
    tiebreaker: Column,
    shingle_words: int,
    max_distance: int,
    segments: int,
) -> DataFrame:
    """Return each row's `fingerprint`, `id_sort_key` (`own`), its group's minimum key (`first`) and `group_size`."""
    fingerprints = materialize(
        docs.select(
            id_sort_key(tiebreaker).alias("own"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("own").alias("own"), F.count("*").alias("rows")
        )
    )
    edges = find_close_pairs(distinct, max_distance, segments)
    components = materialize(with_component(distinct, "fingerprint", edges))

    groups = components.groupBy("component").agg(
        F.min("own").alias("first"), F.sum("rows").alias("group_size")
    )
    members = lookup_join(
        components,
        *materialize_with_count(groups.filter("group_size > 1")),
        ["component"],
    )
    members = members.select("fingerprint", "first", "group_size")
    grouped = lookup_join(
        fingerprints, *materialize_with_count(members), ["fingerprint"], "left"
    )
    return grouped.withColumns(
        {
            "first": F.coalesce("first", "own"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes()
