"""All-pairs Hamming distance search over 64-bit fingerprints using multi-index hashing (Norouzi et al., 2012).

If two fingerprints are within a small distance, at least one of their segments is within a smaller distance. Each
segment is therefore indexed separately. A fingerprint probes the Hamming ball around its value for that segment, and
the resulting candidates are verified on all 64 bits.

Oversized buckets are not compared exhaustively. Their index entries and probes are split recursively on the remaining
bits until all buckets are small. This always terminates, because the number of remaining bits bounds how many distinct
fingerprints a bucket can hold.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.operators.skew import lookup_join, salted_join
from seismicspark.session import materialize, materialize_measured

FINGERPRINT_BITS = 64
BUCKET_LIMIT = 64


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, segment_count: int = 2
) -> DataFrame:
    """Find pairs (`a`, `b`) within Hamming distance `max_distance` among the distinct longs in `fingerprint`.

    A pair may appear in either order, once per matching segment. A higher `segment_count` gives smaller Hamming balls
    but larger buckets. The optimum is about 64 / log2(number of fingerprints).
    """
    if (
        not 0 <= max_distance < FINGERPRINT_BITS
        or not 1 <= segment_count <= FINGERPRINT_BITS
    ):
        raise ValueError(
            f"The distance must lie between 0 and {FINGERPRINT_BITS - 1}, and the segments between 1 and {FINGERPRINT_BITS}."
        )
    entries = fingerprints.selectExpr("fingerprint AS b", "0L AS mask")
    probes = fingerprints.selectExpr(
        "fingerprint AS a", "fingerprint AS guess", "0L AS mask"
    )
    masks, pair_dfs = [0], []
    while masks:
        entries, probes = _extend_buckets(
            entries, probes, _lookup_search_steps(masks, max_distance, segment_count)
        )
        hot_buckets = (
            entries.groupBy("mask", "key")
            .count()
            .filter(F.col("count") > BUCKET_LIMIT)
            .drop("count")
        )
        hot_buckets, (hot_bucket_count, masks) = materialize_measured(
            hot_buckets, F.expr("(count(*), collect_set(mask))")
        )
        if hot_bucket_count:
            small_bucket_entries = lookup_join(
                entries, hot_buckets, hot_bucket_count, ["mask", "key"], "left_anti"
            )
            candidates = salted_join(probes, small_bucket_entries, ["mask", "key"])
            entries = materialize(
                lookup_join(
                    entries, hot_buckets, hot_bucket_count, ["mask", "key"], "left_semi"
                )
            )
            probes = materialize(
                lookup_join(
                    probes, hot_buckets, hot_bucket_count, ["mask", "key"], "left_semi"
                )
            )
        else:
            candidates = probes.join(entries, ["mask", "key"])
        pair_dfs.append(
            candidates.filter(
                f"bit_count(a ^ b) <= {max_distance} AND (guess <> a OR b < a)"
            ).select("a", "b")
        )
    return reduce(DataFrame.union, pair_dfs)


def _extend_buckets(
    entries: DataFrame, probes: DataFrame, steps: Column
) -> tuple[DataFrame, DataFrame]:
    """Extend every bucket key with each segment of its unused bits. `key` holds the bits selected by `mask`.

    A probe's `guess` is its fingerprint after the bit flips applied to reach the bucket. The search is symmetric, so a
    probe is kept only if its first flip decreases its value.
    """
    expanded_entries = entries.select("b", F.explode(steps["next_masks"]).alias("mask"))
    expanded_probes = probes.select(
        "a", "guess", F.inline(steps["flips"][F.expr("bit_count(a ^ guess)")])
    )
    expanded_probes = expanded_probes.filter(
        "a <> guess OR guess ^ flip <= guess"
    ).selectExpr("a", "guess ^ flip AS guess", "mask")
    return expanded_entries.withColumn(
        "key", F.expr("b & mask")
    ), expanded_probes.withColumn("key", F.expr("guess & mask"))


def _lookup_search_steps(
    masks: list[int], max_distance: int, segment_count: int
) -> Column:
    """Look up `next_masks` and `flips` for a row's `mask`. `flips` is indexed by the number of bits already flipped."""
    steps_by_mask = {}
    for mask in masks:
        remaining_distances = range(max_distance, -1, -1) if mask else [max_distance]
        flips = [
            [
                {"mask": mask | segment_mask, "flip": flip}
                for segment_mask, flip in _iter_hamming_balls(
                    mask, distance, segment_count
                )
            ]
            for distance in remaining_distances
        ]
        steps_by_mask[mask] = {
            "next_masks": sorted({step["mask"] for step in flips[0]}),
            "flips": flips,
        }
    schema = "map<string, struct<next_masks: array<long>, flips: array<array<struct<mask: long, flip: long>>>>>"
    return F.from_json(F.lit(json.dumps(steps_by_mask)), schema)[
        F.col("mask").cast("string")
    ]


def _iter_hamming_balls(
    mask: int, distance: int, segment_count: int
) -> Iterator[tuple[int, int]]:
    """Yield (segment mask, flip mask) pairs, as signed longs, for the Hamming ball of each segment outside `mask`.

    The sum of (radius + 1) over all segments is `distance` + 1, so any close pair is within at least one radius.
    """
    unused_bits = [
        bit
        for bit in [1 << position for position in range(FINGERPRINT_BITS - 1)]
        + [-1 << FINGERPRINT_BITS - 1]
        if not mask & bit
    ]
    segment_count = min(segment_count, len(unused_bits))
    for i in range(segment_count):
        segment_bits = unused_bits[
            i
            * len(unused_bits)
            // segment_count : (i + 1)
            * len(unused_bits)
            // segment_count
        ]
        for flip_count in range((distance - i) // segment_count + 1):
            yield from (
                (sum(segment_bits), sum(bits))
                for bits in combinations(segment_bits, flip_count)
            )
