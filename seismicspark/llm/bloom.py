"""A distributed Bloom filter for hashes that occur at least once, or at least twice, in a DataFrame of any size.

The full filter uses 64 bits per row and is only ever materialized in slices. One task builds each slice by merging the
partial bit counts from all partitions. It keeps the bits that reach the count threshold, then folds the slice (takes
bit positions modulo a smaller width) to a size proportional to the number of set bits. Only folded slices are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.llm.tasks import cache_per_worker, find_runs, mix_bits
from seismicspark.operators import skew

MAX_BYTES = 256 << 20

_NUM_HASHES = 3
_BITS_PER_ROW = 64
_BITS_PER_SET_BIT = 8
_MIN_SLICES = 64
_MAX_SLICE_BITS = 1 << 25
_BATCHES_PER_FRAGMENT = 128


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as concatenated folded slices. `widths` holds each slice's size in bits, a power of two."""

    bits: np.ndarray
    widths: np.ndarray

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        slice_ids, probes = _compute_bit_positions(hashes, len(self.widths))
        slice_starts = np.cumsum(self.widths) - self.widths
        bit_positions = slice_starts[slice_ids] + probes % self.widths[slice_ids]
        return (self.bits[bit_positions >> 3] >> (bit_positions & 7) & 1).all(axis=0)

    def may_hold(self, hash_col: Column) -> Column:
        """Test `hash_col` for membership. False positives are possible, but false negatives are not."""
        get_filter = cache_per_worker(lambda: self)

        def in_bloom_filter(hashes: pa.Array) -> pa.Array:
            return pa.array(get_filter().contains(hashes.to_numpy()))

        return F.arrow_udf(in_bloom_filter, "boolean")(hash_col)


def build(
    df: DataFrame,
    hash_col: Column,
    row_count: int,
    times: int = 1,
    max_bytes: int = MAX_BYTES,
) -> BloomFilter:
    """Build a Bloom filter of the 64-bit `hash_col` values that occur in at least `times` rows of `df`.

    `row_count` is the approximate size of `df`. The false positive rate is about 1 in 500. The filter size is capped at
    `max_bytes`, with a minimum of one byte per slice; hitting the cap adds false positives but never false negatives.
    """
    slice_count = max(_MIN_SLICES, -(-row_count * _BITS_PER_ROW // _MAX_SLICE_BITS))
    slice_width = _next_power_of_two(row_count * _BITS_PER_ROW // slice_count)
    max_folded_width = min(
        slice_width, _next_power_of_two(8 * max_bytes // slice_count // 2 + 1)
    )

    def build_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _BATCHES_PER_FRAGMENT):
            slice_ids, probes = _compute_bit_positions(
                np.concatenate([batch[0].to_numpy() for batch in batch_group]),
                slice_count,
            )
            bit_positions, hit_counts = np.unique(
                slice_ids * slice_width + probes % slice_width, return_counts=True
            )
            slice_starts = [
                start for start, _ in find_runs(bit_positions // slice_width)
            ]
            offsets = pa.array([*slice_starts, len(bit_positions)], pa.int32())
            yield pa.record_batch(
                {
                    "slice": bit_positions[slice_starts] // slice_width,
                    "bits": pa.ListArray.from_arrays(
                        offsets, (bit_positions % slice_width).astype(np.int32)
                    ),
                    "hits": pa.ListArray.from_arrays(
                        offsets, np.minimum(hit_counts, times).astype(np.int8)
                    ),
                }
            )

    def merge_fragments(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(slice_width, np.int8)
        for batch in batches:
            bit_positions, inverse_indices = np.unique(
                batch["bits"].flatten().to_numpy(), return_inverse=True
            )
            hit_counts = np.bincount(
                inverse_indices, batch["hits"].flatten().to_numpy()
            )
            counters[bit_positions] = np.minimum(
                counters[bit_positions] + hit_counts, times
            )
        set_bits = np.flatnonzero(counters == times)
        folded = np.zeros(
            min(
                max_folded_width, _next_power_of_two(len(set_bits) * _BITS_PER_SET_BIT)
            ),
            bool,
        )
        folded[set_bits % len(folded)] = True
        yield pa.record_batch(
            {
                "slice": [key[0]],
                "bits": [np.packbits(folded, bitorder="little").tobytes()],
            }
        )

    fragments = df.select(hash_col.alias("hash")).mapInArrow(
        build_fragments, "slice long, bits array<int>, hits array<tinyint>"
    )
    bitmaps_by_slice = dict(
        fragments.groupBy("slice")
        .applyInArrow(merge_fragments, "slice long, bits binary")
        .collect()
    )
    bitmaps = [bitmaps_by_slice.get(slice_id, b"\0") for slice_id in range(slice_count)]
    return BloomFilter(
        np.frombuffer(b"".join(bitmaps), np.uint8),
        np.array([8 * len(bitmap) for bitmap in bitmaps]),
    )


def sparse_left_join(
    df: DataFrame, lookup_df: DataFrame, lookup_row_count: int, join_key: str
) -> DataFrame:
    """Left join `df` to a materialized `lookup_df`, optimized for a low match rate.

    If `lookup_df` is too large to broadcast, only the rows of `df` that pass a Bloom filter are shuffled.
    """
    if lookup_row_count <= skew.BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), join_key, "left")
    may_match = build(lookup_df, F.xxhash64(join_key), lookup_row_count).may_hold(
        F.xxhash64(join_key)
    )
    joined = skew.salted_join(df.filter(may_match), lookup_df, [join_key], "left")
    return joined.unionByName(df.filter(~may_match), allowMissingColumns=True)


def _next_power_of_two(min_value: int) -> int:
    return 1 << (max(min_value, 8) - 1).bit_length()


def _compute_bit_positions(
    hashes: np.ndarray, slice_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's slice ID and bit positions (one row per hash function), to be taken modulo the slice width."""
    derived_hashes = mix_bits(
        mix_bits(hashes.view(np.uint64))
        + np.arange(_NUM_HASHES + 1, dtype=np.uint64)[:, None]
    )
    derived_hashes = (derived_hashes >> 1).astype(np.int64)
    return derived_hashes[0] % slice_count, derived_hashes[1:]
