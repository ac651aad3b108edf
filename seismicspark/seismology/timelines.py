"""Count earlier events by magnitude class in the grid cells around each event, without a pairwise join.

Each event is replicated as a timeline entry (a "mark") to every tile whose events may count it. Long timelines are
partitioned into time blocks. A block receives the marks that reach a delay threshold within its time range, plus
cumulative totals for those that reached it in earlier blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Target block size, counting each mark once per delay. A single millisecond is never split across blocks.
MARKS_PER_BLOCK = 400_000

_SAMPLES_PER_BLOCK = 50
# A block id is the tile id followed by this many bits for the block's chronological index within the tile.
_BLOCK_BITS = 32
BLOCK_TILE_SQL = f"shiftright(block, {_BLOCK_BITS})"

_CELL_CLASS_KEYS = ["row", "column", "size_class"]


def _to_byte_matrix(packed: pa.Array) -> np.ndarray:
    flat_bytes = np.frombuffer(
        b"".join(packed.to_numpy(zero_copy_only=False)), np.uint8
    )
    return flat_bytes.reshape(len(packed), len(flat_bytes) // len(packed))


def unpack_counts(packed: pa.Array, length: int) -> np.ndarray:
    """Decode `length` counts per event. They are packed as binary, which Spark transfers much faster than arrays."""
    byte_matrix = _to_byte_matrix(packed)
    return byte_matrix.view(f"u{byte_matrix.shape[1] // length}").astype(np.int64)


@dataclass(frozen=True)
class CountSpec:
    """Counting parameters. Events and marks need `id`, `tile`, `time`, `size_class`, and a grid `row` and `column`."""

    delays_ms: Sequence[int]
    """Delay thresholds in ascending order, starting at 0."""
    end_ms: int
    """Exclusive upper bound on event times."""
    classes: int
    count_type: np.dtype
    """Unsigned dtype wide enough to hold the total event count."""
    columns: int = 1
    """Number of grid columns spanning the globe."""
    scales: Sequence[int] = (1,)
    """Neighbourhood scales. Each neighbourhood is 3x3 squares, and its scale is the width of a square in cells."""

    def count(self, events: DataFrame, marks: DataFrame, tasks: int) -> DataFrame:
        """Prepend to each event's `packed` column the counts of marks older than each delay, by scale, delay and class.

        The result has `block` in place of `tile`, and is partitioned by `block` into `tasks` partitions.
        """
        boundaries = events.sparkSession.sparkContext.broadcast(self._cuts(marks))
        events = self._with_blocks(events, boundaries, [0]).selectExpr(
            "* EXCEPT (tile, blocks, last)", "blocks[0] AS block"
        )
        marks = self._with_blocks(
            marks.select("tile", "time", *_CELL_CLASS_KEYS), boundaries, self.delays_ms
        )
        exploded_marks = marks.selectExpr(
            "explode(array_distinct(blocks)) AS block", "time", *_CELL_CLASS_KEYS
        ).filter("block >= 0")
        exploded_marks = exploded_marks.withColumn(
            "totals", F.lit(None).cast("array<bigint>")
        )
        marks = (
            exploded_marks.unionByName(self._totals(marks), allowMissingColumns=True)
            if boundaries.value
            else exploded_marks
        )

        def count_block(
            key: tuple[pa.Scalar, ...], block_events: pa.Table, block_marks: pa.Table
        ) -> pa.Table:
            if not len(block_events):
                return block_events
            tile, block_idx = divmod(key[0].as_py(), 1 << _BLOCK_BITS)
            counts = self._count_block(
                block_events,
                block_marks,
                boundaries.value[tile][block_idx - 1] if block_idx else None,
            )
            counts = [
                scale_counts.astype(self.count_type).view(np.uint8)
                for scale_counts in counts
            ]
            packed = np.hstack(
                [*counts, _to_byte_matrix(block_events["packed"].combine_chunks())]
            )
            return block_events.set_column(
                block_events.column_names.index("packed"),
                "packed",
                pa.array(map(bytes, packed), pa.binary()),
            )

        # Spark prunes columns that the right side of a cogroup shares with the left, unless they are re-aliased.
        sides = (events, marks.toDF(*marks.columns))
        grouped_events, grouped_marks = (
            side.repartition(tasks, "block").groupBy("block") for side in sides
        )
        return grouped_events.cogroup(grouped_marks).applyInArrow(
            count_block, events.schema.toNullable()
        )

    def _cuts(self, marks: DataFrame) -> dict[int, np.ndarray]:
        """Return the block boundary times of each multi-block tile. Sampling affects block sizes only, never counts."""
        sample = (
            marks.withColumn("delay", F.explode(F.lit(list(self.delays_ms))))
            .selectExpr("id", "tile", "time + delay AS due")
            .filter(
                f"due < {self.end_ms} AND pmod(xxhash64(id, due), {MARKS_PER_BLOCK // _SAMPLES_PER_BLOCK}) = 0"
            )
            .selectExpr(
                "tile",
                "due",
                "row_number() OVER (PARTITION BY tile ORDER BY due) AS number",
            )
        )
        boundaries = (
            sample.filter(f"number % {_SAMPLES_PER_BLOCK} = 0")
            .groupBy("tile")
            .agg(F.collect_set("due"))
        )
        return {tile: np.sort(times) for tile, times in boundaries.collect()}

    def _with_blocks(
        self, df: DataFrame, boundaries: Broadcast, delays_ms: Sequence[int]
    ) -> DataFrame:
        """Add `blocks` (the block id at `time` + each delay, or -1 from `end_ms` on) and the tile's `last` block id."""

        def assign_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tiles = batch["tile"].to_numpy().astype(np.int64)
                due_times = batch["time"].to_numpy()[:, None] + delays_ms
                last_blocks = tiles << _BLOCK_BITS
                blocks = last_blocks[:, None].repeat(len(delays_ms), axis=1)
                for tile in filter(
                    boundaries.value.__contains__, np.unique(tiles).tolist()
                ):
                    row_idx = np.flatnonzero(tiles == tile)
                    blocks[row_idx] += boundaries.value[tile].searchsorted(
                        due_times[row_idx], "right"
                    )
                    last_blocks[row_idx] += len(boundaries.value[tile])
                blocks[due_times >= self.end_ms] = -1
                block_lists = pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * len(delays_ms), blocks.ravel()
                )
                yield batch.append_column("blocks", block_lists).append_column(
                    "last", pa.array(last_blocks)
                )

        if not boundaries.value:
            single_block_sql = f"shiftleft(bigint(tile), {_BLOCK_BITS})"
            return df.selectExpr(
                "*",
                f"array({single_block_sql}) AS blocks",
                f"{single_block_sql} AS last",
            )
        return df.mapInArrow(
            assign_blocks,
            f"{df.schema.toNullable().toDDL()}, blocks array<bigint>, last bigint",
        )

    def _totals(self, marks: DataFrame) -> DataFrame:
        """Compute cumulative `totals` of marks that reached each delay in earlier blocks, per block, cell and class."""
        edges = range(len(self.delays_ms))
        window = Window.partitionBy("last", *_CELL_CLASS_KEYS).orderBy("block")
        block_counts = (
            marks.select(
                "last", *_CELL_CLASS_KEYS, F.posexplode("blocks").alias("edge", "block")
            )
            .filter("block >= 0 AND block < last")
            .groupBy("last", *_CELL_CLASS_KEYS, "block")
            .agg(
                *[
                    F.count_if(F.col("edge") == edge).alias(f"edge_{edge}")
                    for edge in edges
                ]
            )
        )
        totals = F.array(*[F.sum(f"edge_{edge}").over(window) for edge in edges])
        running_totals = block_counts.withColumns(
            {
                "totals": totals,
                "until": F.coalesce(F.lead("block").over(window), "last"),
            }
        )
        return running_totals.selectExpr(
            "explode(sequence(block + 1, until)) AS block", *_CELL_CLASS_KEYS, "totals"
        )

    def _count_block(
        self, events: pa.Table, marks: pa.Table, start_ms: int | None
    ) -> Iterator[np.ndarray]:
        """Yield a count matrix for each scale, with one row per event."""
        carryover = marks.filter(marks["time"].is_null())
        marks = marks.filter(marks["time"].is_valid()).sort_by("time")
        totals = (
            carryover["totals"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(self.delays_ms))
        )
        times = marks["time"].to_numpy()
        delays = np.array(self.delays_ms)
        stride = len(marks) + 1
        start_idx = (
            np.zeros_like(delays)
            if start_ms is None
            else times.searchsorted(start_ms - delays)
        )
        end_idx = times.searchsorted(events["time"].to_numpy()[:, None] - delays)
        for scale in self.scales:
            square_ids, event_square_idx = np.unique(
                self._squares(events, scale, [(0, 0)])[0], return_inverse=True
            )
            square_idx, mark_idx = self._around(marks, scale, square_ids)
            # Concatenate the per-square timelines and compute prefix sums for each class.
            timeline = np.sort(square_idx * stride + mark_idx)
            prefix_sums = np.zeros((len(timeline) + 1, self.classes), np.int32)
            prefix_sums[
                np.arange(1, len(prefix_sums)),
                marks["size_class"].to_numpy()[timeline % stride],
            ] = 1
            prefix_sums.cumsum(axis=0, out=prefix_sums)

            base_counts = -prefix_sums[
                timeline.searchsorted(
                    np.arange(len(square_ids))[:, None] * stride + start_idx
                )
            ].astype(np.int64)
            if len(carryover):
                square_idx, carryover_idx = self._around(carryover, scale, square_ids)
                np.add.at(
                    base_counts,
                    (
                        square_idx,
                        slice(None),
                        carryover["size_class"].to_numpy()[carryover_idx],
                    ),
                    totals[carryover_idx],
                )
            yield (
                base_counts[event_square_idx]
                + prefix_sums[
                    timeline.searchsorted(event_square_idx[:, None] * stride + end_idx)
                ]
            ).reshape(len(events), -1)

    def _squares(
        self, table: pa.Table, scale: int, offsets: Sequence[tuple[int, int]]
    ) -> np.ndarray:
        """Return the square id at each (north, east) offset from each row's square, indexed by offset and row."""
        (north, east), grid_width = (
            np.array(offsets).T[:, :, None],
            self.columns // scale,
        )
        row = table["row"].to_numpy() // scale
        column = table["column"].to_numpy() // scale
        return (row + north) * grid_width + (column + east) % grid_width

    def _around(
        self, table: pa.Table, scale: int, square_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired (square, row) indices for rows in or adjacent to each square. `square_ids` must be sorted."""
        east_offsets = {offset % (self.columns // scale) for offset in (-1, 0, 1)}
        neighbour_ids = self._squares(
            table, scale, list(product((-1, 0, 1), east_offsets))
        )
        square_idx = square_ids.searchsorted(neighbour_ids).clip(
            max=len(square_ids) - 1
        )
        is_match = square_ids[square_idx] == neighbour_ids
        return square_idx[is_match], is_match.nonzero()[1]
