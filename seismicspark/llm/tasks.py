"""Helpers for the Python code that runs inside tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_SIZE = 2 << 20


def cache_per_worker(build: Callable[[], Any]) -> Callable[[], Any]:
    """A function for tasks to call, which returns what `build` made the first time that their process needed it.

    `build` and whatever it refers to are broadcast, so they must be of bounded size.
    """
    shared = SparkSession.active().sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(build)}
    )

    def built() -> Any:
        held = shared.value
        if "built" not in held:
            held["built"] = pickle.loads(held["recipe"])()
            del held["recipe"]
        return held["built"]

    return built


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Cut texts or lists into runs of about `SLICE_SIZE` bytes or elements. No value is divided."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    filled = np.cumsum(measure(values).fill_null(0).to_numpy(), dtype=np.int64)
    for start, stop in find_runs(filled // SLICE_SIZE):
        yield values[start:stop]


def make_sliced_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """A column function that applies `function` to `slices`, so that its memory does not depend on the batch size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_slices(batch))
        # The worker lives on, and should not sit on memory that the executor's next stage may need.
        pa.default_memory_pool().release_unused()

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, result_type)


def find_runs(values: np.ndarray) -> Iterable[tuple[int, int]]:
    """The start and stop of each run of equal `values`."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *changes.tolist(), len(values)]) if len(values) else []


def to_byte_ranges(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all `texts` in one array, and the offsets in it at which they begin, followed by its length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_ranges(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `byte_ranges`, without a copy of the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix_bits(numbers: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit `numbers`, with the shifts and multipliers of SplitMix64."""
    numbers = (numbers ^ (numbers >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> 27)) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> 31)
