"""Vectorized binning of hypocentral distances by ln(1 + distance in km), for large batches of pairs."""

from __future__ import annotations

import math

import numpy as np

from seismicspark.functions.coordinates import MAX_DEPTH_KM
from seismicspark.functions.sphere import EARTH_RADIUS_KM

LOG_BIN_WIDTH = 0.01
NUM_BINS = math.ceil(
    math.log1p(math.pi * EARTH_RADIUS_KM + MAX_DEPTH_KM) / LOG_BIN_WIDTH
)

# Lookup keys drop this many low-order bits of a double, leaving 4,096 table entries per power of two.
_DROPPED_BITS = 40
_TOLERANCE = 3e-4


def _squared_km(versines: np.ndarray) -> np.ndarray:
    return (EARTH_RADIUS_KM * np.arccos((1 - versines).clip(-1, 1))) ** 2


def _bins(squared_km: np.ndarray) -> np.ndarray:
    return (np.log1p(np.sqrt(squared_km)) / LOG_BIN_WIDTH).astype(np.int64)


def _lookup_table_edges(low: float, high: float) -> tuple[int, np.ndarray]:
    """Return the lookup key for `low` and the edges of all table entries from `low` to `high`."""
    first_key, last_key = np.array([low, high]).view(np.int64) >> _DROPPED_BITS
    return first_key, (np.arange(first_key, last_key + 1) << _DROPPED_BITS).view(
        np.float64
    )


def _look_up(table: np.ndarray, first_key: int, values: np.ndarray) -> np.ndarray:
    indices = values.view(np.int64) >> _DROPPED_BITS
    indices -= first_key
    return table.take(indices, mode="clip")


class DistanceBins:
    """Bins distances using two lookup tables, falling back to the exact formula for the few too close to a bin edge."""

    def __init__(self) -> None:
        self._first_versine, versines = _lookup_table_edges(2.0**-24, 2.0)
        edges = _squared_km(versines)
        self._squares = np.where(
            np.diff(edges) < 1.9 * _TOLERANCE * edges[:-1],
            (edges[:-1] + edges[1:]) / 2,
            np.inf,
        )
        self._first_square, edges = _lookup_table_edges(1.0, 2.0**29)
        min_bins = _bins(edges[:-1] * (1 - _TOLERANCE))
        max_bins = _bins(edges[1:] * (1 + _TOLERANCE))
        self._bins = np.where(min_bins == max_bins, min_bins, -1)
        # Out-of-range values are clipped to the first and last entries, so these must trigger the fallback.
        self._squares[[0, -1]], self._bins[[0, -1]] = np.inf, -1

    def of(self, versines: np.ndarray, squared_depths: np.ndarray) -> np.ndarray:
        """Return each pair's distance bin, given the versine (1 - cos) of its central angle and its squared depth."""
        squared_distances = _look_up(self._squares, self._first_versine, versines)
        squared_distances += squared_depths
        bins = _look_up(self._bins, self._first_square, squared_distances)
        fallback_idx = np.flatnonzero(bins < 0)
        bins[fallback_idx] = _bins(
            _squared_km(versines[fallback_idx]) + squared_depths[fallback_idx]
        )
        return bins
