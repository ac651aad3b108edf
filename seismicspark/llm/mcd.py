"""Minimum covariance determinant (MCD) estimation for many cohorts of any size (Rousseeuw and Van Driessen, 1999).

The MCD estimate is the mean and covariance of the `support` fraction of points with the smallest covariance
determinant. A concentration step (C-step) refits on the points closest to the current estimate and never increases the
determinant. Tasks run C-steps from multiple initial estimates on random blocks of each cohort. Spark then refines the
best result on the full cohort until convergence, using moments aggregated over narrow distance bins (shells).

Every covariance is regularised by adding each coordinate's squared `resolution` to the diagonal. This prevents a
near-constant coordinate from making the matrix singular or turning tiny deviations into outliers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.operators.skew import lookup_join
from seismicspark.session import materialize_with_count, materialize_measured

BLOCK_POINTS = 2_000

_STARTS, _FINALISTS = 12, 3
_TOLERANCE = 1e-3
_SHELLS_PER_OCTAVE, _OCTAVES = 32, 10
_REWEIGHTED_SHARE = 0.975
_ESTIMATE_SCHEMA = (
    "cohort string, log_det double, centre array<double>, whitening array<double>"
)


def chi_square_cdf(value: float, dof: int) -> float:
    shape, half_value = dof / 2, value / 2
    term_indices = range(int(2 * half_value) + 100)
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in term_indices
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def consistency_factor(fraction: float, dof: int) -> float:
    """Return the factor that corrects a covariance estimated from the central `fraction` of a normal distribution."""
    return fraction / chi_square_cdf(chi_square_quantile(fraction, dof), dof + 2)


@dataclass(frozen=True)
class Ellipsoid:
    """A location and covariance estimate: centre, lower triangular whitening matrix and covariance log determinant."""

    centre: np.ndarray
    whitening: np.ndarray
    log_det: float

    @classmethod
    def of(
        cls, moments: np.ndarray, correction: float, resolution: np.ndarray
    ) -> Ellipsoid:
        """Build an estimate from the moment matrix `X.T @ X`, where `X` holds the points with a leading column of ones."""
        centre = moments[0, 1:] / moments[0, 0]
        covariance = moments[1:, 1:] / moments[0, 0] - np.outer(centre, centre)
        cholesky_factor = np.linalg.cholesky(
            correction * covariance + np.diag(resolution**2)
        )
        return cls(
            centre,
            np.linalg.inv(cholesky_factor),
            2 * np.log(np.diag(cholesky_factor)).sum(),
        )

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        return (((points - self.centre) @ self.whitening.T) ** 2).sum(axis=1)

    def as_row(self) -> dict:
        return {
            "log_det": self.log_det,
            "centre": self.centre,
            "whitening": self.whitening.ravel(),
        }


def fast_mcd(
    points: np.ndarray,
    support: float,
    correction: float,
    resolution: np.ndarray,
    seed: int,
) -> Ellipsoid:
    """Run FastMCD in memory: apply two C-steps to each random start, then iterate the best few to convergence."""
    point_count, dimensions = points.shape
    support_size = math.ceil(support * point_count)
    augmented = np.column_stack([np.ones(point_count), points])

    def fit_subset(indices: np.ndarray) -> Ellipsoid:
        return Ellipsoid.of(
            augmented[indices].T @ augmented[indices], correction, resolution
        )

    def run_c_step(current: Ellipsoid) -> Ellipsoid:
        return fit_subset(
            np.argpartition(current.squared_distances(points), support_size - 1)[
                :support_size
            ]
        )

    def run_to_convergence(current: Ellipsoid) -> Ellipsoid:
        while (updated := run_c_step(current)).log_det < current.log_det - 1e-9:
            current = updated
        return current

    rng = np.random.default_rng(seed)
    candidates = [
        run_c_step(run_c_step(fit_subset(rng.choice(point_count, dimensions + 1))))
        for _ in range(_STARTS)
    ]
    top_candidates = sorted(candidates, key=lambda estimate: estimate.log_det)[
        :_FINALISTS
    ]
    return min(
        map(run_to_convergence, top_candidates), key=lambda estimate: estimate.log_det
    )


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of the `point` array from the estimate in `centre` and `whitening`."""
    whitened_exprs = [
        " + ".join(
            f"whitening[{i * dimensions + j}] * (point[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    ]
    return F.expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened_exprs))


def fit(
    points: DataFrame, resolution: Sequence[float], support: float = 0.75, seed: int = 0
) -> tuple[DataFrame, int]:
    """Fit each cohort and return a (`cohort`, `centre`, `whitening`) DataFrame and its row count.

    `points` must be materialized and contain distinct (`cohort` string, `point` array) rows. The results are the
    reweighted estimates, computed from all points within the 97.5% tolerance ellipsoid of the raw estimates.
    """
    if not 0.5 <= support <= 1:
        raise ValueError("The support must lie between 0.5 and 1.")
    resolution = np.array(resolution)
    active, cohort_count = materialize_with_count(
        _select_best_block_estimate(points, resolution, support, seed)
    )
    active_count, converged_dfs = cohort_count, []
    while active_count or not converged_dfs:
        updated = _run_concentration_step(
            lookup_join(points, active, active_count, ["cohort"]), resolution, support
        )
        updated, active_count = materialize_measured(updated, F.count_if("improved"))
        converged_dfs.append(
            updated.filter("NOT improved").select(
                "cohort", "final_centre", "final_whitening"
            )
        )
        active = updated.filter("improved").select(active.columns)
    return (
        reduce(DataFrame.union, converged_dfs).toDF("cohort", "centre", "whitening"),
        cohort_count,
    )


def _select_best_block_estimate(
    points: DataFrame, resolution: np.ndarray, support: float, seed: int
) -> DataFrame:
    correction = consistency_factor(support, len(resolution))

    def estimate_block(block: pa.Table) -> pa.Table:
        matrix = (
            block["point"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
        )
        estimate = fast_mcd(
            matrix[np.lexsort(matrix.T)], support, correction, resolution, seed
        )
        return pa.Table.from_pylist(
            [{"cohort": block["cohort"][0].as_py(), **estimate.as_row()}]
        )

    block_counts = points.groupBy("cohort").agg(
        F.ceil(F.count("*") / BLOCK_POINTS).alias("blocks")
    )
    block_points = lookup_join(
        points, *materialize_with_count(block_counts), ["cohort"]
    )
    block_points = block_points.selectExpr(
        "cohort", "pmod(xxhash64(point), blocks) AS block", "point"
    )
    estimates = block_points.groupBy("cohort", "block").applyInArrow(
        estimate_block, _ESTIMATE_SCHEMA
    )
    best_estimates = estimates.groupBy("cohort").agg(
        F.expr("min((log_det, centre, whitening)) AS best")
    )
    return best_estimates.select("cohort", "best.*")


def _run_concentration_step(
    points_with_estimates: DataFrame, resolution: np.ndarray, support: float
) -> DataFrame:
    """Run one C-step over all points. The shell at the support boundary gets a fractional weight."""
    dimensions = len(resolution)
    raw_correction, reweighted_correction = [
        consistency_factor(fraction, dimensions)
        for fraction in (support, _REWEIGHTED_SHARE)
    ]
    max_inlier_shell = _SHELLS_PER_OCTAVE * math.log2(
        1 + chi_square_quantile(_REWEIGHTED_SHARE, dimensions)
    )
    row_indices, col_indices = np.triu_indices(dimensions + 1)

    def estimate_cohort(shells: pa.Table) -> pa.Table:
        shells = shells.sort_by("shell")
        shell_moments = (
            shells["sums"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(shells), -1)
        )
        counts = shell_moments[:, 0]

        def fit_weighted(weights: np.ndarray, correction: float) -> Ellipsoid:
            moments = np.zeros((dimensions + 1, dimensions + 1))
            moments[row_indices, col_indices] = moments[col_indices, row_indices] = (
                weights @ shell_moments
            )
            return Ellipsoid.of(moments, correction, resolution)

        support_weights = np.clip(
            (math.ceil(support * counts.sum()) - (np.cumsum(counts) - counts)) / counts,
            0,
            1,
        )
        raw = fit_weighted(support_weights, raw_correction)
        reweighted = fit_weighted(
            np.maximum(support_weights, shells["shell"].to_numpy() <= max_inlier_shell),
            reweighted_correction,
        )
        result = {
            "improved": raw.log_det < shells["log_det"][0].as_py() - _TOLERANCE,
            "final_centre": reweighted.centre,
            "final_whitening": reweighted.whitening.ravel(),
        }
        return pa.Table.from_pylist(
            [{"cohort": shells["cohort"][0].as_py(), **raw.as_row(), **result}]
        )

    shell = F.floor(
        _SHELLS_PER_OCTAVE
        * F.least(
            F.log2(1 + squared_mahalanobis_distance(dimensions)), F.lit(float(_OCTAVES))
        )
    )
    coordinates = ["1D", *[f"point[{i}]" for i in range(dimensions)]]
    moments_sql = ", ".join(
        f"sum({coordinates[i]} * {coordinates[j]})"
        for i, j in zip(row_indices, col_indices)
    )
    shells = points_with_estimates.groupBy(
        "cohort", "log_det", shell.alias("shell")
    ).agg(F.expr(f"array({moments_sql}) AS sums"))
    result_schema = (
        "improved boolean, final_centre array<double>, final_whitening array<double>"
    )
    return shells.groupBy("cohort").applyInArrow(
        estimate_cohort, f"{_ESTIMATE_SCHEMA}, {result_schema}"
    )
