"""Magnitude calibration between automatic and reviewed solutions, and between magnitude types."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.functions.columns import all_not_null
from seismicspark.functions.measures import is_plausible_magnitude
from seismicspark.functions.text import isin_ignore_case
from seismicspark.functions.times import utc_literal
from seismicspark.learning.linear import fit_ridge_regression
from seismicspark.operators.skew import lookup_join, salted_join
from seismicspark.seismology.identity import explode_alias_ids
from seismicspark.session import materialize, materialize_with_count
from seismicspark.sources.deliveries import ARRIVAL

# Pseudo-count of zero-residual reviews, used to shrink each group's correction towards zero.
_PRIOR_REVIEW_COUNT = 2


def _with_group_corrections(events: DataFrame, group_key: Column) -> DataFrame:
    """Add the smoothed mean training residual for each `group_key` to its events' `correction`."""
    events = events.withColumn("group", group_key)
    residual = F.expr("known_at_cutoff - mag - correction")
    offset = F.coalesce(F.sum(residual), F.lit(0.0)) / (
        F.count(residual) + _PRIOR_REVIEW_COUNT
    )
    joined = lookup_join(
        events,
        *materialize_with_count(events.groupBy("group").agg(offset.alias("offset"))),
        ["group"],
    )
    return joined.withColumn("correction", F.expr("correction + offset")).drop(
        "group", "offset"
    )


def _nullable_features(column: Column) -> list[Column]:
    """Encode a nullable column as two features: its zero-imputed value and a missing-value indicator."""
    return [F.coalesce(column, F.lit(0.0)), column.isNull().cast("double")]


def predict_reviewed_magnitudes(deliveries: DataFrame, cutoff: date) -> DataFrame:
    """Predict the reviewed magnitude of each automatic solution first received on or after `cutoff`.

    The correction depends on the first delivery's magnitude, magnitude type, network and azimuthal gap. To avoid
    data leakage, training uses only deliveries received before `cutoff`, which excludes late-arriving reviews of
    earlier events.
    """
    is_reviewed = isin_ignore_case("status", "reviewed")
    is_before_cutoff = F.col("received_at") < utc_literal(cutoff)
    solution = F.struct(
        *ARRIVAL, "mag", "net", "gap", F.lower("magtype").alias("method"), "status"
    )
    review = F.struct(*ARRIVAL, "mag")
    events = materialize(
        deliveries.filter(is_plausible_magnitude())
        .groupBy("id")
        .agg(
            F.min(solution).alias("first"),
            F.max(F.when(is_reviewed, review))["mag"].alias("reviewed_magnitude"),
            F.max(F.when(is_reviewed & is_before_cutoff, review))["mag"].alias(
                "known_at_cutoff"
            ),
        )
        .select("id", "first.*", "reviewed_magnitude", "known_at_cutoff")
        .filter(isin_ignore_case("status", "automatic"))
    )
    events = events.withColumn("correction", F.lit(0.0))
    mag = F.col("mag")
    for group_cols in (["method"], ["net"], ["method", "net"]):
        events = _with_group_corrections(events, F.struct(*group_cols))
    corrected_mag = mag + F.col("correction")
    scaled_gap = F.when(F.col("gap").between(0, 360), F.col("gap") / 360)
    train_df = events.filter(all_not_null("known_at_cutoff"))
    features = [mag, F.col("correction"), *_nullable_features(scaled_gap)]
    predicted_mag = corrected_mag + fit_ridge_regression(
        train_df, features, F.col("known_at_cutoff") - corrected_mag, default=0.0
    )
    return events.filter(~is_before_cutoff).select(
        "id",
        mag.alias("automatic_magnitude"),
        "reviewed_magnitude",
        predicted_mag.alias("predicted_magnitude"),
    )


def fit_scale_conversions(events: DataFrame, min_pairs: int = 5) -> DataFrame:
    """Fit a least-squares line for each pair of magnitude types, using reports of one earthquake matched by alias ID."""
    report = F.struct(F.lower("magtype").alias("method"), "id", "mag")
    reports = events.filter(all_not_null("magtype") & is_plausible_magnitude()).select(
        "id", "ids", report.alias("report")
    )
    reports_by_id = reports.select(
        F.col("id").alias("name"), F.col("report").alias("other")
    )
    pairs = (
        salted_join(explode_alias_ids(reports, "report"), reports_by_id, ["name"])
        .filter(F.col("report.method") != F.col("other.method"))
        .select(
            F.least("report", "other").alias("from"),
            F.greatest("report", "other").alias("to"),
        )
        .distinct()
    )
    x = F.col("from.mag")
    y = F.col("to.mag")
    pair_count = F.count("*")
    can_fit = (pair_count >= min_pairs) & (F.min(x) < F.max(x))
    slope = F.when(can_fit, F.try_divide(F.covar_pop(x, y), F.var_pop(x)))
    residual_variance = F.var_pop(y) - slope * F.covar_pop(x, y)
    return pairs.groupBy(
        F.col("from.method").alias("from_type"), F.col("to.method").alias("to_type")
    ).agg(
        pair_count.alias("pair_count"),
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        F.sqrt(
            F.when(residual_variance < 1e-14 * F.var_pop(y), 0.0).otherwise(
                residual_variance
            )
        ).alias("rmse"),
    )
