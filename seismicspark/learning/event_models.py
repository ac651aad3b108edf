"""Models that predict event type and shaking intensity from magnitude, depth and time."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.functions.columns import clamp, case_when, all_not_null
from seismicspark.functions.coordinates import (
    MAX_DEPTH_KM,
    filter_located_events,
    with_position,
)
from seismicspark.functions.measures import MAGNITUDE_RANGE
from seismicspark.functions.text import isin_ignore_case
from seismicspark.functions.times import DAY_MS, epoch_ms
from seismicspark.learning.linear import fit_logistic_regression, fit_ridge_regression

BLAST_TYPES = ("quarry blast", "explosion")


def _clamped_depth() -> Column:
    return clamp(F.col("depth"), 0, MAX_DEPTH_KM)


def predict_blast_probabilities(events: DataFrame, cutoff: date) -> DataFrame:
    """Predict the blast probability of each event on or after `cutoff`, training on earlier labelled events.

    The features reflect that blasts are shallow, have modest magnitudes and occur during local working hours.
    """
    valid_events = filter_located_events(
        events.filter(all_not_null("time", "mag"))
    ).filter(all_not_null("depth"))
    valid_events = valid_events.withColumn(
        "is_blast", isin_ignore_case("type", *BLAST_TYPES)
    )
    mag = clamp(F.col("mag"), *MAGNITUDE_RANGE)
    solar_time_angle = (
        2
        * math.pi
        * (F.pmod("time", F.lit(DAY_MS)) / DAY_MS + F.col("longitude") / 360)
    )
    features = [
        F.log1p(_clamped_depth()),
        F.exp(-_clamped_depth()),
        mag,
        F.greatest(mag - 2, F.lit(0.0)),
        F.cos(solar_time_angle),
        F.sin(solar_time_angle),
    ]
    is_before_cutoff = F.col("time") < epoch_ms(cutoff)
    probability = fit_logistic_regression(
        valid_events.filter(is_before_cutoff & all_not_null("type")),
        features,
        F.col("is_blast"),
    )
    return valid_events.filter(~is_before_cutoff).select(
        "id", "is_blast", probability.alias("blast_probability")
    )


def estimate_shaking_intensity(events: DataFrame, cutoff: date) -> DataFrame:
    """Predict each event's instrumental intensity (MMI), training on measured events before `cutoff`.

    As in published intensity prediction equations, intensity increases with magnitude and decreases with the log of
    hypocentral distance, which equals depth at the epicentre.
    """
    mag = F.col("mag")
    split = case_when(
        {
            "unmeasured": F.col("mmi").isNull(),
            "train": F.col("time") < epoch_ms(cutoff),
        },
        otherwise="test",
    )
    events_with_split = events.filter(
        (mag > 0) & (mag < 10) & all_not_null("time")
    ).withColumn("split", split)
    valid_events = with_position(events_with_split).filter(all_not_null("depth"))
    features = [mag, F.log(_clamped_depth() + 10), _clamped_depth()]
    prediction = fit_ridge_regression(
        valid_events.filter(F.col("split") == "train"),
        features,
        F.col("mmi"),
        default=1.0,
    )
    return valid_events.select(
        "id", "split", "mmi", clamp(prediction, 1, 10).alias("predicted_mmi")
    )
