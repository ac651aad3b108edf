"""Linear models, fitted by MLlib on all training rows and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from seismicspark.session import materialize_measured

_RIDGE_PENALTY = 1e-3


def _build_training_set(
    df: DataFrame, features: Sequence[Column], label: Column
) -> tuple[DataFrame, Row]:
    """Return the training DataFrame and its label statistics: `mean`, and `vary` (true if the labels are not constant)."""
    train_df, label_stats = materialize_measured(
        df.select(
            F.array(*features).cast("array<double>").alias("features"),
            label.cast("double").alias("label"),
        ),
        F.struct(
            F.avg("label").alias("mean"),
            (F.min("label") < F.max("label")).alias("vary"),
        ),
    )
    return train_df.withColumn("features", array_to_vector("features")), label_stats


def _linear_predictor(
    features: Sequence[Column], coefficients: Sequence[float], intercept: float
) -> Column:
    return sum(
        (float(weight) * feature for weight, feature in zip(coefficients, features)),
        F.lit(intercept),
    )


def fit_ridge_regression(
    df: DataFrame, features: Sequence[Column], label: Column, default: float
) -> Column:
    """Fit a ridge regression and return a column that predicts `label`. Falls back to `default` if `df` is empty."""
    train_df, label_stats = _build_training_set(df, features, label)
    if not label_stats.vary:
        return F.lit(default if label_stats.mean is None else label_stats.mean)
    model = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(train_df)
    return _linear_predictor(features, model.coefficients.toArray(), model.intercept)


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the positive-class probability column. Falls back to 0.5 if `df` is empty."""
    train_df, label_stats = _build_training_set(df, features, label)
    if not label_stats.vary:
        return F.lit(0.5 if label_stats.mean is None else label_stats.mean)
    model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(train_df)
    return 1 / (
        1
        + F.exp(
            -_linear_predictor(features, model.coefficients.toArray(), model.intercept)
        )
    )
