"""Quality filtering that rejects documents whose text statistics are outliers for their language and source.

Every input row gets a result, and duplicate rows get the same one. A null language or source is treated as a regular
value, and null ids are passed through. Texts are never truncated, empty input produces empty output, and extra columns
are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismicspark.llm import mcd, text_statistics
from seismicspark.operators.skew import lookup_join
from seismicspark.session import materialize, materialize_with_count

# Maps each feature expression, transformed to be roughly normal for prose, to its minimum scale: the spread
# assumed even when the feature has zero variance within a cohort.
FEATURE_SCALES = {
    "ln(n_words)": 1.5,
    "ln(word_chars / n_words)": 0.1,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}


def screen_documents(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    false_alarm_rate: float = 1e-4,
    support_fraction: float = 0.75,
    min_cohort_size: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, the `text_statistics` columns, `base_failed`, `kept` and `distance` for each row of `docs`.

    A text fails the base rules if it has fewer than `min_words` words (including null and empty texts), or if more than
    `max_repeat_percent` of its words are in repeated n-grams. The remaining feature vectors are used to fit a minimum
    covariance determinant (MCD) estimate per language and source. A document is rejected if its Mahalanobis `distance`
    exceeds the `1 - false_alarm_rate` quantile expected for normally distributed features.

    Feature vectors are deduplicated before fitting, so heavily duplicated documents cannot dominate an estimate.
    Sources with fewer than `min_cohort_size` distinct vectors are pooled by language. If the pool is also too small,
    its documents are kept with a null distance.
    """
    stats = docs.select(
        "doc_id",
        F.to_json(F.array(F.col("lang").cast("string"))).alias("pool"),
        F.to_json(
            F.array(F.col("lang").cast("string"), F.col("source").cast("string"))
        ).alias("origin"),
        text_statistics.statistics().alias("statistics"),
    ).select("doc_id", "pool", "origin", "statistics.*")
    base_failed = f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    features_sql = f"if({base_failed}, NULL, array({', '.join(FEATURE_SCALES)}))"
    stats = materialize(
        stats.withColumns(
            {"base_failed": F.expr(base_failed), "point": F.expr(features_sql)}
        )
    )

    features = materialize(
        stats.filter("NOT base_failed").select("pool", "origin", "point").distinct()
    )
    cohorts, origin_count = materialize_with_count(
        _assign_cohorts(features, min_cohort_size)
    )
    features = materialize(
        lookup_join(features, cohorts, origin_count, ["origin"])
        .select("cohort", "point")
        .distinct()
    )
    estimates = lookup_join(
        cohorts,
        *mcd.fit(features, list(FEATURE_SCALES.values()), support_fraction, seed),
        ["cohort"],
    )

    threshold = (
        mcd.chi_square_quantile(1 - false_alarm_rate, len(FEATURE_SCALES)) ** 0.5
    )
    scored = lookup_join(stats, estimates, origin_count, ["origin"], "left")
    scored = scored.withColumn(
        "distance", F.sqrt(mcd.squared_mahalanobis_distance(len(FEATURE_SCALES)))
    )
    is_kept = ~F.col("base_failed") & F.coalesce(
        F.col("distance") <= threshold, F.lit(True)
    )
    return scored.select(
        "doc_id",
        *text_statistics.STATISTIC_NAMES,
        "base_failed",
        is_kept.alias("kept"),
        "distance",
    )


def _assign_cohorts(features: DataFrame, min_cohort_size: int) -> DataFrame:
    """Map each `origin` to a `cohort`: itself if large enough, else its language pool. Omit it if both are too small."""
    sizes = features.groupBy("pool", "origin").count()
    sizes = sizes.withColumn(
        "cohort", F.expr(f"if(count >= {min_cohort_size}, origin, pool)")
    )
    valid_cohorts = (
        sizes.groupBy("cohort")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_cohort_size)
    )
    return sizes.join(valid_cohorts, "cohort", "left_semi").select("origin", "cohort")
