"""Weighted source mixing using capped water-filling, implemented entirely in Spark SQL.

A word budget is allocated across sources by weight. Each allocation is capped at `max_epochs` times the source size,
and the excess is redistributed by weight until no source exceeds its cap. Every document is repeated once per full
epoch of its source's target. The fractional epoch is filled by sampling whole documents in a seeded order.

Sources with no weight or no words get no allocation. Null and empty texts have size 0 but are otherwise repeated with
their source. Rows with the same id and text are sampled together. The result depends only on the rows and the seed,
not on row order or partitioning. Text is shuffled only if there are too many sources to broadcast.

A null source is treated as a regular source. Long texts are never truncated, even if the source misses its target as a
result. Empty input produces empty output, and other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.llm.documents import null_safe_key, word_count
from seismicspark.operators.ordered import build_ordered_groups, running_sum
from seismicspark.operators.skew import lookup_join
from seismicspark.session import materialize, materialize_with_count

# Documents are ordered by a seeded sample key with `_DIGITS` radix digits of `_DIGIT_BITS` bits each.
_DIGITS, _DIGIT_BITS = 3, 12
_SAMPLE_KEY_RANGE = 1 << _DIGITS * _DIGIT_BITS
# Approximate number of documents past the cutoff to search for the best fit to the remaining word budget.
_FILLER_CANDIDATES = 64


@dataclass(frozen=True)
class MixturePlan:
    """A materialized plan with one row per source, plus the sizes of its input documents. See `plan_mixture`."""

    sources: DataFrame
    source_count: int
    sizes: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return each document's `doc_id`, `size`, `source_size`, source `target`, words `taken`, `repeats` and `source`."""
        return self._with_repeats(self.sizes).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * repeats AS taken",
            "repeats",
            "source",
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Emit each row unchanged, as many times as planned. `docs` must be the input the plan was built from."""
        rows = docs.select(
            F.struct("*").alias("row"),
            null_safe_key("source").alias("stratum"),
            _sample_key(self.seed),
        )
        repeated_rows = self._with_repeats(rows).select(
            "row", F.explode(F.array_repeat(F.lit(0), "repeats"))
        )
        return repeated_rows.select("row.*")

    def _with_repeats(self, df: DataFrame) -> DataFrame:
        rows_with_plan = lookup_join(df, self.sources, self.source_count, ["stratum"])
        return rows_with_plan.withColumn(
            "repeats", F.expr("int(epochs) + if(draw < cutoff OR draw = filler, 1, 0)")
        )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of `budget_share` times the total word count of `docs`, using `weights` (`source`, `weight`).

    Duplicate weight entries for a source are summed, and null or negative weights are treated as 0. If `max_epochs` of
    every weighted source cannot fill the budget, the mixture stops at that cap.
    """
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            null_safe_key("source").alias("stratum"),
            word_count().alias("size"),
            _sample_key(seed),
        )
    )
    source_totals = doc_sizes.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    source_weights = weights.groupBy(null_safe_key("source").alias("stratum")).agg(
        F.expr("sum(greatest(weight, 0D)) AS weight")
    )
    sources, source_count = materialize_with_count(
        source_totals.join(source_weights, "stratum", "left").fillna({"weight": 0.0})
    )

    targets = sources.withColumn(
        "target", _water_fill_targets(sources, budget_share, max_epochs)
    )
    targets = targets.withColumn(
        "epochs", F.expr("if(source_size > 0, floor(target / source_size), 0)")
    )
    remaining_budgets = targets.selectExpr(
        "stratum", "documents", "target - epochs * source_size AS gap"
    ).filter("gap > 0")
    cutoffs = _find_cutoffs(doc_sizes, remaining_budgets, source_count)
    source_plan = targets.join(cutoffs.select("stratum", "cutoff"), "stratum", "left")
    source_plan = source_plan.join(
        _select_fillers(doc_sizes, cutoffs, source_count), "stratum", "left"
    )
    return MixturePlan(materialize(source_plan), source_count, doc_sizes, seed)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to sources sorted by code point, nulls last. Return (`source`, `weight`) rows."""
    sources = (
        docs.select("source").distinct().withColumn("stratum", null_safe_key("source"))
    )
    ranked = (
        build_ordered_groups(sources, [], ["stratum"])
        .scan(rank=running_sum(F.lit(1)))
        .rows
    )
    weight = F.lit([float(weight) for weight in weights])[
        ((F.col("rank") - 1) % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _sample_key(seed: int) -> Column:
    return F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(_SAMPLE_KEY_RANGE)
    ).alias("draw")


def _water_fill_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> Column:
    """Compute each source's target word count. The water `level` (words per unit of weight) never decreases."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return F.least(weight * level, cap)
        level = next_level


def _find_cutoffs(
    doc_sizes: DataFrame, remaining_budgets: DataFrame, source_count: int
) -> DataFrame:
    """Find the first sample key (`cutoff`) that overflows each source's remaining budget, and the unfilled `gap`.

    Uses radix selection on aggregated sizes to avoid sorting a source or moving it into a single task.
    """
    search_state = remaining_budgets.withColumn("cutoff", F.lit(0))
    for digit_index in reversed(range(_DIGITS)):
        candidates = lookup_join(doc_sizes, search_state, source_count, ["stratum"])
        candidates = candidates.filter(
            F.shiftright("draw", (digit_index + 1) * _DIGIT_BITS) == F.col("cutoff")
        )
        prefix = F.shiftright("draw", digit_index * _DIGIT_BITS).alias("cutoff")
        bucket_sizes = candidates.groupBy("stratum", "documents", "gap", prefix).agg(
            F.sum("size").alias("size")
        )
        remaining_gap = F.expr(
            "gap - (sum(size) OVER (PARTITION BY stratum ORDER BY cutoff) - size)"
        )
        search_state = (
            bucket_sizes.withColumn("gap", remaining_gap)
            .filter("gap >= 0 AND gap < size")
            .drop("size")
        )
    return materialize(search_state)


def _select_fillers(
    doc_sizes: DataFrame, cutoffs: DataFrame, source_count: int
) -> DataFrame:
    """Select the sample key (`filler`) of one extra document per source, if it brings the source closer to its target."""
    candidates = lookup_join(doc_sizes, cutoffs, source_count, ["stratum"])
    candidates = candidates.filter(
        f"draw - cutoff BETWEEN 0 AND {_FILLER_CANDIDATES * _SAMPLE_KEY_RANGE} div documents"
    )
    candidate_errors = (
        candidates.groupBy("stratum", "gap", "draw")
        .agg(F.expr("abs(sum(size) - gap) AS miss"))
        .filter("miss < gap")
    )
    return candidate_errors.groupBy("stratum").agg(
        F.expr("min((miss, draw)).draw AS filler")
    )
