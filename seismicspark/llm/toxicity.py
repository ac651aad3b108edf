"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Implements the model of Wang and Manning (2012), using logistic loss so that scores are probabilities. Each feature is
log2(1 + n-gram count) times the log ratio of the n-gram's document frequency in toxic versus clean texts. Using counts
distinguishes a text with repeated insults from one in which a harmless word happens to resemble an insult.

Scores depend only on the text, so duplicate rows get the same score and all other columns are ignored. Null text is
scored as empty text, long texts are not truncated, and an empty input returns no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.llm.documents import text_or_empty
from seismicspark.llm.tasks import cache_per_worker, make_sliced_udf
from seismicspark.llm.training import (
    TrainingExamples,
    SparseMatrix,
    fit_logistic,
    sigmoid,
    sample_examples,
)
from seismicspark.session import materialize_measured

# Split runs longer than 32 characters into multiple words to keep processing time linear.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]{1,32}"


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram weights, each the log odds added by the first occurrence. A space in an n-gram marks a word boundary."""

    weights: dict[str, float]
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored on the intercept alone."""
        count_ngrams = _build_ngram_counter(list(self.weights))
        weights = np.array(list(self.weights.values()))
        intercept = self.intercept

        def score_toxicity(texts: pa.Array) -> pa.Array:
            weighted_sums = [
                (weights[list(counts)] * _log_scale_counts(list(counts.values()))).sum()
                for counts in count_ngrams(texts)
            ]
            return pa.array(sigmoid(np.array(weighted_sums) + intercept))

        return make_sliced_udf(score_toxicity, "double")(_pad_words(text))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 8_192,
    ngram_lengths: Sequence[int] = range(3, 13),
    min_evidence: float = 15.0,
    penalty: float = 5.0,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on up to `max_examples` documents sampled from `labels` (`doc_id`, `label`), where 1 is toxic.

    Spark counts all n-grams in the sample and selects the `max_features` most associated with the toxic class among
    those with a G statistic of at least `min_evidence`. Only their per-example counts are collected to the driver.
    Class weights are balanced, so scores do not depend on the proportion of toxic texts in the labelled data.

    If the sample contains only one class, the model always predicts that class. If it is empty, it predicts clean.
    See `sample_examples` for how null and duplicate labels are handled.
    """
    examples = sample_examples(docs, labels, max_examples, seed)
    if not (examples.positives and examples.negatives):
        return ToxicityModel({}, math.inf if examples.positives else -math.inf)

    ngrams = _select_top_ngrams(examples, ngram_lengths, min_evidence, max_features)
    rows, columns, counts, is_toxic = _collect_ngram_features(examples, ngrams)
    ratios = log_count_ratios(columns, is_toxic[rows], len(ngrams), examples)
    features = SparseMatrix(
        rows,
        columns,
        ratios[columns] * _log_scale_counts(counts),
        (len(is_toxic), len(ngrams)),
    )
    sample_weight = np.where(is_toxic, examples.negatives / examples.positives, 1.0)
    coefficients, intercept = fit_logistic(features, is_toxic, penalty, sample_weight)
    return ToxicityModel(dict(zip(ngrams, (coefficients * ratios).tolist())), intercept)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`. Scoring is per row, so no shuffle is needed."""
    return docs.filter(model.score() < threshold)


def log_count_ratios(
    ngram_indices: np.ndarray,
    is_toxic: np.ndarray,
    num_ngrams: int,
    examples: TrainingExamples,
) -> np.ndarray:
    """Return each n-gram's log ratio of smoothed relative document frequency in toxic versus clean examples."""
    toxic_counts = np.bincount(ngram_indices[is_toxic], minlength=num_ngrams)
    clean_counts = np.bincount(ngram_indices[~is_toxic], minlength=num_ngrams)
    return np.log((toxic_counts + 1) / (examples.positives + 2)) - np.log(
        (clean_counts + 1) / (examples.negatives + 2)
    )


def _log_scale_counts(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.log2(np.add(counts, 1.0))


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(_WORD_PATTERN), 0)


def _pad_words(text: Column | str) -> Column:
    return F.concat_ws(" ", F.lit(""), _words(text), F.lit(""))


def _select_top_ngrams(
    examples: TrainingExamples, lengths: Sequence[int], min_evidence: float, limit: int
) -> list[str]:
    """Select the n-grams most overrepresented in toxic examples. N-grams are extracted once per distinct word."""
    counts = examples.rows.select(
        "label", F.explode(F.array_distinct(_words("text"))).alias("word")
    )
    counts = counts.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    words, totals = materialize_measured(
        counts, F.expr("named_struct('toxic', sum(toxic), 'clean', sum(clean))")
    )
    class_totals = {name: (total or 0) + 1 for name, total in totals.asDict().items()}

    with_lengths = words.withColumn(
        "word", F.expr("concat(' ', word, ' ')")
    ).withColumn("n", F.explode(F.lit(list(lengths))))
    with_positions = with_lengths.filter("n <= length(word)").withColumn(
        "at", F.expr("explode(sequence(1, length(word) - n + 1))")
    )
    ngrams = with_positions.groupBy(F.expr("substring(word, at, n) AS gram")).agg(
        *[F.sum(name).alias(name) for name in class_totals]
    )

    def g_statistic_term(name: str) -> Column:
        expected = (F.col("toxic") + F.col("clean")) * (
            class_totals[name] / sum(class_totals.values())
        )
        return F.when(
            F.col(name) > 0, F.col(name) * F.log(F.col(name) / expected)
        ).otherwise(0.0)

    candidates = ngrams.filter(
        F.col("toxic") / class_totals["toxic"] > F.col("clean") / class_totals["clean"]
    )
    scored = candidates.withColumn(
        "evidence", 2 * (g_statistic_term("toxic") + g_statistic_term("clean"))
    )
    top_ngrams = (
        scored.filter(F.col("evidence") >= min_evidence)
        .orderBy(F.desc("evidence"), "gram")
        .limit(limit)
    )
    return sorted(top_ngrams.toArrow()["gram"].to_pylist())


def _build_ngram_counter(
    ngrams: list[str],
) -> Callable[[pa.Array], Iterator[Counter[int]]]:
    """Build an executor-side function that yields the n-gram counts of each text, keyed by index in `ngrams`."""

    def build_automaton() -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for index, ngram in enumerate(ngrams):
            automaton.add_word(ngram, index)
        automaton.make_automaton()
        return automaton

    get_automaton = cache_per_worker(build_automaton)

    def count_ngrams(texts: pa.Array) -> Iterator[Counter[int]]:
        find_matches = get_automaton().iter if len(get_automaton()) else lambda text: ()
        return (
            Counter(map(itemgetter(1), find_matches(text)))
            for text in texts.to_pylist()
        )

    return count_ngrams


def _collect_ngram_features(
    examples: TrainingExamples, ngrams: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Collect nonzero counts in COO format (example index, n-gram index, count), plus a toxic flag per example."""
    count_ngrams = _build_ngram_counter(ngrams)

    def build_count_maps(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(counter.items()) for counter in count_ngrams(texts)],
            pa.map_(pa.int32(), pa.int32()),
        )

    count_map = make_sliced_udf(build_count_maps, "map<int, int>")(_pad_words("text"))
    table = (
        examples.rows.select("doc_id", "label", F.map_entries(count_map).alias("grams"))
        .toArrow()
        .sort_by("doc_id")
    )
    entries = table["grams"].combine_chunks()
    columns, counts = [field.to_numpy() for field in entries.flatten().flatten()]
    return (
        entries.value_parent_indices().to_numpy(),
        columns,
        counts,
        table["label"].to_numpy() == 1,
    )
