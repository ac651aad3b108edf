"""Text quality classifier based on the compressed size of a text under two Zstandard dictionaries.

One dictionary is trained on high-quality texts and the other on low-quality texts. The difference in compressed size,
normalised by text length, is converted to a probability by Platt scaling on a held-out calibration set.

Scores depend only on the text: duplicate rows get the same score, and other columns are ignored regardless of name or
value. Null text is treated as empty, long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.llm.documents import text_or_empty
from seismicspark.llm.tasks import cache_per_worker, make_sliced_udf
from seismicspark.llm.training import SparseMatrix, fit_logistic, sample_examples

_LEVEL = 3
_SNIPPET_BYTES = 2_048
_SNIPPETS_PER_DICTIONARY = 8_192
_CALIBRATION_FOLDS = 3

# Smoothing term added to the text length, so a few bytes saved by chance do not dominate the score of a short text.
_LENGTH_PRIOR = 16
# Savings above this ratio are log-scaled, so a text that appears verbatim in a dictionary cannot distort the fit.
_SAVING_SCALE = 0.01


@dataclass(frozen=True)
class CompressionModel:
    """Two compression dictionaries and the coefficients that map a saving to the log odds of high quality."""

    good_dictionary: bytes
    bad_dictionary: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def saving(self, text: Column | str = "text") -> Column:
        """Return the bytes saved by the good dictionary relative to the bad one, per byte of text (0 if empty).

        Snippets are compressed independently. Otherwise, back-references within a long text would outweigh the dictionary.
        """
        dictionaries = self.good_dictionary, self.bad_dictionary
        get_compressors = cache_per_worker(
            lambda: [_build_compressor(dictionary) for dictionary in dictionaries]
        )

        def compression_saving(texts: pa.Array) -> pa.Array:
            good_compressor, bad_compressor = get_compressors()
            savings = [
                sum(
                    len(bad_compressor.compress(snippet))
                    - len(good_compressor.compress(snippet))
                    for snippet in _split_into_snippets(text)
                )
                / (len(text) + _LENGTH_PRIOR)
                for text in texts.to_pylist()
            ]
            return pa.array(savings, pa.float64())

        return make_sliced_udf(compression_saving, "double")(
            text_or_empty(text).cast("binary")
        )

    def evidence(self, text: Column | str = "text") -> Column:
        return F.asinh(self.saving(text) / _SAVING_SCALE)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality. Null or empty text is scored with a saving of 0."""
        return 1 / (1 + F.exp(-(self.evidence(text) * self.slope + self.intercept)))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    good_dict_bytes: int = 512 << 10,
    bad_dict_bytes: int = 128 << 10,
    seed: int = 0,
) -> CompressionModel:
    """Train a model on up to `max_examples` documents from `labels` (`doc_id`, `label`), where 1 means high quality.

    Two thirds of the examples are split into snippets, and each dictionary is trained in a single task on up to 16 MiB
    of snippets from its class. The good dictionary is larger because high-quality text is more varied. The remaining
    third is held out for calibration. Duplicate texts are always assigned to the same split.

    If the examples contain only one class, the model always predicts that class. With no examples, it always predicts
    high quality. See `sample_examples` for how null and duplicate labels are handled.
    """
    examples = sample_examples(docs, labels, max_examples, seed)
    if not (examples.positives and examples.negatives):
        return CompressionModel(
            b"", b"", intercept=-math.inf if examples.negatives else math.inf
        )

    is_holdout = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(_CALIBRATION_FOLDS)) == 0
    train_set = examples.rows.filter(~is_holdout)
    dictionaries = dict(
        _train_dictionary(train_set, 1, good_dict_bytes, seed)
        .union(_train_dictionary(train_set, 0, bad_dict_bytes, seed))
        .collect()
    )
    model = CompressionModel(
        bytes(dictionaries.get(1, b"")), bytes(dictionaries.get(0, b""))
    )

    holdout_set = examples.rows.filter(is_holdout).select(
        "doc_id", "label", model.evidence().alias("evidence")
    )
    holdout_set = holdout_set.toArrow().sort_by("doc_id")
    slope, intercept = fit_platt_scaling(
        holdout_set["evidence"].to_numpy(), holdout_set["label"].to_numpy() == 1
    )
    return replace(model, slope=slope, intercept=intercept)


def fit_platt_scaling(
    raw_scores: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept of the log odds. Targets are smoothed away from 0 and 1 to keep the fit finite."""
    example_count = len(raw_scores)
    positive_count = is_positive.sum()
    targets = np.where(
        is_positive,
        (positive_count + 1) / (positive_count + 2),
        1 / (example_count - positive_count + 2),
    )
    features = SparseMatrix(
        np.arange(example_count),
        np.zeros(example_count, int),
        raw_scores,
        (example_count, 1),
    )
    slopes, intercept = fit_logistic(features, targets, penalty=0.01)
    return float(slopes[0]), intercept


def _split_into_snippets(text: bytes) -> list[bytes]:
    """Split all of `text` into evenly sized snippets of at most `_SNIPPET_BYTES` bytes."""
    snippet_count = -(-len(text) // _SNIPPET_BYTES)
    return [
        text[len(text) * i // snippet_count : len(text) * (i + 1) // snippet_count]
        for i in range(snippet_count)
    ]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level=_LEVEL, dict_data=zstd_dict, write_content_size=False, write_dict_id=False
    )


def _train_dictionary(
    examples: DataFrame, label: int, size: int, seed: int
) -> DataFrame:
    """Train a dictionary on a seeded sample of the snippets for `label`. Return one (`label`, `dictionary`) row."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            snippets = [
                snippet
                for text in batch["text"]
                for snippet in _split_into_snippets(text.as_py())
            ]
            yield pa.record_batch({"snippet": pa.array(snippets, pa.binary())})

    def fit_dictionary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        snippets = [
            snippet for batch in batches for snippet in batch["snippet"].to_pylist()
        ]
        try:
            dictionary = zstandard.train_dictionary(
                size, snippets, k=200, d=8, level=_LEVEL
            ).as_bytes()
        except zstandard.ZstdError:
            # Not enough training data: fall back to the concatenated snippets as a raw dictionary.
            dictionary = b"".join(snippets)[:size]
        yield pa.record_batch(
            {"label": pa.array([label], pa.int32()), "dictionary": [dictionary]}
        )

    texts = examples.filter(F.col("label") == label).select(
        F.col("text").cast("binary")
    )
    snippets = texts.mapInArrow(split_texts, "snippet binary").distinct()
    sampled_snippets = snippets.orderBy(F.xxhash64(F.lit(seed), "snippet")).limit(
        _SNIPPETS_PER_DICTIONARY
    )
    return sampled_snippets.mapInArrow(fit_dictionary, "label int, dictionary binary")
