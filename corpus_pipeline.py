"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns.

Null text is treated as empty, and all empty or blank texts are deduplicated to a single row before mixing.
Deduplication keeps one row per group, breaking ties by smallest id, nulls last. A null source is mixed like any other.
Texts are never truncated, extra columns may have any name, and an empty corpus yields no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismicspark.llm import exact_dedup, mixing, pieces, simhash, tables, toxicity
from seismicspark.llm.piece_model import PieceModel
from seismicspark.llm.queries import (
    MAX_BIT_DISTANCE,
    MAX_EPOCHS,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
)
from seismicspark.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the documents in `sf_dir`, excluding held-out labels."""
    model = toxicity.train(
        tables.documents(spark, sf_dir),
        tables.load_training_labels(spark, sf_dir, "toxic"),
    )
    return toxicity.drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their original id."""
    return mixing.plan_mixture(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    ).sample(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, returning `ids` (including EOS), the token count and a lossless round-trip flag."""
    model = PieceModel.read(tables.resolve_tokenizer_path(tables.PIECE_MODEL))
    return docs.withColumn("coded", pieces.round_trip(model)).selectExpr(
        "doc_id",
        "lang",
        "source",
        "coded.ids",
        "bigint(size(coded.ids)) AS n_tokens",
        "coded.decoded = coalesce(text, '') AS is_lossless",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
