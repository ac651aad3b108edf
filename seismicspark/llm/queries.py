"""Queries that run each operator on a full table in a data directory, returning one output row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismicspark.llm import (
    compression_quality,
    exact_dedup,
    mixing,
    pieces,
    quality_rules,
    sharding,
    simhash,
    tables,
    token_store,
    toxicity,
    warc,
)
from seismicspark.llm.piece_model import PieceModel
from seismicspark.llm.training import is_held_out
from seismicspark.session import create_scratch_folder

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SOURCE_WEIGHTS, MAX_EPOCHS = (5, 2, 1), 3
NUM_SHARDS = 8
EOS_TOKEN_ID = 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on the labels that are not held out."""
    docs = tables.documents(spark, data_dir)
    model = toxicity.train(docs, tables.load_training_labels(spark, data_dir, "toxic"))
    return _predict_labels(docs, model.score(), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on the labels that are not held out."""
    docs = tables.documents(spark, data_dir)
    model = compression_quality.train(
        docs, tables.load_training_labels(spark, data_dir, "quality")
    )
    return _predict_labels(docs, model.score(), QUALITY_THRESHOLD)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter for its language and source."""
    results = quality_rules.screen_documents(tables.documents(spark, data_dir))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and retained id of each document's exact-duplicate group, ignoring whitespace differences."""
    groups = exact_dedup.find_duplicate_groups(tables.documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near-duplicates."""
    groups = simhash.find_near_duplicate_groups(
        tables.documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mixture with reweighted sources."""
    docs = tables.documents(spark, data_dir)
    return mixing.plan_mixture(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    ).report()


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by row count and stratified by source."""
    sharded = sharding.assign_shards(
        tables.documents(spark, data_dir).select("doc_id", "text", "source"), NUM_SHARDS
    )
    return sharded.withColumn("bytes", F.expr("binary(coalesce(text, ''))")).selectExpr(
        "doc_id",
        "octet_length(bytes) + 1L AS size",
        "crc32(bytes) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def token_store_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids to a store, and read each document back through its index."""
    tokenizer_path = tables.resolve_tokenizer_path(
        tables.BYTE_LEVEL_TOKENIZER, tokenizer_dir
    )
    written = token_store.write(
        tables.documents(spark, data_dir),
        create_scratch_folder(spark, "tokens"),
        tokenizer_path,
        EOS_TOKEN_ID,
    )
    store = token_store.TokenStore.open(written.path)
    fetched = store.fetch(store.keys(spark), packed=True)
    return fetched.selectExpr(
        "doc_id", "start", "bigint(n_tokens) AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return digests of the token ids and decoded text."""
    model = PieceModel.read(
        tables.resolve_tokenizer_path(tables.PIECE_MODEL, tokenizer_dir)
    )
    encoded = tables.documents(spark, data_dir).select(
        "doc_id", pieces.round_trip(model).alias("both")
    )
    return encoded.select("doc_id", "both.*").selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to Zstandard WARC files, with revisit records for duplicate payloads, and read them back."""
    archive_dir = create_scratch_folder(spark, "archives")
    warc.write_archives(tables.pages(spark, data_dir), archive_dir)
    return warc.resolve_captures(warc.read_archives(spark, archive_dir)).drop("url")


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
