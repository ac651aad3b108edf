"""Readers for the text tables in a data directory, and paths to the tokenizer files used by the queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismicspark.llm.training import is_held_out
from seismicspark.sources.datasets import table_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: `page_id`, `url` and `html`."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read `doc_id` and `label_col` (as `label`) from the labels table, excluding held-out rows."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"
