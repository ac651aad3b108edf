"""Helpers for building small document tables. All text is synthetic test data."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_arrow_table, frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
PAGES_SCHEMA = "page_id long, url string, html string"

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = """
    row order digest own first fingerprint score size draw stratum identity target repeats point label ids count hash
    payload sha1 original origin a.b tick`ed
""".split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé".split()


def generate_prose(seed: int, num_words: int = 80) -> str:
    """Generate sentences of synthetic words, in which short words recur frequently."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(
    doc_id: int | None,
    text: str | None,
    source: str | None = "web",
    lang: str | None = "xx",
) -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def edge_case_documents() -> list[dict]:
    """Return rows with nulls in each column, empty and very long texts, unusual characters, and duplicate IDs and rows."""
    return [
        make_document(-5, None),
        make_document(1_001, ""),
        make_document(1_002, " \t\r\n\x0b\x0c "),
        make_document(1_003, "one"),
        make_document(1_004, "Two  WORDS", source=None),
        make_document(1_005, "Two\nWORDS", lang=None),
        make_document(1_006, "ÀÉ   x　 y\x00 \x1c ▁ 𝒳 漢字 � <s> <|endoftext|>  it's"),
        make_document(1_007, generate_prose(1_007, 40_000)),
        make_document(1_008, "a" * 70_000),
        *[make_document(1_009, generate_prose(1_009))] * 3,
        make_document(1_010, generate_prose(1)),
        make_document(1_010, generate_prose(1_010), source=""),
        make_document(None, generate_prose(1_011)),
        make_document(None, generate_prose(1_009)),
        *[make_document(None, None, None, None)] * 2,
        make_document(2**62, generate_prose(1_012)),
    ]


def table(
    spark: SparkSession, rows: Iterable[dict], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a DataFrame from `rows`, adding a map column and columns that collide with the operators' internal names."""
    conflicting_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return frame(spark, rows, schema).select(
        "*", *conflicting_columns, F.expr("map('k', 1) AS tags")
    )


def count_rows_by(rows: DataFrame | Iterable[dict], *columns: str) -> Counter:
    rows = rows.select(*columns).collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(row[name] for name in columns) for row in rows)


def smallest_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def write_tables(folder: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write the corpus tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "pages": PAGES_SCHEMA,
    }.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)
