"""Column expressions for parsing and matching the feed's string fields."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks the end of a JSON string. Generated randomly per process so that input data cannot spoof it.
END_SENTINEL = uuid.uuid4().hex


def extract_region(place_col: str = "place") -> Column:
    """Return the last comma-separated part of a place, trimmed, or null if it is empty."""
    return F.expr(f"nullif(trim(substring_index({place_col}, ',', -1)), '')")


def filter_events_with_region(events: DataFrame) -> DataFrame:
    """Add a `region` column extracted from `place` and drop events where it is null."""
    return events.withColumn("region", extract_region()).filter("region IS NOT NULL")


def split_distinct_items(text_col: Column | str) -> Column:
    """Split a comma-separated string such as ",a,b," into distinct, trimmed, non-empty items."""
    items = F.split(F.trim(F.coalesce(text_col, F.lit(""))), " *, *")
    return F.array_distinct(F.array_remove(items, ""))


def isin_ignore_case(text_col: str, *values: str) -> Column:
    """Check whether `text_col` equals any of `values`, ignoring case."""
    return F.col(text_col).rlike(rf"(?i)\A(?:{'|'.join(map(re.escape, values))})\z")


def parse_strict_json_sql(json_col: str) -> str:
    """Return SQL that parses `json_col` as a variant, yielding null unless the entire string is one valid JSON value.

    Spark's JSON parsers ignore trailing content after the first value. Wrapping the input in a two-element array
    that ends with a sentinel forces them to consume the whole string.
    """
    wrapped_sql = f"""try_parse_json('[' || {json_col} || ',"{END_SENTINEL}"]')"""
    return f"if(try_variant_get({wrapped_sql}, '$[1]', 'string') = '{END_SENTINEL}', try_variant_get({wrapped_sql}, '$[0]'), NULL)"
