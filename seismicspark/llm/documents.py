"""Column expressions for document tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace. Return 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def null_safe_key(column_name: str) -> Column:
    """Build a null-safe equi-join key from a column. The key sorts by code point, nulls last."""
    return F.coalesce(
        F.concat(F.lit("0"), F.col(column_name).cast("string")), F.lit("1")
    )


def id_sort_key(tie_break: Column | str) -> Column:
    """Build a (`missing`, `doc_id`, `tie_break`) sort key that orders by ascending id, nulls last."""
    tie_break = F.col(tie_break) if isinstance(tie_break, str) else tie_break
    return F.struct(
        F.isnull("doc_id").alias("missing"), "doc_id", tie_break.alias("tie_break")
    )


def row_hash(dtypes: list[tuple[str, str]]) -> Column:
    """Hash the columns in `dtypes` (in `DataFrame.dtypes` format). The hash also reflects which columns are null."""

    def to_hashable(name: str, dtype: str) -> Column:
        column = F.col("`" + name.replace("`", "``") + "`")
        return (
            F.to_json(F.array(column))
            if "map<" in dtype or "variant" in dtype
            else column
        )

    return F.xxhash64(*[F.xxhash64(to_hashable(name, dtype)) for name, dtype in dtypes])
