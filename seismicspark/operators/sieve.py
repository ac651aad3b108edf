"""Bloom filter pre-filtering: drop most rows that cannot match a large key set, without shuffling them.

The filter is a blocked Bloom filter stored as a table: each key sets three bits of one 64-bit word. Its size is
bounded, so it can always be broadcast. Exceeding its capacity only raises the false positive rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 20

# Gives a false positive rate of about 1%.
_KEYS_PER_WORD = 5
_BLOOM_MATCH_SQL = "{0} = _word AND (~_bits & ({1})) = 0"


def _bloom_word_and_mask_sql(key_count: int, keys: Sequence[str]) -> tuple[str, str]:
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_sql = f"shiftrightunsigned({hash_sql}, 18) % {min(key_count // _KEYS_PER_WORD + 1, MAX_WORDS)}"
    return word_sql, " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, key_count: int, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of `df` whose key is in `keys_df`, plus a few false positives.

    `key_count` is the approximate number of keys in `keys_df`. The key columns must have the same types in both
    DataFrames. Matching is null-safe.
    """
    word_sql, mask_sql = _bloom_word_and_mask_sql(key_count, keys)
    bloom_filter = keys_df.groupBy(F.expr(f"{word_sql} AS _word")).agg(
        F.expr(f"bit_or({mask_sql}) AS _bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        F.expr(_BLOOM_MATCH_SQL.format(word_sql, mask_sql)),
        "left_semi",
    )


def bloom_filter_sql(
    relation: str,
    keys_relation: str,
    key_count: int,
    keys: Sequence[str],
    how: Literal["SEMI", "ANTI"] = "SEMI",
) -> str:
    """Build the SQL equivalent of `bloom_filter_rows` for use in a view. "ANTI" selects the complement."""
    word_sql, mask_sql = _bloom_word_and_mask_sql(key_count, keys)
    filter_sql = f"SELECT {word_sql} AS _word, bit_or({mask_sql}) AS _bits FROM {keys_relation} GROUP BY ALL"
    return f"SELECT /*+ BROADCAST(sieve) */ * FROM {relation} t {how} JOIN ({filter_sql}) sieve ON {_BLOOM_MATCH_SQL.format(word_sql, mask_sql)}"
