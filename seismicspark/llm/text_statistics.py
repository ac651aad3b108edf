"""Document-level statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import string
from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from seismicspark.llm.documents import text_or_empty
from seismicspark.llm.tasks import make_sliced_udf

STATISTIC_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"

# Byte classes to count: UTF-8 lead bytes of non-whitespace characters, symbols, and uppercase letters.
_WORD_BYTES = [
    byte for byte in range(256) if not bytes([byte]).isspace() and byte & 0xC0 != 0x80
]
_COUNTED_BYTES = (_WORD_BYTES, SYMBOLS.encode(), string.ascii_uppercase.encode())
_BYTE_CLASSES = np.array(
    [[byte in members for byte in range(256)] for members in _COUNTED_BYTES], np.int64
)


def statistics(text: Column | str = "text") -> Column:
    """Compute text statistics as a struct of longs. All fields are 0 for a null or empty text.

    - `n_words`: words, split on ASCII whitespace. `word_chars`: code points in those words.
    - `n_symbols`: characters in `SYMBOLS`. `n_capitals`: uppercase letters A-Z.
    - `n_lines`: non-blank lines, split on line feeds. `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by any n-gram of `WINDOW_WORDS` words that occurs more than once.
    """

    def text_statistics(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            np.array([_count(text) for text in texts.to_pylist()], np.int64).T,
            STATISTIC_NAMES,
        )

    schema = ", ".join(f"{name} long" for name in STATISTIC_NAMES)
    return make_sliced_udf(text_statistics, schema)(text_or_empty(text).cast("binary"))


def _count(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars, n_symbols, n_capitals = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        n_capitals,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_ngrams() -> zip:
        return zip(*[islice(words, offset, None) for offset in range(WINDOW_WORDS)])

    # Hashing cheaply rules out most n-grams; the remaining candidates are compared exactly in case of collisions.
    hashes = np.fromiter(map(hash, iter_ngrams()), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    candidates = np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist()
    counts = Counter(tuple(words[i : i + WINDOW_WORDS]) for i in candidates)
    starts = [i for i in candidates if counts[tuple(words[i : i + WINDOW_WORDS])] > 1]
    return int(np.minimum(np.diff([*starts, len(words)]), WINDOW_WORDS).sum())
