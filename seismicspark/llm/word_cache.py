"""Cache token ids per distinct word. Only valid for tokenizers whose tokens never span a word and the next space."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seismicspark.llm.tasks import to_byte_ranges, from_byte_ranges

CACHE_BYTES = 16 << 20

# The last two UTF-8 bytes of each non-ASCII whitespace character, as an integer. The highest such character is U+3000.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking each space in UTF-8 `data` that is not preceded by whitespace."""
    space_offsets = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_bytes = data[space_offsets - 1]
    follows_whitespace = (prev_bytes <= ord(" ")) | np.isin(
        data[space_offsets - 2].astype(np.uint16) << 8 | prev_bytes,
        _MULTIBYTE_SPACE_SUFFIXES,
    )
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[space_offsets[~follows_whitespace]] = True
    return is_word_start


class WordCache:
    """Tokenizes texts, calling `encode_words` (an array of words to lists of token ids) only for cache misses.

    Entries are never evicted, since the most frequent words are likely to be among the first seen.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = to_byte_ranges(texts)
        is_word_start = find_word_starts(data)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)

        dict_encoded = from_byte_ranges(data, word_offsets).dictionary_encode()
        ids_per_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(first_word_indices), ids_per_word.values
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct `words`. As the smaller side, they are hashed and probed with the cache."""
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        ids = self._ids
        miss_indices = np.flatnonzero(cache_indices < 0)
        if len(miss_indices):
            cache_indices[miss_indices] = len(ids) + np.arange(len(miss_indices))
            new_words = words.take(miss_indices)
            ids = pa.concat_arrays([ids, self._encode_words(new_words)])
            if self._words.nbytes + new_words.nbytes + ids.nbytes <= CACHE_BYTES:
                self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)


def append_eos_token(id_lists: pa.ListArray, end_id: int) -> pa.ListArray:
    """Append `end_id` to each list."""
    offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
    ids = np.insert(id_lists.flatten().to_numpy(), offsets[1:], end_id)
    return pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets), dtype=np.int32), ids
    )
