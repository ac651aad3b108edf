"""Byte-level BPE encoding with the `tokenizers` library, which is called only on word cache misses."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from seismicspark.llm.files import open_file
from seismicspark.llm.tasks import to_byte_ranges, from_byte_ranges
from seismicspark.llm.word_cache import find_word_starts

_WORDS_PER_CALL = 128


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON definition. Raise `ValueError` unless it is byte-level, lossless and splits at spaces."""
    with open_file(path) as file:
        tokenizer_json = file.read().decode()
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    alters_text = (
        pre_tokenizer.get("add_prefix_space")
        or config["normalizer"]
        or config["truncation"]
        or config["padding"]
    )
    added_tokens_match_spaces = any(
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    )
    if (
        not uses_byte_level_regex
        or alters_text
        or added_tokens_match_spaces
        or config["model"].get("dropout")
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer.")
    return tokenizer_json


class ByteLevelEncoder:
    """Encodes words in batches, using token byte lengths to recover the word boundaries."""

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        self._sizes = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )

    @property
    def id_count(self) -> int:
        return len(self._sizes)

    def encode(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_ranges(words)
        is_chunk_boundary = ~find_word_starts(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        chunks = (
            from_byte_ranges(data, offsets[is_chunk_boundary])
            .cast(pa.large_string())
            .to_pylist()
        )
        encoded = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        token_ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        token_offsets = np.searchsorted(
            np.cumsum(self._sizes[token_ids]), offsets, side="right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), token_ids)
