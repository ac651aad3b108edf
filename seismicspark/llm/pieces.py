"""Column functions for SentencePiece encoding and decoding that match the library's output for BPE models.

Rows are processed independently without a shuffle, so duplicate rows and other columns do not affect the result. Texts
are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from seismicspark.llm.documents import text_or_empty
from seismicspark.llm.piece_model import SPACE_MARKER, PieceDecoder, PieceModel
from seismicspark.llm.prefix_table import PrefixTableEncoder
from seismicspark.llm.tasks import cache_per_worker, make_sliced_udf
from seismicspark.llm.word_cache import WordCache, append_eos_token


def encode(
    model: PieceModel, text: Column | str = "text", add_eos: bool = True
) -> Column:
    """Encode text as token ids, appending the EOS id if `add_eos` is set. Null or empty text yields no other tokens."""
    return make_sliced_udf(_build_encoder(model, add_eos), "array<int>")(
        _normalise_text(model, text)
    )


def decode(model: PieceModel, ids: Column | str = "ids") -> Column:
    """Decode an array of token ids, removing the leading space added by encoding. A null array is treated as empty.

    Control tokens are skipped, and invalid UTF-8 bytes decode to U+FFFD. A null or out-of-vocabulary id fails the job.
    """
    return make_sliced_udf(_build_decoder(model), "string")(ids)


def round_trip(
    model: PieceModel, text: Column | str = "text", add_eos: bool = True
) -> Column:
    """Encode and decode text using one Python worker instead of two. Return an (`ids`, `decoded`) struct."""
    encode_pieces = _build_encoder(model, add_eos)
    decode_pieces = _build_decoder(model)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode_pieces(texts)
        return pa.StructArray.from_arrays([ids, decode_pieces(ids)], ["ids", "decoded"])

    return make_sliced_udf(encode_and_decode, "ids array<int>, decoded string")(
        _normalise_text(model, text)
    )


def _normalise_text(model: PieceModel, text: Column | str) -> Column:
    text = F.replace(text_or_empty(text), F.lit(SPACE_MARKER), F.lit(" "))
    return (
        F.concat_ws(" ", F.lit(""), F.nullif(text, F.lit("")))
        if model.adds_space
        else text
    )


def _build_encoder(model: PieceModel, add_eos: bool) -> Callable[[pa.Array], pa.Array]:
    get_word_cache = cache_per_worker(
        lambda: WordCache(PrefixTableEncoder(model).encode)
    )
    eos_id = model.end_id

    def encode_pieces(texts: pa.Array) -> pa.Array:
        ids = get_word_cache().encode(texts)
        return append_eos_token(ids, eos_id) if add_eos else ids

    return encode_pieces


def _build_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    get_decoder = cache_per_worker(lambda: PieceDecoder(model))

    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        return get_decoder().decode(id_lists)

    return decode_pieces
