"""Tests that compare encoding and decoding with the sentencepiece library and a naive BPE implementation."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from seismicspark.llm import pieces, prefix_table, queries, tables
from seismicspark.llm.piece_model import PieceType, PieceDecoder, PieceModel
from tests.llm.corpus import make_document, edge_case_documents, table, count_rows_by


@pytest.fixture(scope="module")
def model_file() -> str:
    return tables.resolve_tokenizer_path(tables.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_file) -> PieceModel:
    return PieceModel.read(model_file)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


def test_edge_case_and_random_texts_match_sentencepiece(spark, model, library):
    rng = random.Random(0)
    fragments = [
        *rng.sample(model.pieces, 3_000),
        *[" ", "  ", "\n", "▁", "a", "=", "　", "🙂", "é"] * 200,
    ]
    texts = [row["text"] for row in edge_case_documents()]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3_000)
    ]
    texts += [
        f"{prefix}{char * length}{suffix}"
        for length in range(70)
        for char in " -a"
        for prefix, suffix in ["xy", "  "]
    ]
    docs_df = table(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    encoded_df = docs_df.select("text", pieces.encode(model).alias("ids"))
    for text, ids, decoded in encoded_df.withColumn(
        "decoded", pieces.decode(model)
    ).collect():
        assert ids == library.encode(text or "", add_eos=True), text
        assert decoded == library.decode(ids) == (text or "").replace("▁", " ")


def test_decoding_arbitrary_ids_matches_sentencepiece(model, library):
    rng = random.Random(1)
    space_ids = [library.piece_to_id(piece) for piece in ("▁", "▁▁", "▁a", "<0x20>")]
    byte_ids = model.byte_ids()[[*"€🙂é".encode(), 0xFF, 0xED, 0xA0]].tolist()
    candidate_ids = [0, 1, 2, *space_ids, *byte_ids, *rng.sample(range(32_000), 5)]
    id_lists = [rng.choices(candidate_ids, k=rng.randint(0, 6)) for _ in range(20_000)]
    decoded = (
        PieceDecoder(model).decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    )
    for ids, text in zip(id_lists, decoded, strict=True):
        assert text == library.decode(ids), ids


def test_decode_returns_empty_string_for_null_and_rejects_out_of_range_ids(
    spark, model
):
    assert (
        spark.sql("SELECT CAST(NULL AS array<int>) AS ids")
        .select(pieces.decode(model))
        .first()[0]
        == ""
    )
    with pytest.raises(PythonException, match="between 0 and 31999"):
        spark.sql("SELECT array(32000) AS ids").select(pieces.decode(model)).first()


@pytest.mark.parametrize("seed", range(20))
def test_prefix_table_matches_naive_bpe_with_tied_and_unordered_scores(seed):
    rng = random.Random(seed)
    multi_char_pieces = [
        "".join(letters)
        for length in (2, 3, 4, 5)
        for letters in product("ab", repeat=length)
    ]
    scores = {
        piece: -rng.randint(1, 6)
        for piece in ["a", "b", *rng.sample(multi_char_pieces, 35)]
    }
    vocab = ["<unk>", *[f"<0x{byte:02X}>" for byte in range(256)], *scores]
    piece_types = [
        PieceType.UNKNOWN,
        *[PieceType.BYTE] * 256,
        *[PieceType.NORMAL] * len(scores),
    ]
    synthetic_model = PieceModel(
        vocab, [scores.get(piece, 0) for piece in vocab], piece_types, False, 0, "?"
    )

    def encode_naive_bpe(word: str) -> list[str]:
        symbols = list(word)
        while merge_candidates := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            _, i = min(merge_candidates)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    words = [
        "".join(rng.choices("ab", k=rng.randint(1, 25)))
        for _ in range(10 * prefix_table.LONE_WORDS)
    ]
    id_lists = (
        prefix_table.PrefixTableEncoder(synthetic_model)
        .encode(pa.array(words))
        .to_pylist()
    )
    assert [[vocab[token_id] for token_id in ids] for ids in id_lists] == list(
        map(encode_naive_bpe, words)
    )


def test_rejects_non_bpe_model(model_file, tmp_path):
    # Patch a copy of the real model file, changing the trainer's model type from 2 (BPE) to 1 (unigram).
    patched_bytes = (
        Path(model_file)
        .read_bytes()
        .replace(b"\x18\x02 \x80\xfa\x01", b"\x18\x01 \x80\xfa\x01")
    )
    (tmp_path / "unigram.model").write_bytes(patched_bytes)
    with pytest.raises(ValueError, match="not of the merge type"):
        PieceModel.read(str(tmp_path / "unigram.model"))


def test_round_trip_query_matches_sentencepiece(spark, small_data, library):
    def build_expected_row(doc_id: int, text: str, **_) -> tuple:
        ids = library.encode(text, add_eos=True)
        hash_inputs = (" ".join(map(str, ids)), library.decode(ids))
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs],
        )

    result_df = queries.piece_round_trip(spark, small_data)
    rows = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    assert count_rows_by(result_df, *result_df.columns) == Counter(
        build_expected_row(**row) for row in rows
    )
