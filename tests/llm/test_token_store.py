from __future__ import annotations

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from seismicspark.llm import byte_level, queries, tables, token_store, word_cache
from seismicspark.llm.perfect_hash import PerfectHash
from seismicspark.llm.token_store import TokenStore
from tests.llm.corpus import make_document, edge_case_documents, generate_prose, table
from tests.support import frame, losing_shuffle_output, collect_sorted_rows

END_ID = 50_256
ROWS = [
    *edge_case_documents(),
    *[
        make_document(n if n % 3 else 7, generate_prose(n % 50, n % 20))
        for n in range(300)
    ],
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return tables.resolve_tokenizer_path(tables.BYTE_LEVEL_TOKENIZER)


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def store(spark, tokenizer_file, tmp_path_factory) -> TokenStore:
    path = str(tmp_path_factory.mktemp("tokens") / "with space")
    token_store.write(
        table(spark, ROWS), path, tokenizer_file, END_ID, shards=7, keys_per_part=20
    )
    return TokenStore.open(path)


@pytest.mark.parametrize("count", [0, 1, 2, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=(count, 2), dtype=np.uint64
    )
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert 8 * len(serialized) <= 3.5 * count + 1_000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="must differ"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_word_cache_matches_reference_tokenizer(tokenizer_file, encode, monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 100_000)
    cache = word_cache.WordCache(
        byte_level.ByteLevelEncoder(
            byte_level.read_tokenizer_json(tokenizer_file)
        ).encode
    )
    rng = random.Random(0)
    fragments = [*"    \n\n\t\r\x1c\x85\xa0 　a1.'é漢🙂", "'s", "the", "<|endoftext|>"]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 15))) for _ in range(300)
        ]
        assert cache.encode(pa.array(texts)).to_pylist() == list(map(encode, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        byte_level.read_tokenizer_json(
            tables.resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_all_rows_round_trip_and_shards_are_sorted_by_doc_id(spark, store, encode):
    fetched_rows = sorted(
        store.fetch(store.keys(spark)).collect(), key=lambda row: row.start
    )
    assert Counter((row.doc_id, *row.ids) for row in fetched_rows) == Counter(
        (row["doc_id"], *encode(row["text"]), END_ID) for row in ROWS
    )
    doc_id_counts = sorted(
        Counter(row["doc_id"] for row in ROWS).items(),
        key=lambda item: (item[0] is None, item[0]),
    )
    assert [(row.doc_id, row.copy) for row in fetched_rows] == [
        (key, n) for key, count in doc_id_counts for n in range(count)
    ]

    stored_tokens = np.concatenate(
        [np.fromfile(file, "<u2") for file in sorted(Path(store.path).glob("shard-*"))]
    )
    assert stored_tokens.tolist() == [
        token_id for row in fetched_rows for token_id in row.ids
    ]
    assert all(
        stored_tokens[row.start : row.start + row.n_tokens].tolist() == row.ids
        for row in fetched_rows
    )


def test_get_reads_single_document_without_spark(store, encode):
    assert store.get(1_003).tolist() == [*encode("one"), END_ID]
    assert store.get(-5).tolist() == [END_ID]
    assert store.get(None, copy=3) is not None and store.get(None, copy=4) is None
    assert all(store.get(unknown_id) is None for unknown_id in range(5_000, 5_300))


def test_fetch_deduplicates_keys_and_skips_unknown_keys(spark, store, encode):
    lookup_keys = [
        {"doc_id": doc_id, "copy": 0} for doc_id in (1, 1, 5, 1_003, 3, 9_999)
    ] + [{"doc_id": 2}]
    fetched_df = store.fetch(frame(spark, lookup_keys, "doc_id int, copy int"))
    texts = {1: generate_prose(1, 1), 5: generate_prose(5, 5), 1_003: "one"}
    assert collect_sorted_rows(fetched_df, "doc_id", "ids") == [
        (key, [*encode(text), END_ID]) for key, text in texts.items()
    ]


def test_write_refuses_to_overwrite_existing_store(spark, store, tokenizer_file):
    with pytest.raises(FileExistsError):
        token_store.write(table(spark, []), store.path, tokenizer_file, END_ID)


def test_large_token_ids_are_stored_in_four_bytes(spark, tokenizer_file, tmp_path):
    store = token_store.write(
        table(spark, [make_document(1, "")]),
        str(tmp_path),
        tokenizer_file,
        end_id=70_000,
    )
    assert store.get(1).tolist() == [70_000]


def test_round_trip_query_matches_reference_tokenizer_under_executor_loss(
    spark, small_data, encode
):
    expected, offset = [], 0
    for row in (
        pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        token_ids = np.array([*encode(row["text"]), 0], "<u4")
        expected.append((row["doc_id"], offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    with losing_shuffle_output(spark, times=6):
        assert (
            collect_sorted_rows(queries.token_store_round_trip(spark, small_data))
            == expected
        )
