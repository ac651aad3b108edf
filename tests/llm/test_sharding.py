from __future__ import annotations

import re
import zlib

import pyarrow.parquet as pq
import pytest

from seismicspark.llm import queries, sharding
from tests.llm.corpus import (
    make_document,
    edge_case_documents,
    table,
    count_rows_by,
    write_tables,
)
from tests.support import get_executed_plan, collect_sorted_rows

SOURCES = ["hot"] * 500 + ["warm"] * 211 + [None] * 80 + ["rare"] * 9
ROWS = [
    *edge_case_documents(),
    *[
        make_document(n if n % 3 else 0, f"text {n % 2}", source)
        for n, source in enumerate(SOURCES)
    ],
]


def test_shards_are_balanced_and_stratified_with_contiguous_slots(spark, as_if_huge):
    docs_df = table(spark, ROWS)
    sharded_df = sharding.assign_shards(docs_df.selectExpr("*", "'old' AS Shard"), 7)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(sharded_df))
    sharded_rows = sharded_df.collect()
    columns = ["doc_id", "text", "lang", "source"]
    assert count_rows_by(sharded_rows, *columns) == count_rows_by(ROWS, *columns)

    for shard in range(7):
        rows = [row for row in sharded_rows if row.shard == shard]
        assert (
            sorted(row.slot for row in rows) == list(range(len(rows)))
            and abs(len(rows) - len(ROWS) / 7) < 1
        )
        for source, count in count_rows_by(ROWS, "source").items():
            assert abs(count_rows_by(rows, "source")[source] - count / 7) <= 2


def test_assignments_depend_on_seed_but_not_input_order(spark):
    def collect_assignments(rows, seed):
        return collect_sorted_rows(
            sharding.assign_shards(table(spark, rows), 3, seed=seed),
            "shard",
            "slot",
            "doc_id",
            "text",
        )

    assert (
        collect_assignments(ROWS, 1)
        == collect_assignments(reversed(ROWS), 1)
        != collect_assignments(ROWS, 2)
    )


def test_written_shards_are_in_slot_order(spark, as_if_huge, tmp_path):
    sharding.write_shards(
        sharding.assign_shards(table(spark, ROWS), 2), str(tmp_path / "shards")
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert (
            len(files) > 1
            and slots == list(range(len(slots)))
            and abs(len(slots) - len(ROWS) / 2) < 1
        )


def test_shard_assignments_with_fewer_rows_than_shards(spark, tmp_path):
    result_df = queries.shard_assignments(
        spark,
        write_tables(
            tmp_path, documents=[make_document(1, "né"), make_document(2, None)]
        ),
    )
    expected = [(1, 4, zlib.crc32("né".encode()), 0), (2, 1, 0, 0)]
    assert (
        collect_sorted_rows(result_df, "doc_id", "size", "text_crc32", "slot")
        == expected
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one"):
        sharding.assign_shards(table(spark, []), 0)
