from __future__ import annotations

import re
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from seismicspark import session
from seismicspark.operators.upsert import InvalidKeysError, upsert
from seismicspark.sources import tables
from seismicspark.sources.tables import StoredTable
from tests.support import get_executed_plan, frame, collect_sorted_rows

SCHEMA = "net string, code string, value int"


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "table"), SCHEMA, ["net", "code"])


def make_batch(spark, *rows):
    return frame(
        spark, [dict(zip(["net", "code", "value"], row)) for row in rows], SCHEMA
    )


def test_new_table_is_empty_and_creation_is_idempotent(table):
    assert not table.exists() and table.read().columns == ["net", "code", "value"]
    table.create_if_absent()
    table.create_if_absent()
    assert table.version() == 1 and table.read().isEmpty()


def test_upsert_inserts_and_overwrites_whole_rows(spark, table):
    upsert(table, make_batch(spark, ("a-b", "c", 1), ("a", "x", 2)))
    changes_df = make_batch(spark, ("a", "b-c", 3), ("a", "x", None))
    for batch_df in (changes_df, changes_df, make_batch(spark)):
        assert upsert(table, batch_df) == batch_df.count()
        assert collect_sorted_rows(table.read()) == [
            ("a", "b-c", 3),
            ("a", "x", None),
            ("a-b", "c", 1),
        ]


@pytest.mark.parametrize("bad_row", [("a", None, 2), ("a", "x", 1)])
def test_upsert_rejects_null_or_duplicate_keys(spark, table, bad_row):
    with pytest.raises(InvalidKeysError):
        upsert(table, make_batch(spark, ("a", "x", 1), bad_row))
    assert not table.exists()


def test_merge_replaces_or_deletes_all_rows_for_key(spark, table):
    table.overwrite(
        make_batch(
            spark,
            ("a", None, 1),
            ("a", None, 2),
            ("b", "x", 3),
            ("c", "x", 4),
            ("c", "x", 4),
        )
    )
    table.merge(
        make_batch(spark, ("a", None, 5)),
        cleared=make_batch(spark, ("b", "x"), ("a", None)),
    )
    assert collect_sorted_rows(table.read()) == [
        ("a", None, 5),
        ("c", "x", 4),
        ("c", "x", 4),
    ]


@pytest.mark.parametrize("write", [StoredTable.overwrite, StoredTable.merge])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table, write):
    table.overwrite(make_batch(spark, ("a", "0", 1)))
    batch_df = spark.range(0, 4, 1, 4).selectExpr(
        "'a' AS net", "string(id) AS code", "7 AS value"
    )
    with pytest.raises(SparkRuntimeException):
        write(table, batch_df.filter("code < '3' OR raise_error('lost') IS NULL"))
    assert (table.version(), collect_sorted_rows(table.read())) == (1, [("a", "0", 1)])
    write(table, batch_df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(batch_df)


def test_patch_compaction_does_not_affect_existing_readers(spark, table):
    table = replace(table, max_patches=2, name="folded_table")
    readers = []
    for value in range(6):
        table.merge(make_batch(spark, ("a", "x", value), ("a", str(value), value)))
        readers.append(table.read())
        assert collect_sorted_rows(spark.table("folded_table")) == collect_sorted_rows(
            table.read()
        )
    assert [reader.count() for reader in readers] == [2, 3, 4, 5, 6, 7]
    assert [
        int(Path(folder).name.partition("-")[0])
        for folder in table.superseded_folders()
    ] == [1, 2, 3, 4]


def test_small_patches_are_compacted_without_rewriting_large_snapshot(spark, table):
    table = replace(table, max_patches=2)
    table.overwrite(
        spark.range(20_000).selectExpr(
            "'a' AS net", "string(id) AS code", "hash(id) AS value"
        )
    )
    table.merge(
        make_batch(spark, ("a", "1", 1), ("a", "2", 1)),
        cleared=make_batch(spark, ("a", "0")),
    )
    for value in (2, 3, 4):
        table.merge(make_batch(spark, ("a", "2", value)))
    assert collect_sorted_rows(table.read().filter("int(code) < 3")) == [
        ("a", "1", 1),
        ("a", "2", 4),
    ]
    assert table.read().count() == 19_999
    assert [Path(folder).name.lstrip("0") for folder in table.superseded_folders()] == [
        "2-patch",
        "3-patch",
        "4-patch",
    ]


def test_external_base_table_is_not_copied_or_modified(spark, table, tmp_path):
    external_path = str(tmp_path / "original")
    make_batch(spark, ("a", "x", 1), ("b", "x", 2)).write.parquet(external_path)
    table = replace(table, adopted=external_path)
    table.merge(make_batch(spark, ("b", "x", 3)))
    assert collect_sorted_rows(table.read(), "value") == [(1,), (3,)]
    assert collect_sorted_rows(spark.read.parquet(external_path), "value") == [
        (1,),
        (2,),
    ]
    assert spark.read.parquet(f"{table.path}/*").count() == 1


def _shuffles_snapshot(df) -> bool:
    """Return whether the executed plan has an Exchange above its first FileScan, which reads the snapshot."""
    return "Exchange" in get_executed_plan(df).partition("FileScan")[0]


@pytest.mark.parametrize("broadcast_bytes", [0, tables.BROADCAST_PATCH_BYTES])
def test_read_does_not_shuffle_snapshot(spark, table, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(tables, "BROADCAST_PATCH_BYTES", broadcast_bytes)
    table = replace(table, name="unshuffled_table")
    table.overwrite(
        make_batch(
            spark,
            *[(None, None, n) for n in range(50)],
            ("a", None, 1),
            (None, "a", 1),
            ("b", "x", 1),
        )
    )
    table.merge(make_batch(spark, ("b", "x", 2)))
    table.merge(make_batch(spark, ("a", None, 3), (None, None, 3)))
    with session.setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        for df in (table.read(), spark.table(table.name)):
            assert not _shuffles_snapshot(df)
            assert collect_sorted_rows(df) == [
                (None, None, 3),
                (None, "a", 1),
                ("a", None, 3),
                ("b", "x", 2),
            ]


@pytest.mark.usefixtures("as_if_huge")
def test_reads_prune_month_partitions_and_buckets(spark, table):
    table = replace(table, dated_by="date_from_unix_date(value)")
    table.overwrite(
        make_batch(
            spark, *[("a", str(day), day) for day in range(-10, 50)], (None, None, None)
        )
    )
    table.organise()
    table.merge(make_batch(spark, ("a", "40", 0), ("a", "1", 41)))
    # Simulate a new session with a non-persistent catalog.
    for name in [
        entry.name for entry in spark.catalog.listTables("default", "snapshot_*")
    ]:
        spark.sql(f"DROP TABLE {name}")

    by_day_df = table.read_days([-1, 40, 41])
    assert collect_sorted_rows(by_day_df, "code") == [("-1",), ("1",), ("41",)]
    assert re.search(
        r"PartitionFilters: \[_month#\d+ IN \(-1,1\)", get_executed_plan(by_day_df)
    )
    with session.setting(
        spark, "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false"
    ):
        assert "SelectedBucketsCount: 1 out of" in get_executed_plan(
            table.read_keys(make_batch(spark, ("a", "7")), 1)
        )
    for key_count in (3, 10**6):
        by_key_df = table.read_keys(
            make_batch(spark, ("a", "7"), ("a", "40"), (None, None)), key_count
        )
        assert collect_sorted_rows(by_key_df, "code", "value") == [
            (None, None),
            ("40", 0),
            ("7", 7),
        ]


def test_retention_deletes_only_folders_written_by_current_application(spark, table):
    table = replace(table, max_patches=3, retention=timedelta(0))
    existing_snapshot_path = f"{table.path}/0000000001-snapshot"
    make_batch(spark, ("a", "x", 0)).write.parquet(existing_snapshot_path)
    for value in range(50):
        table.merge(make_batch(spark, ("a", "x", value)))
        assert len(list(Path(table.path).iterdir())) <= 5
    assert collect_sorted_rows(table.read()) == [
        ("a", "x", 49)
    ] and table.superseded_folders() == [existing_snapshot_path]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = session.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(session.CHECKPOINT_DIR) in file for file in files
    )


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_DIR", "spark.seismicspark.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        session.create_scratch_folder(spark, "step")
