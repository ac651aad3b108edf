"""Test that bulk changes neither rewrite the table nor shuffle its unchanged rows."""

from __future__ import annotations

from pathlib import Path

import pytest

from seismicspark.operators.sieve import bloom_filter_rows
from seismicspark.sources import tables
from seismicspark.sources.tables import StoredTable
from tests.support import collect_sorted_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(-double(id), -20) AS k")
    keys_df = df.filter("k IS NULL OR k % 20 = 0").selectExpr("k + 0D AS k")
    filtered_rows = set(
        collect_sorted_rows(bloom_filter_rows(df, keys_df, 1_000, ["k"]))
    )
    assert (
        set(collect_sorted_rows(keys_df)) <= filtered_rows
        and len(filtered_rows) < 1_600
    )


@pytest.mark.usefixtures("as_if_huge")
def test_compaction_is_deferred_until_changes_are_small(spark, tmp_path):
    def make_df(start: int, end: int, day: int):
        return spark.range(start, end).selectExpr(
            "nullif(string(id), '0') AS id", f"{day} AS day"
        )

    table = StoredTable(
        spark,
        str(tmp_path),
        "id string, day int",
        ["id"],
        "bulk",
        dated_by="date_from_unix_date(day)",
    )
    bulk_size = tables.BULK_ROWS
    table.overwrite(make_df(0, 2 * bulk_size, 1))
    table.organise(bulk_size)
    table.merge(make_df(-5, bulk_size, 2), cleared=make_df(bulk_size, bulk_size + 5, 0))
    assert not list(Path(table.path).glob("*-snapshot-*"))
    expected = collect_sorted_rows(
        make_df(-5, bulk_size, 2).union(make_df(bulk_size + 5, 2 * bulk_size, 1))
    )
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table.name))
        == expected
    )
    assert collect_sorted_rows(
        table.read_keys(make_df(-50, 50, 0), 100)
    ) == collect_sorted_rows(make_df(-5, 50, 2))
    assert collect_sorted_rows(
        table.read_days([2], without=make_df(-50, 50, 0), count=100)
    ) == collect_sorted_rows(make_df(50, bulk_size, 2))

    table.merge(make_df(1, 2, 2))
    assert (
        list(Path(table.path).glob("*-snapshot-*"))
        and collect_sorted_rows(table.read()) == expected
    )
