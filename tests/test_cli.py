from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from seismicspark.cli import main
from tests.support import response, write_data_dir


@pytest.mark.usefixtures("spark")
def test_refresh_exits_nonzero_on_failed_fetch(tmp_path):
    data_dir = write_data_dir(tmp_path, feed_responses=[response(1, None, status=503)])
    table_args = ["--raw", f"{data_dir}/raw", "--warehouse", f"{data_dir}/warehouse"]
    assert (
        main(
            [
                "refresh",
                "--responses",
                f"{data_dir}/feed_responses.parquet",
                *table_args,
            ]
        )
        == 1
    )


@pytest.mark.usefixtures("spark")
def test_replicate_aborts_on_missing_source_table(tmp_path):
    with pytest.raises(SystemExit, match="no table"):
        main(
            ["replicate", "--raw", str(tmp_path / "typo"), "--warehouse", str(tmp_path)]
        )


def test_query_writes_parquet_output(spark, small_data, tmp_path):
    assert (
        main(
            [
                "query",
                "top_regions",
                "--data",
                small_data,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns[:2] == [
        "region_rank",
        "region",
    ]
