from __future__ import annotations

import math
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from seismicspark.functions.coordinates import grid_cell_columns, with_position
from seismicspark.functions.keys import location_key, source_key
from seismicspark.functions.measures import risk_index
from seismicspark.functions.sphere import PROBE_COLUMNS, distance_km, point_columns
from seismicspark.functions.text import (
    isin_ignore_case,
    split_distinct_items,
    extract_region,
)
from seismicspark.functions.times import epoch_ms, utc_date, utc_time
from tests.support import frame, haversine_km

NULL_COORDINATES = (None, None, None)
COORDINATE_PARSING_CASES = {
    "[1.5, -2, 1e1]": (1.5, -2.0, 10.0),
    " [\n1,\t2 , 5E-05 ] ": (1.0, 2.0, 0.00005),
    "[1, 2, 3, 4, 5, 6]": (1.0, 2.0, 3.0),
    "[1, 2]": (1.0, 2.0, None),
    "[1, null, 3]": (1.0, None, 3.0),
    '["1", true, 3]': (None, None, 3.0),
    '[[1], {"a": 2}, 0.30000000000000004]': (None, None, 0.30000000000000004),
    "[]": NULL_COORDINATES,
    "": NULL_COORDINATES,
    None: NULL_COORDINATES,
    "[1, 2": NULL_COORDINATES,
    "[1, 2, 3] 4": NULL_COORDINATES,
    "[1, 2, 3]]": NULL_COORDINATES,
    "[1, 2, 3], [4]": NULL_COORDINATES,
    '[1,2,3],"end"': NULL_COORDINATES,
    "[1, 2, 3,]": NULL_COORDINATES,
    "[01, 2, 3]": NULL_COORDINATES,
    "[NaN, 2, 3]": NULL_COORDINATES,
    "[1d, 2, 3]": NULL_COORDINATES,
    '{"0": 1}': NULL_COORDINATES,
    '"[1, 2, 3]"': NULL_COORDINATES,
}


def test_with_position_parses_only_numbers_in_valid_json_arrays(spark):
    df = frame(
        spark,
        [{"coordinates": text} for text in COORDINATE_PARSING_CASES],
        "coordinates string",
    )
    assert {
        text: tuple(position) for text, *position in with_position(df).collect()
    } == COORDINATE_PARSING_CASES


def test_with_position_normalizes_negative_zero(spark):
    row = with_position(
        frame(spark, [{"coordinates": "[-0.0, -0, 0]"}], "coordinates string")
    ).first()
    assert [math.copysign(1, value) for value in row[1:]] == [1, 1, 1]


def test_source_keys_do_not_collide(spark):
    pairs = [
        ("a-b", "c"),
        ("a", "b-c"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "-"),
        ("1:a", ""),
        (None, None),
    ]
    sources_df = frame(
        spark,
        [{"net": net, "code": code} for net, code in pairs],
        "net string, code string",
    )
    assert sources_df.select(source_key()).dropna().distinct().count() == len(pairs)


def test_location_key_ignores_sign_of_zero(spark):
    locations = [
        {"latitude": 0.0},
        {"latitude": -0.0},
        {"longitude": 0.0},
        {"latitude": 1e-300},
    ]
    keys = (
        frame(spark, locations, "latitude double, longitude double, depth double")
        .select(location_key())
        .collect()
    )
    assert keys[0] == keys[1]
    assert len(set(keys)) == 3


def test_risk_index_matches_decimal_half_up_rounding(spark):
    df = spark.range(40_000).selectExpr(
        "(id % 2000 - 500) / 200 AS mag", "int(id / 37) - 5 AS sig"
    )
    for mag, sig, risk in df.withColumn("risk", risk_index()).collect():
        assert risk == float(
            (Decimal(repr(mag)) * sig / 1000).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        )


def test_risk_index_handles_extreme_magnitude(spark):
    df = frame(spark, [{"mag": 1e200, "sig": 1000}, {"mag": 2.0}])
    assert [row[0] for row in df.select(risk_index()).collect()] == [
        pytest.approx(1e200),
        None,
    ]


def test_timestamps_are_utc_with_millisecond_precision(spark):
    df = frame(spark, [{"time": -1}, {"time": 1325203200123}]).select(
        utc_time("time"), utc_date("time")
    )
    assert list(map(tuple, df.collect())) == [
        (datetime(1969, 12, 31, 23, 59, 59, 999000), date(1969, 12, 31)),
        (datetime(2011, 12, 30, 0, 0, 0, 123000), date(2011, 12, 30)),
    ]


def test_epoch_ms_converts_timezone_aware_datetime_to_utc():
    aware_datetime = datetime(1970, 1, 2, 2, tzinfo=timezone(timedelta(hours=2)))
    assert (
        epoch_ms(aware_datetime)
        == epoch_ms(datetime(1970, 1, 2, tzinfo=UTC))
        == 86_400_000
    )
    assert epoch_ms(date(1970, 1, 2)) == 86_400_000


def test_text_functions_trim_only_spaces(spark):
    places_df = frame(
        spark,
        [
            {"place": text}
            for text in (", a ,\tb,a, Gulf  ", "REVIEWED", "reviewed\n", " , ", None)
        ],
    )
    result_df = places_df.select(
        extract_region(),
        split_distinct_items("place"),
        isin_ignore_case("place", "reviewed"),
    )
    assert list(map(tuple, result_df.collect())) == [
        ("Gulf ", ["a", "\tb", "Gulf "], False),
        ("REVIEWED", ["REVIEWED"], True),
        ("reviewed\n", ["reviewed\n"], False),
        (None, [], False),
        (None, [], None),
    ]


def test_grid_cells_at_poles_and_antimeridian(spark):
    boundary_df = spark.sql(
        "SELECT * FROM VALUES (90D, 180D), (-90D, -180D), (-0.1D, 179.9D) AS t(latitude, longitude)"
    )
    assert list(map(tuple, boundary_df.select(*grid_cell_columns(0.5)).collect())) == [
        (179, -360),
        (-180, -360),
        (-1, 359),
    ]


@pytest.mark.parametrize(
    "ends",
    [
        (0, 179.9, 0, -179.9),
        (90, 10, 90, -170),
        (89.9, 0, 89.9, 180),
        (10, 20, -10, -160),
    ],
)
def test_distance_is_great_circle(spark, ends):
    lat_a, lon_a, lat_b, lon_b = (f"{degrees}D" for degrees in ends)
    points_df = spark.range(1).select(
        *point_columns(PROBE_COLUMNS, lat_a, lon_a),
        *point_columns(latitude=lat_b, longitude=lon_b),
    )
    assert points_df.select(distance_km()).first()[0] == pytest.approx(
        haversine_km(*ends), abs=1e-3
    )
