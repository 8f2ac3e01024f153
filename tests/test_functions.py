import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cartlake.functions.geo import EARTH_RADIUS_KM, great_circle_km
from cartlake.functions.money import to_cents, prorate_floor
from cartlake.functions.times import (
    days_between,
    format_time,
    truncate_to_hour,
    add_hours,
    truncate_to_month,
    parse_time,
    seconds_between,
    to_whole_seconds,
)


def evaluate(spark, expression, schema, rows):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_valid_timestamps_are_normalized_without_rounding_or_timezone_shift(spark):
    expected = {
        "2020-01-01": "2020-01-01 00:00:00",
        "  2020-01-01T10:00:00.999 ": "2020-01-01 10:00:00",
        "2020-12-31 23:59:59.99999999999": "2020-12-31 23:59:59",
        "2024-02-29 01:02:03": "2024-02-29 01:02:03",
        "2023-09-03 00:30:00": "2023-09-03 00:30:00",
        "0001-01-01": "0001-01-01 00:00:00",
    }
    rows = [(text,) for text in expected]
    assert evaluate(spark, format_time(parse_time("t")), "t string", rows) == list(
        expected.values()
    )


def test_invalid_timestamps_parse_to_null(spark):
    inputs = [
        None,
        "",
        "unknown",
        "now",
        "2020",
        "2020-1-1",
        "31/12/2023 10:00",
        "0000-00-00 00:00:00",
        "2023-02-29",
    ]
    inputs += [
        f"2020-01-01{suffix}"
        for suffix in (
            " 24:00:00",
            " 23:59:60",
            " 10:00",
            " 10:00:00Z",
            " 10:00:00.",
            "\n",
        )
    ]
    assert set(
        evaluate(spark, parse_time("t"), "t string", [(text,) for text in inputs])
    ) == {None}


def test_strict_parsing_accepts_null_but_rejects_invalid_timestamps(spark):
    strict_expr = parse_time("t", strict=True)
    assert evaluate(spark, strict_expr, "t string", [(None,), ("2020-01-01",)]) == [
        None,
        datetime(2020, 1, 1),
    ]
    with pytest.raises(Exception, match="unreadable time: nope"):
        evaluate(spark, strict_expr, "t string", [("nope",)])


def test_days_between_counts_calendar_days(spark):
    rows = [
        ("2020-01-01 23:59:00", "2020-01-02 00:01:00"),
        ("2020-01-01 00:01:00", "2020-01-01 23:59:00"),
        ("2020-01-02", "2020-01-01 23:59:00"),
        ("2020-01-01", None),
    ]
    days = days_between(parse_time("b"), parse_time("a"))
    assert evaluate(spark, days, "a string, b string", rows) == [1, 0, -1, None]


def test_time_arithmetic_ignores_dst_gap_in_session_timezone(spark):
    before_gap = parse_time(lit("2023-09-02 23:30:00.9"))
    in_gap = parse_time(lit("2023-09-03 00:30:00.1"))
    result_df = spark.range(1).select(
        truncate_to_hour(in_gap),
        truncate_to_month(in_gap),
        add_hours(before_gap, 1),
        seconds_between(in_gap, before_gap),
        to_whole_seconds(in_gap) - to_whole_seconds(before_gap),
    )
    one_hour_later = datetime(2023, 9, 3, 0, 30, 0, 900000)
    assert result_df.first() == (
        datetime(2023, 9, 3),
        date(2023, 9, 1),
        one_hour_later,
        3599,
        3600,
    )


def test_to_cents_is_exact_despite_floating_point_error(spark):
    rows = [(0.29,), (1.15,), (-19.99,), (None,), (90_000_000_000.07,)]
    assert evaluate(spark, to_cents("a"), "a double", rows) == [
        29,
        115,
        -1999,
        0,
        9_000_000_000_007,
    ]


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(-(2**62), 2**62), st.integers(0, 2**61), st.integers(1, 2**61)
        ),
        min_size=20,
    )
)
def test_prorate_floor_matches_exact_integer_arithmetic(spark, cases):
    rows = [(total, part, part + rest) for total, part, rest in cases]
    share = prorate_floor(col("t"), col("p"), col("w"))
    assert evaluate(spark, share, "t long, p long, w long", rows) == [
        t * p // w for t, p, w in rows
    ]


def test_great_circle_distances(spark):
    rows = [
        (-23.5, -46.6, -23.5, -46.6),
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (0.0, None, 0.0, 0.0),
    ]
    distance = great_circle_km("a", "b", "c", "d")
    same_point, across_antimeridian, antipodal, null_input = evaluate(
        spark, distance, "a double, b double, c double, d double", rows
    )
    assert (same_point, null_input) == (0.0, None)
    assert across_antimeridian == pytest.approx(math.pi * EARTH_RADIUS_KM / 180)
    assert antipodal == pytest.approx(math.pi * EARTH_RADIUS_KM)
