from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from skytally import schemas
from skytally.functions import times
from skytally.functions.json_text import parse_decimal
from skytally.functions.numbers import exceeds, median_of_sorted, within
from skytally.functions.places import great_circle_km
from skytally.functions.weather import (
    HEAT_ALERT_SCALE,
    WIND_ALERT_SCALE,
    compass_sector,
    is_climate_alert,
)
from skytally.schemas import TIMESTAMP, INT, NUMBER, STRING, build_schema
from tests.builders import make_df
from tests.compare import collect_values


def assert_expression_cases(spark, expression, cases, input_col="x", kind=NUMBER):
    """Assert that `expression` maps each key of `cases`, supplied in `input_col`, to its value."""
    df = make_df(
        spark,
        build_schema(n=INT, **{input_col: kind}),
        ({"n": n, input_col: x} for n, x in enumerate(cases)),
    )
    results = collect_values(df.withColumn("result", expression), "result", by="n")
    assert dict(zip(cases, results)) == cases


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_middle_wind_level_includes_both_bounds(spark):
    cases = {
        -1: "level_0",
        9.99: "level_0",
        10: "level_1",
        20: "level_1",
        20.01: "level_2",
    }
    assert_expression_cases(
        spark,
        WIND_ALERT_SCALE.level(),
        {**cases, None: "level_2", float("nan"): "level_2"},
        "windspeed",
    )


def test_heat_levels(spark):
    cases = {
        24.99: "level_0",
        25: "level_1",
        35: "level_1",
        35.01: "level_2",
        None: "level_2",
    }
    assert_expression_cases(spark, HEAT_ALERT_SCALE.level(), cases, "temperature")


def test_alert_scale_can_propagate_nulls(spark):
    assert_expression_cases(
        spark,
        replace(WIND_ALERT_SCALE, unmeasured=None).level(),
        {None: None, 30: "level_2"},
        "windspeed",
    )


def test_climate_alert_triggers_when_any_measure_reaches_threshold(spark):
    cases = [
        (25, None, True),
        (None, 20, True),
        (24.9, 19.9, False),
        (None, None, False),
    ]
    rows = (
        {"city": str(n), "temp_max": t, "wind_max": w}
        for n, (t, w, _) in enumerate(cases)
    )
    flagged = make_df(spark, schemas.HISTORY, rows).withColumn(
        "alert", is_climate_alert()
    )
    assert collect_values(flagged, "alert", by="city") == [
        alert for _, _, alert in cases
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_iso_date_accepts_only_valid_dates_in_strict_format(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    invalid = [
        "2023-02-29",
        "2020-1-1",
        "2020-01-01\n",
        " 2020-01-01",
        "0000-01-01",
        "2020",
        "",
        None,
    ]
    cases = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}
    assert_expression_cases(spark, times.parse_iso_date("x"), cases, kind=STRING)


def test_parse_iso_timestamp_defaults_to_utc_without_offset(spark):
    cases = {
        "2024-01-01T12:00": utc_datetime(2024, 1, 1, 12),
        "2024-01-01T12:00:30.5": utc_datetime(2024, 1, 1, 12, 0, 30, 500_000),
        "2024-01-01T12:00Z": utc_datetime(2024, 1, 1, 12),
        "2024-01-01T12:00+05:30": utc_datetime(2024, 1, 1, 6, 30),
        "2024-01-01T12:00:00-0300": utc_datetime(2024, 1, 1, 15),
        "2024-01-01T00:00+01": utc_datetime(2023, 12, 31, 23),
        **dict.fromkeys(
            ["2024-01-01", "2024-02-30T12:00", "2024-01-01T25:00", "12:00", "", None]
        ),
    }
    assert_expression_cases(spark, times.parse_iso_timestamp("x"), cases, kind=STRING)


def test_utc_date_and_hour_before_and_after_epoch(spark):
    cases = {
        utc_datetime(2024, 12, 31, 23, 59, 59, 999_999): date(2024, 12, 31),
        utc_datetime(2025, 1, 1): date(2025, 1, 1),
        utc_datetime(1969, 12, 31, 23, 59, 59, 500_000): date(1969, 12, 31),
    }
    assert_expression_cases(spark, times.utc_date("x"), cases, kind=TIMESTAMP)
    assert_expression_cases(
        spark, times.utc_hour("x"), {ts: ts.hour for ts in cases}, kind=TIMESTAMP
    )


def test_parse_decimal_accepts_only_finite_decimals(spark):
    invalid = ["NaN", "Infinity", "1e999", "0x10", "1d", "1,5", "1 2", ".", "", None]
    cases = {
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E2": 100.0,
        **dict.fromkeys(invalid),
    }
    assert_expression_cases(spark, parse_decimal("x"), cases, kind=STRING)


def test_comparisons_tolerate_floating_point_error(spark):
    assert_expression_cases(
        spark, exceeds("x", 0.3), {0.1 + 0.2: False, 0.300001: True, None: None}
    )
    assert_expression_cases(
        spark,
        within("x", (0, 60)),
        {-1e-12: True, 60 + 1e-12: True, 60.001: False, None: None},
    )


def test_compass_sectors_include_lower_bound(spark):
    cases = {
        0: 0,
        11.2: 0,
        11.25: 1,
        180: 8,
        348.7: 15,
        348.75: 0,
        360: 0,
        -1: None,
        999: None,
    }
    assert_expression_cases(spark, compass_sector("x"), cases)


def test_median_and_distance(spark):
    arrays = ([], [1.0], [1.0, 4.0], [1.0, 2.0, 9.0])
    medians = (
        median_of_sorted(F.lit(values).cast("array<double>")) for values in arrays
    )
    antimeridian_distance = great_circle_km(*map(F.lit, (0.0, 179.5, 0.0, -179.5)))
    row = spark.range(1).select(*medians, antimeridian_distance).first()
    assert tuple(row) == (None, 1.0, 2.5, 2.0, pytest.approx(111.195, abs=0.001))
