"""Tests for detecting and repairing data quality issues, using rows with injected errors."""

from datetime import date

from skytally import schemas
from skytally.operators.history import deduplicate
from skytally.operators.readings import find_spikes
from skytally.operators.repairs import detect_fahrenheit_places, repair
from tests.builders import at_minute, day, make_df, make_reading
from tests.compare import collect_rows, collect_values


def test_converts_fahrenheit_week_but_not_duplicated_spike(spark):
    fahrenheit_rows = [day(date(2020, 7, n), 86.0, temp_min=50.0) for n in range(1, 8)]
    spike_rows = [day("2020-07-01", 86.0, city="Brae")] * 9
    history_df = make_df(spark, schemas.HISTORY, fahrenheit_rows + spike_rows)
    assert collect_values(detect_fahrenheit_places(history_df), "city") == ["Alba"]
    repaired_rows = set(
        collect_rows(repair(history_df), "city", "temp_max", "temp_min")
    )
    assert repaired_rows == {("Alba", 30.0, 10.0), ("Brae", None, 0.0)}


def test_deduplication_prefers_valid_record_after_repair(spark):
    rows = [
        day("2020-01-01", 210.0),
        day("2020-01-01", 21.0),
        day("2020-01-02", -70.0, temp_min=-62.0),
        day("2020-01-03", -999.0, temp_min=-999.0, wind_max=-1.0),
    ]
    repaired_df = deduplicate(repair(make_df(spark, schemas.HISTORY, rows)))
    assert collect_rows(repaired_df, "obs_date", "temp_max", "temp_min") == [
        (date(2020, 1, 1), 21.0, 0.0),
        (date(2020, 1, 2), -62.0, -70.0),
    ]


def test_detects_midnight_spike_once_and_ignores_level_shift(spark):
    series = {
        -15: 10.0,
        0: 100.0,
        30: 11.0,
        45: 11.0,
        60: 30.0,
        75: 30.0,
        90: -999.0,
        121: 30.0,
    }
    readings = (
        make_reading(n, minute, temperature=series[minute])
        for n, minute in enumerate(series)
    )
    spikes_df = find_spikes(make_df(spark, schemas.READING, readings))
    assert collect_rows(spikes_df.drop(*schemas.PLACE)) == [
        (at_minute(0), "temperature", 10.0, 100.0, 11.0)
    ]


def test_detects_spike_adjacent_to_null(spark):
    readings = (
        make_reading(n, 5 * n, temperature=t)
        for n, t in enumerate([22.0, -999.0, None, 22.1])
    )
    spikes_df = find_spikes(make_df(spark, schemas.READING, readings))
    assert collect_rows(spikes_df.drop(*schemas.PLACE)) == [
        (at_minute(5), "temperature", 22.0, -999.0, 22.1)
    ]


def test_removes_spikes_but_preserves_plausible_high_winds(spark):
    winds_by_city = {
        "Alba": [24.9, 254.9, 21.4],
        "Coast": [20.0, 75.0, 25.0],
        "Summit": [180, 255, 140],
    }
    rows = [
        day(date(2020, 1, n), 4.0 + n / 2, city=city, wind_max=wind)
        for city, series in winds_by_city.items()
        for n, wind in enumerate(series, start=1)
    ]
    rows += [day("2020-01-01", 45.0, city="Coast", wind_max=200.0)] * 9
    repaired_df = deduplicate(repair(make_df(spark, schemas.HISTORY, rows)))
    repaired_rows = collect_rows(
        repaired_df, "city", "obs_date", "temp_max", "wind_max"
    )
    assert [row[2] for row in repaired_rows] == [4.5, 5.0, 5.5] * 3
    assert [row[3] for row in repaired_rows] == [
        24.9,
        None,
        21.4,
        *winds_by_city["Coast"],
        *winds_by_city["Summit"],
    ]


def test_outlier_bounds_are_computed_and_applied_with_one_shuffle(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    rows = [day(f"2020-01-{n:02}", 55.0 if n == 9 else 10.0) for n in range(1, 10)]
    repaired_df = repair(make_df(spark, schemas.HISTORY, rows * 2))
    repaired_df.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert [row.temp_max for row in repaired_df.orderBy("obs_date").collect()] == [
        10
    ] * 16 + [None] * 2
