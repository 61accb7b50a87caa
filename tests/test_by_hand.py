"""Check reports against hand-calculated results on short time series."""

from datetime import date, timedelta

import pytest

from skytally import schemas
from skytally.operators import climate
from skytally.operators.episodes import build_anomaly_episodes
from skytally.operators.readings import find_flatlines
from skytally.operators.regions import find_heat_events
from tests.builders import DEFAULT_PLACE, at_minute, day, make_df, make_reading
from tests.compare import collect_rows


def make_july_history(hot_days, **overrides):
    """Return rows for July 1-20, with a high of 30 degrees on `hot_days` and 10 otherwise."""
    return [
        day(date(2020, 7, n), 30.0 if n in hot_days else 10.0, **overrides)
        for n in range(1, 21)
    ]


def test_heat_wave_requires_three_consecutive_hot_days(spark):
    waves = climate.find_heat_waves(
        make_df(spark, schemas.HISTORY, make_july_history({3, 4, 5, 9, 10}))
    )
    # The monthly mean is 15 degrees.
    assert collect_rows(waves.drop(*schemas.PLACE)) == [
        (date(2020, 7, 3), date(2020, 7, 5), 3, 30, 15)
    ]


def test_heat_events_connect_adjacent_cells_on_consecutive_days(spark):
    places = {"Alba": (179.5, {3}), "Brae": (-179.5, {4, 9}), "Cove": (-177.5, {4})}
    days = [
        row
        for city, (_, hot_days) in places.items()
        for row in make_july_history(hot_days, city=city)
    ]
    positions = (
        make_reading(0, city=city, longitude=lon) for city, (lon, _) in places.items()
    )
    events = find_heat_events(
        make_df(spark, schemas.HISTORY, days),
        make_df(spark, schemas.READING, positions).select(
            *schemas.PLACE, *schemas.COORDINATES
        ),
    )
    assert collect_rows(events, "start_date", "city", "end_date", "places") == [
        (date(2020, 7, 3), "Alba", date(2020, 7, 4), 2),
        (date(2020, 7, 4), "Cove", date(2020, 7, 4), 1),
        (date(2020, 7, 9), "Brae", date(2020, 7, 9), 1),
    ]


def test_daily_normals_window_wraps_around_year_end(spark):
    history = make_df(
        spark, schemas.HISTORY, [day("2019-12-31", 2.0), day("2021-01-14", 6.0)]
    )
    normals = collect_rows(
        climate.compute_daily_normals(history), "day_of_year", "samples", "normal_temp"
    )
    assert normals == [
        *((n, 1, 2.0) for n in range(1, 7)),
        (7, 2, 4.0),
        *((n, 1, 6.0) for n in range(8, 22)),
        *((n, 1, 2.0) for n in range(358, 366)),
    ]


def test_warming_trend_is_in_degrees_per_decade(spark):
    days = (day(date(2000, 1, 1) + timedelta(1461 * n), 10.0 + n) for n in range(3))
    trend = climate.fit_warming_trend(make_df(spark, schemas.HISTORY, days), min_days=3)
    assert collect_rows(trend, "trend_per_decade", "rmse") == [
        pytest.approx((2.5, 0), abs=1e-6)
    ]


def test_flatline_detection_ignores_duplicate_polls(spark):
    flatlined = [make_reading(n, n) for n in range(10)]
    duplicates = [make_reading(n, 20 + n % 9, temperature=11.0) for n in range(10, 40)]
    flatlines = find_flatlines(make_df(spark, schemas.READING, flatlined + duplicates))
    assert collect_rows(flatlines.drop(*schemas.PLACE)) == [
        (at_minute(0), at_minute(9), 10, 10.0, 5.0)
    ]


def test_gap_over_30_minutes_ends_anomaly_episode(spark):
    base_row = {**DEFAULT_PLACE, "variable": "temperature", "expected_value": 10.0}
    values_by_minute = {0: 16.0, 30: 1.0, 61: 17.0}
    rows = (
        {**base_row, "event_time": at_minute(m), "observed_value": value}
        for m, value in values_by_minute.items()
    )
    episodes = build_anomaly_episodes(make_df(spark, schemas.ANOMALY, rows))
    assert collect_rows(episodes.drop(*schemas.PLACE, "variable")) == [
        (at_minute(0), at_minute(30), 2, 9.0),
        (at_minute(61), at_minute(61), 1, 7.0),
    ]
