"""Tests that evaluate the models on holdout data and synthetic weather with known ground truth."""

import json
import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally import schemas
from skytally.models import alert_forecast, high_forecast, shifts, zones
from skytally.models.usual_conditions import UsualConditionsModel
from skytally.operators.profiles import build_seasonal_profile
from skytally.plans import models
from skytally.plans.shared_sql import (
    HIGHS,
    HISTORY,
    IS_ALERT,
    PROFILE_MEANS,
    IS_VALID_PROFILE,
)
from skytally.schemas import NUMBER, PLACE_KEY, build_schema
from skytally.sources.tables import read_table
from tests.builders import DEFAULT_PLACE, day, make_df, make_reading
from tests.compare import assert_same_rows, collect_rows, run_sql, collect_values

HELD_OUT_HIGHS = f"""
    WITH {HIGHS}
    SELECT country, city, today.obs_date, today.high AS actual, before.high AS previous_value
    FROM highs today JOIN highs before USING (country, city)
    WHERE before.obs_date = today.obs_date - 1 AND today.obs_date >= DATE '2024-01-01'"""

HELD_OUT_ALERTS = f"""
    WITH {HISTORY},
    days AS (
        SELECT country, city, obs_date, month, max({IS_ALERT})::INT AS alert FROM history
        WHERE temp_max IS NOT NULL OR wind_max IS NOT NULL GROUP BY ALL
    )
    SELECT country, city, obs_date, alert,
           coalesce(avg(alert) FILTER (obs_date < DATE '2024-01-01')
                    OVER (PARTITION BY country, city, month), 0.5) AS baseline
    FROM days
    QUALIFY obs_date >= DATE '2024-01-01'
        AND lag(obs_date) OVER (PARTITION BY country, city ORDER BY obs_date) = obs_date - 1"""

VECTORS = f"""
    WITH {HISTORY}
    SELECT country, city,
           list(avg_temperature ORDER BY month) || list(avg_wind_speed ORDER BY month) AS vector
    FROM (SELECT country, city, month, {PROFILE_MEANS} FROM history GROUP BY ALL HAVING {IS_VALID_PROFILE})
    GROUP BY ALL HAVING count(*) = 12 ORDER BY ALL"""


@pytest.fixture(params=["small_tables", "medium_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_high_forecast_beats_persistence_baseline(spark, data_dir, caplog):
    caplog.set_level("INFO", models.log.name)
    forecasts_df = models.forecast_next_day_max(spark, data_dir)
    assert_same_rows(forecasts_df.drop("predicted"), run_sql(HELD_OUT_HIGHS, data_dir))
    actual, previous, predicted = np.array(
        collect_rows(forecasts_df, "actual", "previous_value", "predicted")
    ).T
    (metrics,) = (json.loads(*record.args) for record in caplog.records)
    assert metrics["model_error"] == pytest.approx(
        np.sqrt(np.mean((predicted - actual) ** 2))
    )
    assert metrics["model_error"] < np.sqrt(np.mean((previous - actual) ** 2))


def test_alert_forecast_beats_monthly_rate_baseline(spark, data_dir):
    forecasts_df = models.forecast_alert_probability(spark, data_dir)
    assert_same_rows(
        forecasts_df.drop("probability"), run_sql(HELD_OUT_ALERTS, data_dir)
    )
    alert, baseline, probability = np.array(
        collect_rows(forecasts_df, "alert", "baseline", "probability")
    ).T
    assert ((probability >= 0) & (probability <= 1)).all()
    assert np.mean((probability - alert) ** 2) < np.mean((baseline - alert) ** 2)


@pytest.mark.parametrize(
    ("forecaster", "column"),
    [
        (high_forecast.HighForecaster, "predicted"),
        (alert_forecast.AlertForecaster, "probability"),
    ],
)
def test_forecast_is_deterministic_and_has_no_lookahead_leakage(
    spark, small_tables, tmp_path, forecaster, column
):
    history_df = read_table(spark, small_tables, "daily_history")
    offset = F.when(F.col("obs_date") >= "2024-06-01", 0.5).otherwise(0.0)
    perturbed_df = history_df.withColumns(
        {name: F.col(name) + offset for name in schemas.DAY_MEASURES}
    )
    results = []
    for input_df in (history_df, perturbed_df.repartition(5)):
        forecaster(spark, str(tmp_path)).train(
            input_df, until=models.HOLDOUT_START_DATE
        )
        forecasts_df = forecaster(spark, str(tmp_path)).forecast(
            input_df, since=models.HOLDOUT_START_DATE
        )
        results.append(
            forecasts_df.where("obs_date <= '2024-06-01'").select(
                *schemas.PLACE_DAY, column
            )
        )
    assert_same_rows(*results)

    truncated_df = history_df.where("obs_date < '2024-06-01'")
    next_day_df = forecaster(spark, str(tmp_path)).forecast(
        truncated_df, since=date(2024, 6, 1), ahead=True
    )
    backtest_df = results[0].where("obs_date = '2024-06-01'")
    assert not backtest_df.isEmpty()
    assert set(collect_rows(backtest_df)) <= set(
        collect_rows(next_day_df, *backtest_df.columns)
    )


@pytest.mark.parametrize("training_days", [0, 200])
def test_forecasts_are_finite_with_empty_or_constant_training_data(
    spark, tmp_path, training_days
):
    dates = (
        models.HOLDOUT_START_DATE + timedelta(days=n) for n in range(-training_days, 3)
    )
    history_df = make_df(spark, schemas.HISTORY, map(day, dates))
    for forecaster in (high_forecast.HighForecaster, alert_forecast.AlertForecaster):
        model = forecaster(spark, str(tmp_path / forecaster.__name__))
        model.train(history_df, until=models.HOLDOUT_START_DATE)
        forecasts = collect_rows(
            model.forecast(history_df, since=models.HOLDOUT_START_DATE)
        )
        assert len(forecasts) >= 2
        assert all(math.isfinite(row[-1]) for row in forecasts)
        metrics = model.errors(
            model.forecast(history_df, since=models.HOLDOUT_START_DATE)
        ).first()
        assert metrics.training_examples == max(training_days - 1, 0)


def test_forecasts_beat_baseline_with_small_training_set(spark, tmp_path):
    rows = (
        day(models.HOLDOUT_START_DATE + timedelta(n), 23.0 + 4 * (n % 2))
        for n in range(-40, 9)
    )
    history_df = make_df(spark, schemas.HISTORY, rows)
    for forecaster in (high_forecast.HighForecaster, alert_forecast.AlertForecaster):
        model = forecaster(spark, str(tmp_path / forecaster.__name__))
        model.train(history_df, until=models.HOLDOUT_START_DATE)
        metrics = model.errors(
            model.forecast(history_df, since=models.HOLDOUT_START_DATE)
        ).first()
        assert metrics.model_error < metrics.baseline_error / 10


def test_zone_clusters_are_deterministic_and_compact(spark, medium_tables, tmp_path):
    expected = run_sql(VECTORS, medium_tables)
    table = zones.zone_profile_table(spark, str(tmp_path))
    history_df = read_table(spark, medium_tables, "daily_history").repartition(7)
    zones_df = zones.assign_zones(build_seasonal_profile(history_df), table)
    assert_same_rows(zones_df, models.climate_zones(spark, medium_tables))
    assert_same_rows(zones_df.select(*schemas.PLACE), expected.select(schemas.PLACE))

    vectors = np.array(expected["vector"].to_pylist())
    labels, distances = (
        np.array([row[i] for row in collect_rows(zones_df)]) for i in (2, 3)
    )
    assert set(labels) == set(range(zones.NUM_ZONES))
    centroids = np.array(
        [vectors[labels == zone].mean(axis=0) for zone in range(zones.NUM_ZONES)]
    )
    distance_matrix = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        distance_matrix[np.arange(len(labels)), labels], abs=1e-9
    )
    assert (distance_matrix.argmin(axis=1) == labels).mean() >= 0.98
    assert (distances**2).sum() <= ((vectors - vectors.mean(axis=0)) ** 2).sum() / 2
    stored_temperatures = [
        row[-1]
        for row in collect_rows(table.read(), "zone", "month", "avg_temperature")
    ]
    assert stored_temperatures == pytest.approx(centroids[:, :12].ravel())


@pytest.mark.parametrize(("climates", "expected"), [(1, 1), (3, 3), (6, 5)])
def test_zone_count_does_not_exceed_distinct_climates(
    spark, tmp_path, climates, expected
):
    rows = (
        {
            **DEFAULT_PLACE,
            "city": str(n),
            "month": month,
            "avg_temperature": n % climates,
            "avg_wind_speed": 5,
        }
        for n in range(2 * climates)
        for month in range(1, 13)
    )
    table = zones.zone_profile_table(spark, str(tmp_path))
    labels = collect_values(
        zones.assign_zones(make_df(spark, schemas.PROFILE, rows), table), "zone"
    )
    assert len(labels) == 2 * climates
    assert set(labels) == set(range(expected))


def test_injected_shifts_are_detected_attributed_and_corrected(spark):
    rng = Random(4)
    injected_shifts = {
        "1": [(date(2018, 7, 1), 2.0)],
        "4": [(date(2017, 3, 1), -1.5), (date(2019, 9, 1), 1.5)],
    }
    cities = {str(n): (10 + n / 10, 20.0) for n in range(7)} | {"Remote": (60.0, 20.0)}
    rows, shared_noise = [], 0.0
    for obs_date in (date(2015, 1, 1) + timedelta(days=n) for n in range(7 * 365)):
        shared_noise = 0.8 * shared_noise + rng.gauss(0, 1.5)
        seasonality = 8 * math.cos(2 * math.pi * obs_date.toordinal() / 365.25)
        for n, city in enumerate(cities):
            total_shift = sum(
                delta
                for start_date, delta in injected_shifts.get(city, [])
                if obs_date >= start_date
            )
            temp_max = (
                15
                + n
                + seasonality * (1 + n / 20)
                + shared_noise
                + total_shift
                + rng.gauss(0, 0.8)
            )
            # Simulate one place with an ice cap climate and another that reports Fahrenheit.
            temp_max = {"1": temp_max - 70, "4": temp_max * 9 / 5 + 32}.get(
                city, temp_max
            )
            if city != "2" or obs_date.year >= 2018:
                rows.append(
                    day(
                        obs_date,
                        rng.choice([temp_max] * 200 + [None, -999.0, 55.0]),
                        city=city,
                    )
                )
    history_df = make_df(spark, schemas.HISTORY, rows)
    coordinates_df = make_df(
        spark,
        build_schema(PLACE_KEY, latitude=NUMBER, longitude=NUMBER),
        (
            {
                **DEFAULT_PLACE,
                "city": name,
                "latitude": coords[0],
                "longitude": coords[1],
            }
            for name, coords in cities.items()
        ),
    )

    detection = shifts.detect_shifts(history_df, coordinates_df)

    assert collect_rows(detection.shifts, "city", "shifted_from", "shift") == [
        (city, start_date, pytest.approx(delta, abs=0.2))
        for city, city_shifts in injected_shifts.items()
        for start_date, delta in city_shifts
    ]
    adjusted_df = shifts.adjust_for_shifts(history_df, detection)
    assert adjusted_df.count() == sum(row["temp_max"] is not None for row in rows)
    statuses = set(collect_rows(adjusted_df.where("temp_max > -100"), "city", "status"))
    assert statuses == {
        *((str(n), "no_later_shift") for n in range(7)),
        *((city, "adjusted") for city in injected_shifts),
        ("Remote", "too_few_neighbours"),
    }
    invalid_df = adjusted_df.where("temp_max < -100")
    assert set(collect_rows(invalid_df, "status", "adjustment")) == {
        ("impossible_value", None)
    }
    pre_shift_df = adjusted_df.where(
        "obs_date BETWEEN '2018-01-01' AND '2018-06-30' AND adjustment <> 0"
    )
    assert collect_rows(pre_shift_df.select("city", "adjustment").distinct()) == [
        ("1", pytest.approx(2.0, abs=0.2)),
        ("4", pytest.approx(1.5, abs=0.2)),
    ]


def test_holdout_anomalies_score_higher_than_normal_readings(spark, tmp_path):
    rng = Random(5)

    def sample_reading(n, **overrides):
        diurnal_cycle = -math.cos(2 * math.pi * n / 144)
        measurements = {
            "temperature": 10 + 8 * diurnal_cycle + rng.gauss(0, 1),
            "windspeed": (3 + rng.gauss(0, 0.3)) ** 2,
            "winddirection": rng.gauss(270, 15),
        }
        return make_reading(n, 10 * n, **{**measurements, **overrides})

    outliers = [
        sample_reading(n, temperature=rng.choice([-999.0, 59.0]))
        for n in range(0, 2_880, 97)
    ]
    training_df = make_df(
        spark, schemas.READING, [*map(sample_reading, range(2_880)), *outliers]
    )
    UsualConditionsModel(spark, str(tmp_path)).train(
        training_df, make_df(spark, schemas.HISTORY, [])
    )

    midnight_index = 30 * 144
    anomalies_by_cause = {
        "temperature": sample_reading(midnight_index, temperature=18.0),
        "wind": sample_reading(midnight_index + 1, windspeed=40.0),
        "direction": sample_reading(midnight_index + 2, winddirection=90.0),
    }
    null_reading = sample_reading(
        5_000, temperature=None, windspeed=None, winddirection=None
    )
    holdout_rows = [
        *map(sample_reading, range(2_880, 3_300)),
        *anomalies_by_cause.values(),
        null_reading,
    ]
    scored_df = UsualConditionsModel(spark, str(tmp_path)).score(
        make_df(spark, schemas.READING, holdout_rows)
    )
    *normal_rows, temperature_row, wind_row, direction_row, null_row = collect_rows(
        scored_df, "reading_id", "score", "main_cause"
    )
    threshold = np.quantile([score for _, score, _ in normal_rows], 0.99)
    for (_, score, cause), expected in zip(
        (temperature_row, wind_row, direction_row), anomalies_by_cause
    ):
        assert score > threshold
        assert cause == expected
    assert 0 <= null_row[1] < 1

    invalid_direction_df = make_df(
        spark, schemas.READING, [sample_reading(midnight_index, winddirection=999.0)]
    )
    assert (
        UsualConditionsModel(spark, str(tmp_path))
        .score(invalid_direction_df)
        .first()
        .score
        > threshold
    )


def test_every_reading_has_score_or_skip_reason(spark, tmp_path):
    null_wind_rows = (
        make_reading(n, 10 * n, temperature=10.0 + n % 3, windspeed=None)
        for n in range(500)
    )
    model = UsualConditionsModel(spark, str(tmp_path))
    model.train(
        make_df(spark, schemas.READING, null_wind_rows),
        make_df(spark, schemas.HISTORY, []),
    )
    readings = [
        make_reading(1, temperature=21.0),
        make_reading(2, city=""),
        make_reading(3, None),
    ]
    scored_df = model.score(
        make_df(spark, schemas.READING, [*readings, make_reading(4, city="New")])
    )
    assert collect_rows(scored_df, "reading_id", "status", "score", "main_cause") == [
        (1, "scored", pytest.approx(50, abs=1), "temperature"),
        (2, "no_place", None, None),
        (3, "no_time", None, None),
        (4, "unknown_place", None, None),
    ]
