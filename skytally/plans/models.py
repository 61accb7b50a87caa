"""Plans for training, saving and applying models."""

import json
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skytally.models import shifts, zones
from skytally.models.alert_forecast import AlertForecaster
from skytally.models.high_forecast import HighForecaster
from skytally.models.usual_conditions import UsualConditionsModel
from skytally.operators.places import get_place_positions
from skytally.operators.profiles import build_seasonal_profile
from skytally.sources.files import Location
from skytally.sources.scratch import materialize, new_workspace
from skytally.sources.tables import read_table

log = logging.getLogger(__name__)

# Forecast models are trained on data before this date and evaluated on the rest.
HOLDOUT_START_DATE = date(2024, 1, 1)


def _train_and_forecast_holdout(
    spark: SparkSession,
    data_dir: str,
    forecaster_cls: type[HighForecaster | AlertForecaster],
) -> DataFrame:
    """Train and save a model, forecast the holdout set with it, and write the error metrics."""
    history = read_table(spark, data_dir, "daily_history")
    workspace = new_workspace(spark, "forecast")
    model = forecaster_cls(spark, f"{workspace}/model")
    model.train(history, until=HOLDOUT_START_DATE)
    forecasts = materialize(model.forecast(history, since=HOLDOUT_START_DATE))
    metrics_json = json.dumps(model.errors(forecasts).first().asDict())
    (Location(spark, workspace) / "held_out_errors.json").create(metrics_json)
    log.info("held-out errors: %s", metrics_json)
    return forecasts


def forecast_next_day_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's next-day maximum temperature over the holdout period."""
    return _train_and_forecast_holdout(spark, data_dir, HighForecaster)


def forecast_alert_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next-day probability of a climate alert over the holdout period."""
    return _train_and_forecast_holdout(spark, data_dir, AlertForecaster)


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cities into five climate zones."""
    profile = build_seasonal_profile(read_table(spark, data_dir, "daily_history"))
    zone_table = zones.zone_profile_table(spark, new_workspace(spark, "zones"))
    return zones.assign_zones(profile, zone_table)


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each reading, given its city and time of day."""
    readings = read_table(spark, data_dir, "readings")
    model = UsualConditionsModel(spark, new_workspace(spark, "usual-conditions"))
    model.train(readings, read_table(spark, data_dir, "daily_history"))
    return model.score(readings)


def _detect_shifts(spark: SparkSession, data_dir: str) -> shifts.ShiftDetectionResult:
    positions = get_place_positions(read_table(spark, data_dir, "geocode_responses"))
    return shifts.detect_shifts(read_table(spark, data_dir, "daily_history"), positions)


def detect_temperature_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and size of shifts in each city's daily highs relative to its neighbours."""
    return _detect_shifts(spark, data_dir).shifts


def homogenize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each observed daily high for the shifts detected in its city's history."""
    history = read_table(spark, data_dir, "daily_history")
    return shifts.adjust_for_shifts(history, _detect_shifts(spark, data_dir))
