"""Forecast each place's maximum temperature one day ahead.

A single regression, shared by all places, predicts the day-over-day change from recent days and
the place's seasonal curve. A place with less than a full year of training data has no curve and
relies more on its trailing monthly mean instead.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.numbers import clamp
from skytally.models.linear import WEIGHT_DECIMALS, LinearModel
from skytally.models.lookback import (
    MONTH_DAYS,
    WEEK_DAYS,
    lag_days,
    filter_lookback_history,
    trailing_mean,
    with_day_index,
    with_next_day,
)
from skytally.operators.climate import (
    CURVE_WEIGHTS,
    fit_seasonal_curves_from_highs,
    seasonal_component,
)
from skytally.operators.history import compute_daily_highs
from skytally.schemas import NUMBER, PLACE, PLACE_DAY, PLACE_KEY, build_schema
from skytally.sources.files import Location
from skytally.sources.layouts import TableLayout
from skytally.sources.scratch import cached
from skytally.sources.versioned import VersionLog

# A larger day-over-day change is more likely a faulty reading than weather, and tends to revert.
_TEMPERATURE_STEP_SCALE = 6.0

_FEATURES = (
    "last_step",
    "last_jump",
    "step_before",
    "pull_to_week",
    "pull_to_month",
    "pull_to_curve",
    "pull_without_curve",
)

_CURVES_LAYOUT = TableLayout(
    build_schema(PLACE_KEY, **dict.fromkeys(CURVE_WEIGHTS, NUMBER))
)


class HighForecaster:
    """Trains and applies the daily high forecasting model stored in `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionLog(spark, path)

    def train(self, history: DataFrame, until: date) -> None:
        """Train on the days before `until` and publish the result as the latest model version."""
        highs = compute_daily_highs(history).where(F.col("obs_date") < until)
        with self._versions.publishing() as model_dir, cached(highs):
            weights = (
                F.round(name, WEIGHT_DECIMALS).alias(name) for name in CURVE_WEIGHTS
            )
            curves = fit_seasonal_curves_from_highs(highs).select(*PLACE, *weights)
            _CURVES_LAYOUT.write(curves, f"{model_dir}/curves")
            examples = _with_features(
                highs, _CURVES_LAYOUT.read(self._spark, f"{model_dir}/curves")
            )
            change = F.col("temp_max") - F.col("previous_value")
            estimator = LinearRegression(solver="normal")
            model = LinearModel.fit(estimator, examples, _FEATURES, change)
            model.save(Location(self._spark, model_dir) / "weights.json")

    def forecast(
        self, history: DataFrame, since: date, ahead: bool = False
    ) -> DataFrame:
        """Predict the high for each day from `since` on that follows an observed day.

        `ahead` adds the day after each place's last observation, with a null `actual`.
        """
        model_dir = Location(self._spark, self._versions.newest_folder())
        predicted_change = LinearModel.load(model_dir / "weights.json").score()
        highs = compute_daily_highs(filter_lookback_history(since, history))
        if ahead:
            highs = with_next_day(highs)
        days = _with_features(
            highs, _CURVES_LAYOUT.read(self._spark, (model_dir / "curves").path)
        )
        return days.where(F.col("obs_date") >= since).select(
            *PLACE_DAY,
            F.col("temp_max").alias("actual"),
            "previous_value",
            (F.col("previous_value") + predicted_change).alias("predicted"),
        )

    def errors(self, forecasts: DataFrame) -> DataFrame:
        """Compute the RMSE of the model and the persistence baseline (the previous day's high)."""

        def rmse(prediction_col: str) -> Column:
            return F.sqrt(F.avg((F.col(prediction_col) - F.col("actual")) ** 2))

        return forecasts.agg(
            F.count("actual").alias("days"),
            rmse("predicted").alias("model_error"),
            rmse("previous_value").alias("baseline_error"),
            F.lit(self._weights().examples).alias("training_examples"),
        )

    def _weights(self) -> LinearModel:
        model_dir = Location(self._spark, self._versions.newest_folder())
        return LinearModel.load(model_dir / "weights.json")


def _with_features(highs: DataFrame, curves: DataFrame) -> DataFrame:
    """Add features based only on earlier days, keeping the days that follow an observed day."""

    def lagged_change(offset: int) -> Column:
        return F.coalesce(
            lag_days("temp_max", offset) - lag_days("temp_max", offset + 1), F.lit(0.0)
        )

    def clamp_change(change: Column) -> Column:
        return clamp(change, -_TEMPERATURE_STEP_SCALE, _TEMPERATURE_STEP_SCALE)

    lag_features = with_day_index(highs).withColumns(
        {
            "previous_value": lag_days("temp_max", 1),
            "last_step": lagged_change(1),
            "step_before": lagged_change(2),
            "week": trailing_mean("temp_max", WEEK_DAYS),
            "month": trailing_mean("temp_max", MONTH_DAYS),
        }
    )
    previous_high = F.col("previous_value")
    last_step = F.col("last_step")
    week_delta = F.col("week") - previous_high
    month_delta = F.col("month") - previous_high
    curve_delta = clamp_change(
        F.col("base_temp") + seasonal_component() - previous_high
    )
    # Treat a jump as a faulty reading only if it ends far from the trailing weekly mean.
    jump = F.when(
        F.abs(week_delta) > _TEMPERATURE_STEP_SCALE, last_step - clamp_change(last_step)
    ).otherwise(0.0)
    features = {
        "last_step": clamp_change(last_step),
        "last_jump": jump,
        "step_before": clamp_change(F.col("step_before")),
        "pull_to_week": clamp_change(week_delta),
        "pull_to_month": month_delta,
        "pull_to_curve": F.coalesce(curve_delta, F.lit(0.0)),
        "pull_without_curve": F.when(
            F.isnull("base_temp"), clamp_change(month_delta)
        ).otherwise(0.0),
    }
    days = lag_features.where(previous_high.isNotNull())
    return days.join(curves, list(PLACE), "left").withColumns(features)
