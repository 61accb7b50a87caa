"""Forecast the probability of a climate alert one day ahead.

A single logistic regression, shared by all places, starts from the place's alert rate for the
calendar month and adjusts it by how close recent days came to the alert thresholds.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.weather import (
    CLIMATE_ALERT_TEMPERATURE,
    CLIMATE_ALERT_WIND,
    is_climate_alert,
)
from skytally.models.linear import LinearModel
from skytally.models.lookback import (
    MONTH_DAYS,
    WEEK_DAYS,
    lag_days,
    filter_lookback_history,
    trailing_mean,
    with_day_index,
    with_next_day,
)
from skytally.operators.history import compute_daily_extremes
from skytally.schemas import INT, LONG, PLACE_DAY, PLACE_KEY, PLACE_MONTH, build_schema
from skytally.sources.files import Location
from skytally.sources.layouts import TableLayout
from skytally.sources.scratch import cached
from skytally.sources.versioned import VersionLog

# Distance from the alert threshold at which the next day's outcome is almost certain.
_TEMPERATURE_SCALE = 5.0
_WIND_SCALE = 10.0

_FEATURES = (
    "usual_log_odds",
    "recent_rate",
    "heat_margin",
    "wind_margin",
    "nearest_margin",
    "week_heat_margin",
    "week_wind_margin",
    "margin_before",
)

_MONTH_RATES_LAYOUT = TableLayout(
    build_schema(PLACE_KEY, month=INT, days=LONG, alerts=LONG)
)


class AlertForecaster:
    """Trains and applies the alert forecasting model stored in `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionLog(spark, path)

    def train(self, history: DataFrame, until: date) -> None:
        """Train on the days before `until` and publish the result as the latest model version."""
        days = _label_alert_days(history).where(F.col("obs_date") < until)
        with self._versions.publishing() as model_dir, cached(days):
            monthly_rates = days.groupBy(*PLACE_MONTH).agg(
                F.count("*").alias("days"), F.sum("alert").alias("alerts")
            )
            _MONTH_RATES_LAYOUT.write(monthly_rates, f"{model_dir}/rates")
            examples = _with_features(
                days, _MONTH_RATES_LAYOUT.read(self._spark, f"{model_dir}/rates")
            )
            estimator = LogisticRegression(tol=1e-5)
            model = LinearModel.fit(estimator, examples, _FEATURES, F.col("alert"))
            model.save(Location(self._spark, model_dir) / "weights.json")

    def forecast(
        self, history: DataFrame, since: date, ahead: bool = False
    ) -> DataFrame:
        """Predict the alert `probability` for each day from `since` on that follows an observed day.

        `baseline` is the place's alert rate for that month in the training data, or 0.5 if missing.
        `ahead` adds the day after each place's last observation, with a null `alert`.
        """
        model_dir = Location(self._spark, self._versions.newest_folder())
        log_odds = LinearModel.load(model_dir / "weights.json").score()
        days = _label_alert_days(filter_lookback_history(since, history))
        if ahead:
            days = with_next_day(days)
        days = _with_features(
            days, _MONTH_RATES_LAYOUT.read(self._spark, (model_dir / "rates").path)
        )
        return days.where(F.col("obs_date") >= since).select(
            *PLACE_DAY,
            "alert",
            F.coalesce(F.try_divide("alerts", "days"), F.lit(0.5)).alias("baseline"),
            (1 / (1 + F.exp(-log_odds))).alias("probability"),
        )

    def errors(self, forecasts: DataFrame) -> DataFrame:
        """Compute the Brier score (mean squared error) of the model and the monthly baseline."""

        def brier_score(prediction_col: str) -> Column:
            return F.avg((F.col(prediction_col) - F.col("alert")) ** 2)

        return forecasts.agg(
            F.count("alert").alias("days"),
            brier_score("probability").alias("model_error"),
            brier_score("baseline").alias("baseline_error"),
            F.lit(self._weights().examples).alias("training_examples"),
        )

    def _weights(self) -> LinearModel:
        model_dir = Location(self._spark, self._versions.newest_folder())
        return LinearModel.load(model_dir / "weights.json")


def _label_alert_days(history: DataFrame) -> DataFrame:
    days = compute_daily_extremes(history).where(
        F.coalesce("temp_max", "wind_max").isNotNull()
    )
    return days.drop("temp_min").withColumns(
        {"month": F.month("obs_date"), "alert": is_climate_alert().cast("int")}
    )


def _with_features(days: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Add features based only on earlier days, keeping the days that follow an observed day."""
    # Margins range from -1 (far below the threshold) to 1 (far above), limiting outliers' effect.
    heat_margin = F.tanh(
        (F.col("temp_max") - CLIMATE_ALERT_TEMPERATURE) / _TEMPERATURE_SCALE
    )
    wind_margin = F.tanh((F.col("wind_max") - CLIMATE_ALERT_WIND) / _WIND_SCALE)
    margins = with_day_index(days).withColumns(
        {
            "heat": heat_margin,
            "wind": wind_margin,
            "nearest": F.greatest(heat_margin, wind_margin),
        }
    )
    # Default to -1 because an unreported measurement cannot trigger an alert.
    week_heat, week_wind = (
        F.coalesce(trailing_mean(c, WEEK_DAYS), F.lit(-1.0)) for c in ("heat", "wind")
    )
    lag_features = margins.withColumns(
        {
            "recent_rate": trailing_mean("alert", MONTH_DAYS),
            "heat_margin": F.coalesce(lag_days("heat", 1), week_heat),
            "wind_margin": F.coalesce(lag_days("wind", 1), week_wind),
            "nearest_margin": lag_days("nearest", 1),
            "week_heat_margin": week_heat,
            "week_wind_margin": week_wind,
            "margin_before": F.coalesce(lag_days("nearest", 2), lag_days("nearest", 1)),
        }
    )
    smoothed_odds = (F.col("alerts") + 1) / (F.col("days") - F.col("alerts") + 1)
    return (
        lag_features.where(F.col("nearest_margin").isNotNull())
        .join(monthly_rates, list(PLACE_MONTH), "left")
        .withColumn("usual_log_odds", F.coalesce(F.log(smoothed_odds), F.lit(0.0)))
    )
