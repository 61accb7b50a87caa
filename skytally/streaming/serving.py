"""Serving layer that merges batch history and live readings into one daily series per place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally import schemas
from skytally.functions.numbers import any_true
from skytally.operators.grading import graded_readings
from skytally.operators.history import deduplicate
from skytally.operators.readings import daily
from skytally.schemas import DAY_MEASURES, INT, PLACE, PLACE_DAY, build_schema
from skytally.sources import layouts
from skytally.sources.layouts import TableLayout
from skytally.sources.versioned import VersionedTable
from skytally.streaming.running import StreamRun

_LIVE_DAYS_LAYOUT = TableLayout(build_schema(schemas.DAY, hours_covered=INT))


class DailyServingStore:
    """Stores historical and live daily records separately under `path` and merges them on read.

    History can therefore be loaded while the stream runs, and either may be written first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._history = VersionedTable(spark, f"{path}/history", layouts.DAYS)
        year = F.year("obs_date")
        self._live = VersionedTable(
            spark, f"{path}/live", _LIVE_DAYS_LAYOUT, PLACE_DAY, period=year
        )

    def land(self, history: DataFrame) -> None:
        """Deduplicate the full `history` and overwrite the history table with it."""
        self._history.replace(deduplicate(history))
        self._history.tidy()

    def start(self, source: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start updating the live daily aggregates. Late readings are never dropped."""
        readings = graded_readings(
            source, (*PLACE, "event_time", "temperature", "windspeed")
        )
        return run.update_table(daily(readings), self._live)

    def read(self) -> DataFrame:
        """Return the daily measures and their `source`, preferring history over live values."""
        history = self._history.read().alias("history")
        live = self._live.read().alias("live")
        column_pairs = {
            name: (F.col(f"history.{name}"), F.col(f"live.{name}"))
            for name in DAY_MEASURES
        }
        from_history = any_true(
            history_col.isNotNull() for history_col, _ in column_pairs.values()
        )
        from_live = any_true(
            history_col.isNull() & live_col.isNotNull()
            for history_col, live_col in column_pairs.values()
        )
        source = (
            F.when(from_history & from_live, "mixed")
            .when(from_history, "history")
            .when(from_live, "live")
            .otherwise("none")
        )
        return history.join(live, list(PLACE_DAY), "full").select(
            *PLACE_DAY,
            *(F.coalesce(*pair).alias(name) for name, pair in column_pairs.items()),
            source.alias("source"),
            F.coalesce("hours_covered", F.lit(0)).alias("hours_covered"),
        )
