"""Emit a notification only when a place's wind or heat alert level changes.

A reading is in order if its event time is later than that of every reading that arrived before it.
Processing a place's readings sequentially would skew a busy city onto a single task. Instead, polls
are deduplicated before the shuffle, each arrival day is processed independently, and only one value
per place and day is carried forward.

That value packs an event time and an alert level into one integer that sorts by event time.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions import ColumnOrName
from skytally.functions.times import utc_date
from skytally.functions.weather import ALERT_LEVELS, ALERT_SCALES
from skytally.operators.feeds import ARRIVAL_ORDER
from skytally.operators.grading import graded_readings
from skytally.operators.readings import drop_missing_place_or_time
from skytally.operators.sequences import preceding_rows_window
from skytally.schemas import (
    TIMESTAMP,
    LONG,
    NUMBER,
    PLACE,
    PLACE_KEY,
    STRING,
    build_schema,
)
from skytally.sources.layouts import TableLayout
from skytally.sources.scratch import cached
from skytally.sources.versioned import VersionedTable
from skytally.streaming.running import StreamRun

_HAZARDS = tuple(scale.hazard for scale in ALERT_SCALES)
_LEVEL_BITS = 2
_LEVEL_SCHEMA = build_schema(
    PLACE_KEY, hazard=STRING, event_time=TIMESTAMP, level=STRING
)
_CHANGE_SCHEMA = build_schema(
    build_schema(reading_id=LONG, hazard=STRING),
    PLACE_KEY,
    event_time=TIMESTAMP,
    old_level=STRING,
    new_level=STRING,
    observed_value=NUMBER,
)


class LevelChangeStore:
    """Stores the alert level change log and the current level per place and hazard."""

    def __init__(self, spark: SparkSession, path: str):
        self.changes = VersionedTable(
            spark, f"{path}/changes", TableLayout(_CHANGE_SCHEMA)
        )
        self.levels = VersionedTable(
            spark, f"{path}/levels", TableLayout(_LEVEL_SCHEMA)
        )

    def start(self, source: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start the query, ignoring duplicate and late readings. Batches must be in arrival order."""
        return run.for_each_batch(
            drop_missing_place_or_time(graded_readings(source)), self._follow
        )

    def _follow(self, readings: DataFrame, batch_label: str) -> None:
        with cached(
            _drop_out_of_order_within_days(_get_first_polls(readings))
        ) as packed_readings:
            daily_states = _get_daily_states(packed_readings, self.levels.read())
            # Write changes first, so a replay after a crash between the writes sees the same levels.
            self.changes.add(_changes(packed_readings, daily_states), batch_label)
            self.levels.replace(_get_final_levels(daily_states), batch_label)
        self.changes.tidy()
        self.levels.tidy()


def _pack_time_and_level(level_column: str) -> Column:
    rank = F.array_position(F.lit(list(ALERT_LEVELS)), F.col(level_column))
    return F.shiftleft(F.unix_micros("event_time"), _LEVEL_BITS) + rank


def _unpack_micros(packed: ColumnOrName) -> Column:
    return F.shiftright(packed, _LEVEL_BITS)


def _unpack_level(packed: ColumnOrName) -> Column:
    return F.get(
        F.lit(list(ALERT_LEVELS)),
        F.pmod(packed, F.lit(1 << _LEVEL_BITS)).cast("int") - 1,
    )


def _keep_if_later(packed: Column, other: Column) -> Column:
    """Return `packed`, or null if `other` has the same or a later event time."""
    return F.when(
        other.isNull() | (_unpack_micros(packed) > _unpack_micros(other)), packed
    )


def _get_first_polls(readings: DataFrame) -> DataFrame:
    """Keep the first polls to report each measure of an observation, packing each measured hazard."""
    measures = [scale.measure for scale in ALERT_SCALES]
    packed_columns = (
        F.when(F.isnotnull(s.measure), _pack_time_and_level(s.column)).alias(s.hazard)
        for s in ALERT_SCALES
    )
    grouped_polls = readings.groupBy(
        "event_time", "city", "country", *map(F.isnull, measures)
    )
    first_poll = F.min(F.struct(*ARRIVAL_ORDER, *measures, *packed_columns)).alias(
        "first"
    )
    return grouped_polls.agg(first_poll).select(*PLACE, "event_time", "first.*")


def _drop_out_of_order_within_days(polls: DataFrame) -> DataFrame:
    """Null out packed values that are out of order within their arrival `day`; add the prior value."""
    preceding_rows = preceding_rows_window(
        Window.partitionBy("day", "city", "country").orderBy(*ARRIVAL_ORDER)
    )
    return (
        polls.withColumn("day", utc_date("arrived_at"))
        .withColumns(
            {
                h: _keep_if_later(F.col(h), F.max(h).over(preceding_rows))
                for h in _HAZARDS
            }
        )
        .withColumns({f"{h}_before": F.max(h).over(preceding_rows) for h in _HAZARDS})
    )


def _get_daily_states(packed_readings: DataFrame, levels: DataFrame) -> DataFrame:
    """Return the last in-order packed value per place and day, and the one from earlier days."""
    # Stored levels get a null day, which sorts before all other days.
    stored_levels = levels.withColumns(
        {
            h: F.when(F.col("hazard") == h, _pack_time_and_level("level"))
            for h in _HAZARDS
        }
    )
    preceding_days = preceding_rows_window(Window.partitionBy(*PLACE).orderBy("day"))
    return (
        packed_readings.unionByName(stored_levels, allowMissingColumns=True)
        .groupBy(*PLACE, "day")
        .agg(*(F.max(hazard).alias(hazard) for hazard in _HAZARDS))
        .withColumns(
            {
                h: _keep_if_later(F.col(h), F.max(h).over(preceding_days))
                for h in _HAZARDS
            }
        )
        .withColumns({f"{h}_carried": F.max(h).over(preceding_days) for h in _HAZARDS})
    )


def _changes(packed_readings: DataFrame, daily_states: DataFrame) -> DataFrame:
    transitions = []
    for scale in ALERT_SCALES:
        previous = F.col(f"{scale.hazard}_before")
        carried = F.col(f"{scale.hazard}_carried")
        transitions.append(
            F.struct(
                F.lit(scale.hazard).alias("hazard"),
                _unpack_level(
                    F.coalesce(_keep_if_later(previous, carried), carried)
                ).alias("old_level"),
                _unpack_level(_keep_if_later(F.col(scale.hazard), carried)).alias(
                    "new_level"
                ),
                F.col(scale.measure).alias("observed_value"),
            )
        )
    return (
        packed_readings.join(daily_states.drop(*_HAZARDS), ["day", "city", "country"])
        .select("reading_id", *PLACE, "event_time", F.inline(F.array(*transitions)))
        .where(F.col("old_level") != F.col("new_level"))
    )


def _get_final_levels(daily_states: DataFrame) -> DataFrame:
    latest_per_place = daily_states.groupBy(*PLACE).agg(
        *(F.max(hazard).alias(hazard) for hazard in _HAZARDS)
    )
    packed_levels = latest_per_place.unpivot(
        list(PLACE), list(_HAZARDS), "hazard", "mark"
    ).dropna()
    return packed_levels.withColumns(
        {
            "event_time": F.timestamp_micros(_unpack_micros("mark")),
            "level": _unpack_level("mark"),
        }
    )
