"""Update the seasonal profile incrementally, without rescanning earlier history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally import schemas
from skytally.functions.numbers import sample_stddev, sum_squared_deviations
from skytally.functions.weather import is_climate_alert
from skytally.operators.history import get_usable_rows
from skytally.operators.messages import validate_history_messages
from skytally.schemas import INT, LONG, NUMBER, PLACE_KEY, PLACE_MONTH, build_schema
from skytally.sources.layouts import TableLayout
from skytally.sources.versioned import VersionedTable, VersionLog

# `wind_squares` is the sum of squared deviations from the mean. Unlike a raw sum of squares, it
# can be merged in a numerically stable way.
_SUMS_SCHEMA = build_schema(
    day_rows=LONG,
    alert_rows=LONG,
    temp_count=LONG,
    temp_sum=NUMBER,
    wind_count=LONG,
    wind_sum=NUMBER,
    wind_squares=NUMBER,
)
_STATE_LAYOUT = TableLayout(
    build_schema(PLACE_KEY, build_schema(month=INT), _SUMS_SCHEMA, new_rows=LONG)
)
_APPLIED_MESSAGES_LAYOUT = TableLayout(build_schema(schemas.DAY, message_id=LONG))


class IncrementalProfile:
    """A seasonal profile stored as mergeable aggregates per place and month.

    Each refresh commits the updated aggregates together with the applied messages, so every message
    is counted exactly once despite replays or out-of-order delivery. Applied IDs are then copied to
    a compact ledger, from which a refresh reads only the ID range of its input.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionLog(spark, path)
        self._ledger = VersionedTable(
            spark, f"{path}/_ledger", TableLayout(build_schema(message_id=LONG))
        )

    def build(self, history: DataFrame) -> None:
        """Rebuild the profile from the full history."""
        with self._versions.publishing() as version_dir:
            _STATE_LAYOUT.write(
                _aggregate_monthly_sums(history).withColumn(
                    "new_rows", F.lit(0).cast(LONG)
                ),
                f"{version_dir}/sums",
            )

    def refresh(self, messages: DataFrame) -> None:
        """Merge valid history messages that have not been applied by an earlier refresh."""
        state_df = self._stored_sums()
        min_id, max_id = messages.agg(F.min("message_id"), F.max("message_id")).first()
        applied_ids = self._applied_ids().where(
            F.col("message_id").between(min_id, max_id)
        )
        new_messages = messages.join(applied_ids, "message_id", "left_anti")
        valid_df = validate_history_messages(new_messages).where(
            F.col("reason").isNull()
        )
        with self._versions.publishing(since=None) as version_dir:
            _APPLIED_MESSAGES_LAYOUT.write(
                valid_df.select(*_APPLIED_MESSAGES_LAYOUT.schema.names).distinct(),
                f"{version_dir}/applied",
            )
            delta_df = _aggregate_monthly_sums(
                _APPLIED_MESSAGES_LAYOUT.read(self._spark, f"{version_dir}/applied")
            )
            _STATE_LAYOUT.write(_merge(state_df, delta_df), f"{version_dir}/sums")

    def read(self) -> DataFrame:
        """Return the profile. `new_rows` counts the rows added per month by the last refresh."""
        return self._stored_sums().select(
            *PLACE_MONTH,
            "day_rows",
            "new_rows",
            F.try_divide("temp_sum", "temp_count").alias("avg_temperature"),
            F.try_divide("wind_sum", "wind_count").alias("avg_wind_speed"),
            F.try_divide("alert_rows", "day_rows").alias("alert_probability"),
            sample_stddev("wind_squares", "wind_count").alias("wind_std"),
        )

    def _applied_ids(self) -> DataFrame:
        """Sync the ledger with the latest committed build or refresh and return its message IDs."""
        *earlier_commits, latest_commit = self._versions.current()
        if earlier_commits:
            applied_df = _APPLIED_MESSAGES_LAYOUT.read(
                self._spark, f"{self._versions.folder(latest_commit)}/applied"
            )
            self._ledger.add(
                applied_df.orderBy("message_id"), label=str(latest_commit.version)
            )
        else:
            self._ledger.replace(
                _APPLIED_MESSAGES_LAYOUT.empty(self._spark),
                label=str(latest_commit.version),
            )
        self._ledger.tidy()
        return self._ledger.read()

    def _stored_sums(self) -> DataFrame:
        return _STATE_LAYOUT.read(self._spark, f"{self._versions.newest_folder()}/sums")


def _aggregate_monthly_sums(history: DataFrame) -> DataFrame:
    return (
        get_usable_rows(history)
        .groupBy(*PLACE_MONTH)
        .agg(
            F.count("*").alias("day_rows"),
            F.count_if(is_climate_alert()).alias("alert_rows"),
            F.count("temp_max").alias("temp_count"),
            F.sum("temp_max").alias("temp_sum"),
            F.count("wind_max").alias("wind_count"),
            F.sum("wind_max").alias("wind_sum"),
            sum_squared_deviations("wind_max").alias("wind_squares"),
        )
    )


def _merge(state_df: DataFrame, delta_df: DataFrame) -> DataFrame:
    def old(name: str) -> Column:
        return F.coalesce(f"old.{name}", F.lit(0))

    def new(name: str) -> Column:
        return F.coalesce(f"new.{name}", F.lit(0))

    sums = {name: old(name) + new(name) for name in _SUMS_SCHEMA.names}
    # Parallel variance (Chan et al.): add a correction for the difference between the two means.
    old_count = old("wind_count")
    new_count = new("wind_count")
    mean_diff = F.try_divide(new("wind_sum"), new_count) - F.try_divide(
        old("wind_sum"), old_count
    )
    correction = (
        mean_diff
        * mean_diff
        * old_count
        * F.try_divide(new_count, old_count + new_count)
    )
    sums["wind_squares"] += F.coalesce(correction, F.lit(0.0))
    joined_df = state_df.alias("old").join(
        delta_df.alias("new"), list(PLACE_MONTH), "full"
    )
    return joined_df.select(
        *PLACE_MONTH,
        *(value.alias(name) for name, value in sums.items()),
        new("day_rows").alias("new_rows"),
    )
