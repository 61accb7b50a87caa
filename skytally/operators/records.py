"""Climate records: the hottest days, the coldest days and the strongest winds.

Records are computed from the history as is. Nulls are ignored, but implausible values are not filtered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions import ColumnOrName, as_column
from skytally.functions.numbers import any_true
from skytally.functions.places import blank_names_as_null
from skytally.operators.anomalies import with_month
from skytally.operators.history import (
    compute_daily_extremes,
    extreme_aggregates,
    get_usable_rows,
)
from skytally.operators.lookups import Lookup
from skytally.operators.messages import to_messages
from skytally.operators.sequences import preceding_rows_window
from skytally.schemas import PLACE, PLACE_DAY, PLACE_MONTH


@dataclass(frozen=True)
class RecordKind:
    """A kind of climate record, with its daily and live columns and its records document field."""

    name: str
    daily: str
    live: str
    document_field: str
    greatest_wins: bool

    def standing(self, value: ColumnOrName) -> Column:
        """Return an ascending sort key that puts the most extreme `value` first."""
        return -as_column(value) if self.greatest_wins else as_column(value)

    def best(self, *tie_breakers: ColumnOrName) -> Column:
        """Aggregate to the most extreme row, as a struct of sort key, tie-breakers and `value`."""
        value = F.col(self.daily)
        candidate = F.struct(self.standing(value), *tie_breakers, value.alias("value"))
        return F.min(F.when(value.isNotNull(), candidate)).alias(self.name)

    def entry(self, *extra_fields: Column) -> Column:
        """Build a struct of `record_kind`, `record_value`, the sort key and any extra fields."""
        return F.struct(
            F.lit(self.name).alias("record_kind"),
            F.col(self.daily).alias("record_value"),
            self.standing(self.daily).alias("standing"),
            *extra_fields,
        )


RECORD_KINDS = (
    RecordKind("hottest", "temp_max", "temperature", "hottest_day", greatest_wins=True),
    RecordKind(
        "coldest", "temp_min", "temperature", "coldest_day", greatest_wins=False
    ),
    RecordKind(
        "windiest", "wind_max", "windspeed", "strongest_wind", greatest_wins=True
    ),
)


def build_records_document(history: DataFrame) -> DataFrame:
    """Aggregate the full history into one row of all-time records in a single pass.

    Each record is a struct of `date`, `value`, `city` and `country`; the top-level `city` and
    `country` are those of the hottest day. Ties are broken by ascending date, country and city.
    """
    normalized = history.withColumns(
        {**blank_names_as_null(), "date": F.col("obs_date").cast("string")}
    )
    nulls_last_keys = [
        key
        for name in ("date", *PLACE)
        for key in (F.isnull(name).alias(f"no_{name}"), name)
    ]
    records = normalized.agg(*(kind.best(*nulls_last_keys) for kind in RECORD_KINDS))
    fields = ("date", "value", "city", "country")
    return records.select(
        "hottest.city",
        "hottest.country",
        *(
            F.struct(*(f"{k.name}.{f}" for f in fields)).alias(k.document_field)
            for k in RECORD_KINDS
        ),
    )


def to_records_message(document: DataFrame) -> DataFrame:
    """Convert the records document to a message for the records topic, with the current timestamp."""
    now = F.current_timestamp()
    return to_messages(
        document, *document.columns, message_id=F.unix_micros(now), arrived_at=now
    )


def flatten_document(document: DataFrame) -> DataFrame:
    """Flatten the records document into columns such as `coldest_date` and `coldest_city`."""
    columns = [
        F.col(kind.document_field)[field].alias(f"{kind.name}_{field}")
        for kind in RECORD_KINDS
        for field in document.schema[kind.document_field].dataType.names
    ]
    return document.select("city", "country", *columns).drop(
        "hottest_city", "hottest_country"
    )


def compute_place_records(history: DataFrame) -> DataFrame:
    """Compute the all-time records per place, with the earliest date on which each was set."""
    records = (
        get_usable_rows(history)
        .groupBy(*PLACE)
        .agg(*(kind.best("obs_date") for kind in RECORD_KINDS))
    )
    columns = [
        F.col(kind.name)[field].alias(f"{kind.name}_{suffix}")
        for kind in RECORD_KINDS
        for field, suffix in (("obs_date", "date"), ("value", "value"))
    ]
    return records.select(*PLACE, *columns)


def compute_record_progression(history: DataFrame) -> DataFrame:
    """Return each day a place set a new all-time record, and how long the previous record stood."""
    preceding_window = preceding_rows_window(
        Window.partitionBy(*PLACE).orderBy("obs_date")
    )
    entries = (
        k.entry(F.min(k.standing(k.daily)).over(preceding_window).alias("to_beat"))
        for k in RECORD_KINDS
    )
    records = (
        compute_daily_extremes(history)
        .select(*PLACE_DAY, F.array(*entries).alias("entries"))
        .select(*PLACE_DAY, F.inline("entries"))
        .where(F.col("standing") < F.coalesce("to_beat", F.lit(float("inf"))))
    )
    record_window = Window.partitionBy(*PLACE, "record_kind").orderBy("obs_date")
    return records.select(
        *PLACE,
        "record_kind",
        "obs_date",
        "record_value",
        F.lag("record_value").over(record_window).alias("previous_value"),
        F.datediff("obs_date", F.lag("obs_date").over(record_window)).alias(
            "days_stood"
        ),
    )


def find_top_extreme_days(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most extreme city-days per country and record kind.

    The yearly extremes of a country's places are distinct city-days, so the Nth most extreme is a
    threshold that every top-N day must meet. Only rows that meet a threshold are shuffled.
    """
    usable_rows = get_usable_rows(history)
    yearly_extremes = usable_rows.groupBy(*PLACE, "year").agg(*extreme_aggregates())
    thresholds = (
        _top_n_per_country(yearly_extremes, top_n)
        .groupBy("country")
        .pivot("record_kind", [kind.name for kind in RECORD_KINDS])
        .agg(F.max(F.when(F.col("list_position") == top_n, F.col("standing"))))
    )
    meets_threshold = any_true(
        kind.standing(kind.daily) <= F.coalesce(kind.name, F.lit(float("inf")))
        for kind in RECORD_KINDS
    )
    candidates = (
        Lookup(thresholds, ["country"])
        .join(usable_rows, salt_by="obs_date")
        .where(meets_threshold)
    )
    daily_extremes = candidates.groupBy(*PLACE_DAY).agg(*extreme_aggregates())
    return _top_n_per_country(daily_extremes, top_n, "obs_date", "city").select(
        "country", "record_kind", "list_position", "city", "obs_date", "record_value"
    )


def _top_n_per_country(df: DataFrame, top_n: int, *tie_breakers: str) -> DataFrame:
    """Return the `top_n` rows per country and record kind.

    Spark applies the limit before the shuffle, so a large country sends few rows to its task.
    """
    rank_window = Window.partitionBy("country", "record_kind").orderBy(
        "standing", *tie_breakers
    )
    return (
        df.select("*", F.inline(F.array(*(kind.entry() for kind in RECORD_KINDS))))
        .where(F.col("standing").isNotNull())
        .withColumn("list_position", F.row_number().over(rank_window))
        .where(F.col("list_position") <= top_n)
    )


def compute_monthly_records(history: DataFrame) -> DataFrame:
    """Compute the records per place and calendar month, keeping the daily measure column names."""
    return get_usable_rows(history).groupBy(*PLACE_MONTH).agg(*extreme_aggregates())


def find_record_breakers(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per reading and monthly record it breaks. `readings` may be a stream."""
    matched = Lookup(records, PLACE_MONTH).join(
        with_month(readings), salt_by="reading_id"
    )
    comparisons = (
        k.entry(
            F.col(k.live).alias("observed_value"), k.standing(k.live).alias("challenge")
        )
        for k in RECORD_KINDS
    )
    return (
        matched.select(
            "reading_id", *PLACE, "event_time", F.inline(F.array(*comparisons))
        )
        .where(F.col("challenge") < F.col("standing"))
        .select(
            "reading_id",
            "record_kind",
            *PLACE,
            "event_time",
            "observed_value",
            "record_value",
        )
    )
