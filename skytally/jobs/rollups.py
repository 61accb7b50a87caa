"""Rollup tables for readings and history. Reruns overwrite the rows they cover."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skytally import schemas
from skytally.operators import history, readings, sketches
from skytally.schemas import (
    TIMESTAMP,
    INT,
    LONG,
    NUMBER,
    PLACE,
    PLACE_DAY,
    PLACE_KEY,
    build_schema,
)
from skytally.sources.layouts import TableLayout
from skytally.sources.versioned import VersionedTable

_HOURLY_SCHEMA = build_schema(
    PLACE_KEY,
    hour_start=TIMESTAMP,
    observations=LONG,
    avg_temperature=NUMBER,
    min_temperature=NUMBER,
    max_temperature=NUMBER,
    avg_windspeed=NUMBER,
    max_windspeed=NUMBER,
)


def _upsert(
    df: DataFrame, path: str, layout: TableLayout, keys: Sequence[str]
) -> VersionedTable:
    table = VersionedTable(df.sparkSession, path, layout, keys)
    table.add(df)
    table.tidy()
    return table


def write_hourly_rollup(readings_df: DataFrame, path: str) -> VersionedTable:
    """Upsert aggregates per place and hour. The input must contain complete hours."""
    return _upsert(
        readings.aggregate_hourly(readings_df),
        path,
        TableLayout(_HOURLY_SCHEMA),
        keys=(*PLACE, "hour_start"),
    )


def write_daily_rollup(readings_df: DataFrame, path: str) -> VersionedTable:
    """Upsert daily aggregates as history rows, which `read_history` can load as profile input."""
    layout = TableLayout(build_schema(schemas.DAY, hours_covered=INT))
    return _upsert(readings.daily(readings_df), path, layout, keys=PLACE_DAY)


def write_deduplicated_history(history_df: DataFrame, path: str) -> VersionedTable:
    """Write the history deduplicated by place and day, without modifying the input."""
    layout = TableLayout(build_schema(schemas.DAY, copies=LONG))
    table = VersionedTable(history_df.sparkSession, path, layout, keys=PLACE_DAY)
    table.replace(history.deduplicate(history_df))
    return table


def write_yearly_sketches(history_df: DataFrame, path: str) -> VersionedTable:
    """Upsert a quantile sketch per country and year. The input must contain complete years."""
    layout = TableLayout(sketches.YEAR_SUMMARY_SCHEMA)
    return _upsert(
        sketches.build_yearly_sketches(history_df),
        path,
        layout,
        keys=("country", "year"),
    )
