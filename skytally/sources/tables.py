"""The input tables, and readers for stored history and profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skytally import schemas
from skytally.sources import layouts
from skytally.sources.files import Location
from skytally.sources.layouts import TableLayout
from skytally.sources.topics import stream_parquet
from skytally.sources.versioned import VersionedTable, VersionLog

# Each table is stored in the data directory as `<name>.parquet`, either a file or a directory.
INPUT_TABLES = {
    "readings": schemas.READING,
    "reading_messages": schemas.MESSAGE,
    "daily_history": schemas.HISTORY,
    "history_messages": schemas.MESSAGE,
    "current_responses": schemas.CURRENT_RESPONSE,
    "archive_responses": schemas.ARCHIVE_RESPONSE,
    "geocode_responses": schemas.GEOCODE_RESPONSE,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    return stream_parquet(spark, table_path(data_dir, name), INPUT_TABLES[name])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read daily history from landed JSON, a Parquet table or a job's versioned daily table."""
    by_place, is_versioned = _detect_layout(spark, path)
    if by_place:
        return _read_stored_table(spark, path, layouts.LANDED_HISTORY, is_versioned)
    if is_versioned:
        return _read_stored_table(
            spark, path, layouts.DAYS, is_versioned, keys=schemas.PLACE_DAY
        )
    return TableLayout(schemas.HISTORY).read(spark, path)


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """Read the means and `wind_std` of any stored profile. `wind_std` is null unless enriched."""
    by_place, is_versioned = _detect_layout(spark, path)
    layout = layouts.profile_layout(schemas.DETECTION_PROFILE, by_place)
    return _read_stored_table(spark, path, layout, is_versioned)


def _detect_layout(spark: SparkSession, path: str) -> tuple[bool, bool]:
    """Return whether a stored table is partitioned by place and whether it is versioned."""
    names = Location(spark, path).names()
    is_versioned = any(name.startswith("version=") for name in names)
    if is_versioned:
        names = Location(spark, VersionLog(spark, path).newest_folder()).names()
    return any(name.startswith("country=") for name in names), is_versioned


def _read_stored_table(
    spark: SparkSession,
    path: str,
    layout: TableLayout,
    is_versioned: bool,
    keys: Sequence[str] = (),
) -> DataFrame:
    if is_versioned:
        return VersionedTable(spark, path, layout, keys).read()
    return layout.read(spark, path)
