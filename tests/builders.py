"""Builders for small test inputs: rows, DataFrames, Parquet files and streams."""

import json
import os
import time
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally import schemas
from skytally.sources.topics import stream_parquet

START = datetime(2025, 1, 1, tzinfo=UTC)
DEFAULT_PLACE = {"country": "Norland", "city": "Alba"}


def at_minute(minutes: float) -> datetime:
    """Return the timestamp `minutes` minutes after `START`."""
    return START + timedelta(minutes=minutes)


def make_reading(reading_id: int, minute: float | None = 0, **values: object) -> dict:
    """Build a non-alerting reading for `DEFAULT_PLACE` at `minute`. Readings arrive in ID order."""
    return {
        "reading_id": reading_id,
        "arrived_at": at_minute(reading_id),
        "event_time": None if minute is None else at_minute(minute),
        **DEFAULT_PLACE,
        "latitude": 10.0,
        "longitude": 20.0,
        "temperature": 10.0,
        "windspeed": 5.0,
        **values,
    }


def day(obs_date: object, temp_max: float | None = 10.0, **values: object) -> dict:
    """Build a daily history row for `DEFAULT_PLACE`."""
    date_str = None if obs_date is None else str(obs_date)
    return {
        **DEFAULT_PLACE,
        "obs_date": date_str,
        "temp_max": temp_max,
        "temp_min": 0.0,
        "wind_max": 5.0,
        **values,
    }


def make_messages(*payloads: str | dict | None, first_id: int = 0) -> list[dict]:
    """Build messages that arrive in the given order. Dict payloads are serialized as JSON."""
    return [
        {
            "message_id": message_id,
            "arrived_at": at_minute(message_id),
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for message_id, payload in enumerate(payloads, first_id)
    ]


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dict rows; missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: StructType, rows: Iterable[dict]) -> None:
    """Write dict rows to a single Parquet file."""
    pq.write_table(_to_arrow_table(schema, rows), path)


class FileStreamSource:
    """A directory-backed streaming source that reads one file per micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: Path,
        schema: StructType = schemas.READING,
    ):
        self._spark = spark
        self._schema = schema
        self._deliveries = 0
        self.folder = source_dir
        source_dir.mkdir()

    def deliver(self, rows: Iterable[dict]) -> None:
        """Write `rows` to a new file, which the stream reads after all earlier files."""
        self._deliveries += 1
        temp_path = self.folder / ".draft"
        write_parquet(temp_path, self._schema, rows)
        mtime = time.time() + self._deliveries
        os.utime(temp_path, (mtime, mtime))
        temp_path.rename(self.folder / f"{self._deliveries}.parquet")

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the source directory."""
        return stream_parquet(
            self._spark, str(self.folder), self._schema, files_per_batch=1
        )
