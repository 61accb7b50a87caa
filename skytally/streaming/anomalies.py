"""Streaming jobs that compare live readings with history to detect anomalies and record extremes."""

from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import lru_cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skytally import schemas
from skytally.operators import anomalies
from skytally.operators.anomalies import DEFAULT_RULES, AnomalyRules
from skytally.operators.grading import graded_readings
from skytally.operators.lookups import Lookup
from skytally.operators.records import find_record_breakers
from skytally.schemas import (
    TIMESTAMP,
    INT,
    LONG,
    NUMBER,
    PLACE_KEY,
    PLACE_MONTH,
    STRING,
    build_schema,
)
from skytally.sources import layouts
from skytally.sources.archive import Archive
from skytally.sources.layouts import TableLayout
from skytally.sources.topics import FileTopic, Topic
from skytally.sources.versioned import VersionedTable, VersionLog
from skytally.streaming.running import StreamRun

RECORD_EXTREMES_LAYOUT = TableLayout(
    build_schema(
        build_schema(reading_id=LONG, record_kind=STRING),
        PLACE_KEY,
        event_time=TIMESTAMP,
        observed_value=NUMBER,
        record_value=NUMBER,
    )
)

_DETECTION_FIELDS = (
    "country",
    "city",
    "event_time",
    "temperature",
    "windspeed",
    "wind_alert_level",
)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def start_detection(
    source: DataFrame,
    profile: DataFrame,
    topic: Topic,
    archive: Archive,
    run: StreamRun,
    rules: AnomalyRules = DEFAULT_RULES,
) -> list[StreamingQuery]:
    """Publish each anomaly to `topic` and append it to `archive`.

    The run uses a snapshot of `profile` taken at startup. Pass the queries to `await_queries`,
    which stops them all if one fails.
    """

    def build_topic_sink(df: DataFrame) -> DataStreamWriter:
        return topic.sink(anomalies.to_anomaly_messages(df))

    def build_archive_sink(df: DataFrame) -> DataStreamWriter:
        return archive.sink(anomalies.with_archive_partitions(df))

    anomalies_df = anomalies.detect_anomalies(
        graded_readings(source, _DETECTION_FIELDS), profile, rules
    )
    # Kafka may duplicate messages, and checkpoints made against a shared copy are valid only for it.
    if not isinstance(topic, FileTopic) or run.shared_copy.exists():
        return run.share(
            anomalies_df, to_topic=build_topic_sink, to_archive=build_archive_sink
        )
    anomaly_columns = tuple(schemas.ANOMALY.names)
    messages = anomalies.to_anomaly_messages(anomalies_df, keep=anomaly_columns)
    return run.share(
        messages,
        via=replace(topic, extra_columns=anomaly_columns),
        to_archive=build_archive_sink,
    )


def start_record_watch(
    source: DataFrame, monthly_records: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Append to `path` each reading that breaks a record for its place and calendar month."""
    record_breakers = find_record_breakers(graded_readings(source), monthly_records)
    return run.start(RECORD_EXTREMES_LAYOUT.sink(record_breakers, path))


@dataclass(frozen=True)
class ProfileVersion:
    """A published profile version and the arrival time (epoch microseconds) from which it applies."""

    number: int
    folder: str
    valid_from: int


class ProfileVersionStore:
    """The version history of a profile. A version becomes visible only once it is fully written.

    Each reading is evaluated against the latest version valid at its arrival time, falling back to
    the first version. Results therefore do not depend on the detector's processing lag.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = VersionLog(spark, path)

    def publish(self, profile: DataFrame, valid_from: datetime | None = None) -> None:
        """Publish a version for readings that arrive at or after `valid_from` (default: now)."""
        micros = ((valid_from or datetime.now(UTC)) - _EPOCH) // timedelta(
            microseconds=1
        )
        with self._versions.publishing(since=None, label=str(micros)) as version_dir:
            layouts.DETECTION_PROFILE.write(profile, version_dir)

    def valid_between(
        self, start_micros: int, end_micros: int
    ) -> tuple[ProfileVersion, ...]:
        """Return the versions that apply to the given arrival time range, oldest first."""
        versions = [
            ProfileVersion(number, self._versions.folder(commit), int(commit.label))
            for number, commit in enumerate(self._versions.commits(), start=1)
        ]
        if not versions:
            raise FileNotFoundError("no edition of the profile has been published")
        start_number = max(
            (v.number for v in versions if v.valid_from <= start_micros), default=1
        )
        later_versions = (
            version
            for version in versions[start_number:]
            if version.valid_from <= end_micros
        )
        return (versions[start_number - 1], *later_versions)

    def lookup(self, versions: tuple[ProfileVersion, ...]) -> Lookup:
        """Combine `versions` into one lookup, keyed by place, month and `profile_version`."""

        def read_version(version: ProfileVersion) -> DataFrame:
            df = layouts.DETECTION_PROFILE.read(self.spark, version.folder)
            return df.withColumn("profile_version", F.lit(version.number))

        profile = reduce(DataFrame.union, map(read_version, versions))
        return Lookup(profile, [*PLACE_MONTH, "profile_version"])


def versioned_anomaly_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table that `start_versioned_detection` appends to."""
    return VersionedTable(
        spark, path, TableLayout(build_schema(schemas.ANOMALY, profile_version=INT))
    )


def start_versioned_detection(
    source: DataFrame,
    profile_store: ProfileVersionStore,
    table: VersionedTable,
    run: StreamRun,
    rules: AnomalyRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append anomalies to `table`, picking up new profile versions without a restart."""
    get_lookup = lru_cache(maxsize=1)(profile_store.lookup)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        arrival_micros = F.unix_micros("arrived_at")
        min_arrival, max_arrival = batch_df.agg(
            F.min(arrival_micros), F.max(arrival_micros)
        ).first()
        if min_arrival is None:
            return
        versions = profile_store.valid_between(min_arrival, max_arrival)
        version_col = F.lit(versions[0].number)
        for version in versions[1:]:
            version_col = F.when(
                arrival_micros >= version.valid_from, version.number
            ).otherwise(version_col)
        readings = graded_readings(batch_df).withColumn("profile_version", version_col)
        joined_df = get_lookup(versions).join(
            anomalies.with_month(readings), salt_by="reading_id"
        )
        table.add(anomalies.filter_anomalies(joined_df, rules), label)
        table.tidy()

    return run.for_each_batch(source, process_batch)
