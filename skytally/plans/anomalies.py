"""Plans for anomaly detection, outlier detection and threshold evaluation against the history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally import schemas
from skytally.jobs.backfill import rebuild_anomalies
from skytally.jobs.profiles import write_detection_profile
from skytally.operators import anomalies, episodes, outliers, profiles
from skytally.operators.history import get_usable_rows
from skytally.plans.replay import replay
from skytally.sources import layouts
from skytally.sources.archive import Archive
from skytally.sources.layouts import TableLayout
from skytally.sources.scratch import new_workspace
from skytally.sources.tables import read_table
from skytally.sources.topics import FileTopic, stream_parquet
from skytally.streaming import anomalies as streams
from skytally.streaming.running import StreamGroup, StreamRun, await_queries

# The first profile is built from history before this year; the second replaces it at year end.
_SWAP_YEAR = 2024


def _load_readings_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "readings"), read_table(
        spark, data_dir, "daily_history"
    )


def _load_readings_and_profile(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    readings, history = _load_readings_and_history(spark, data_dir)
    return readings, profiles.build_detection_profile(history)


def anomaly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the anomaly archive from all stored readings and return its rows."""
    archive = Archive(spark, new_workspace(spark, "anomalies"), layouts.ANOMALY_ARCHIVE)
    rebuild_anomalies(*_load_readings_and_history(spark, data_dir), archive)
    return archive.read()


def stream_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and archive anomalies from the readings stream, and return the archived rows."""
    job = replay(spark, data_dir, "readings", "detection")
    profile = profiles.build_detection_profile(
        read_table(spark, data_dir, "daily_history")
    )
    stored_profile = write_detection_profile(profile, f"{job.output}/profile").read()
    topic = FileTopic(spark, f"{job.output}/anomaly_topic")
    archive = Archive(spark, f"{job.output}/anomalies", layouts.ANOMALY_ARCHIVE)
    await_queries(
        *streams.start_detection(job.source, stored_profile, topic, archive, job.run)
    )
    return archive.read(all_places=True).select(*schemas.ANOMALY.names)


def stream_anomalies_profile_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay readings through one detection query, hot-swapping its profile at year end."""
    readings, history = _load_readings_and_history(spark, data_dir)
    swap_time = datetime(_SWAP_YEAR + 1, 1, 1, tzinfo=UTC)
    workspace = new_workspace(spark, "profile-swap")
    input_path = f"{workspace}/inbox"
    layout = TableLayout(schemas.READING)
    profile_store = streams.ProfileVersionStore(spark, f"{workspace}/profile")
    anomaly_table = streams.versioned_anomaly_table(spark, f"{workspace}/anomalies")
    run = StreamRun(spark, f"{workspace}/checkpoint", every="100 milliseconds")

    early_history = get_usable_rows(history).where(F.col("year") < _SWAP_YEAR)
    profile_store.publish(
        profiles.build_detection_profile(early_history),
        swap_time.replace(year=_SWAP_YEAR),
    )
    layout.write(readings.where(F.col("arrived_at") < swap_time), input_path)
    with StreamGroup() as group:
        source = stream_parquet(spark, input_path, layout.schema)
        (query,) = group.add(
            streams.start_versioned_detection(source, profile_store, anomaly_table, run)
        )
        profile_store.publish(profiles.build_detection_profile(history), swap_time)
        layout.write(readings.where(F.col("arrived_at") >= swap_time), input_path)
        query.processAllAvailable()
    return anomaly_table.read().select(
        "reading_id", "profile_version", "variable", "observed_value", "expected_value"
    )


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each anomaly rule for every reading."""
    return anomalies.flag_readings(*_load_readings_and_profile(spark, data_dir))


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly counts by type and the anomaly rate for each city and day."""
    return anomalies.count_daily_anomalies(*_load_readings_and_profile(spark, data_dir))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each city's anomalies into episodes to keep notification volume manageable."""
    return episodes.build_anomaly_episodes(
        anomalies.detect_anomalies(*_load_readings_and_profile(spark, data_dir))
    )


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the anomalies detected under each of 27 threshold combinations."""
    return anomalies.sweep_thresholds(*_load_readings_and_profile(spark, data_dir))


def anomaly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the anomaly rules on each year of history, using prior years as the baseline."""
    return anomalies.backtest(read_table(spark, data_dir, "daily_history"))


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's readings that have a valid profile, and the rest by reason."""
    readings, history = _load_readings_and_history(spark, data_dir)
    return anomalies.coverage(readings, profiles.build_seasonal_profile(history))


def quartile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings outside the historical IQR fences for their city and month."""
    return outliers.find_quartile_outliers(*_load_readings_and_history(spark, data_dir))


def reading_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's percentile rank within the history for its city and month."""
    return outliers.compute_percentile_ranks(
        *_load_readings_and_history(spark, data_dir)
    )
