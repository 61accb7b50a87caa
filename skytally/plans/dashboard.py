"""Plans that build the dashboard's feeds, lists and chart series."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.anomalies import detect_anomalies
from skytally.operators.feeds import build_chart_series, build_dashboard_lists
from skytally.operators.grading import graded_readings
from skytally.operators.profiles import build_detection_profile
from skytally.plans.replay import replay
from skytally.sources.tables import read_table
from skytally.streaming import feeds
from skytally.streaming.running import await_queries


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream graded readings into a feed and return the latest 50 by arrival time."""
    job = replay(spark, data_dir, "readings", "reading-feed")
    feed = feeds.reading_feed(spark, job.output)
    await_queries(feeds.start_feed(graded_readings(job.source), feed, job.run))
    return feed.read().drop("arrived_at")


def stream_latest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream anomalies into a feed and return the latest 50 by arrival time."""
    job = replay(spark, data_dir, "readings", "anomaly-feed")
    profile = build_detection_profile(read_table(spark, data_dir, "daily_history"))
    feed = feeds.anomaly_feed(spark, job.output)
    await_queries(
        feeds.start_feed(detect_anomalies(job.source, profile), feed, job.run)
    )
    return feed.read().drop("arrived_at")


def dashboard_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest readings and the ten latest anomalies."""
    readings = read_table(spark, data_dir, "readings")
    profile = build_detection_profile(read_table(spark, data_dir, "daily_history"))
    return build_dashboard_lists(readings, detect_anomalies(readings, profile))


def dashboard_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature and wind speed for the 20 latest readings, oldest first."""
    return build_chart_series(read_table(spark, data_dir, "readings"))
