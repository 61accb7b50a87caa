"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from skytally import schemas
from skytally.operators import anomalies, records
from skytally.operators.grading import to_archive_format
from skytally.operators.lookups import NUM_SALT_BUCKETS, Lookup, get_broadcast_threshold
from skytally.operators.profiles import build_seasonal_profile
from skytally.sources import layouts
from skytally.sources.layouts import TableLayout
from skytally.sources.tables import read_table
from skytally.sources.topics import FileTopic, stream_parquet
from skytally.streaming.running import StreamRun, await_queries
from tests.builders import DEFAULT_PLACE, make_df, make_reading
from tests.compare import collect_values

BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
ROWS = 60_000
SKEW_JOIN_SETTINGS = {
    BROADCAST_LIMIT: "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def plan_of(capsys):
    """Return a function that executes a DataFrame and returns its final physical plan."""

    def get_executed_plan(df):
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_executed_plan


@pytest.fixture
def skewed_readings(spark):
    """Return readings skewed so that one third of the rows belong to the default city."""
    city = F.when(F.col("id") % 3 == 0, DEFAULT_PLACE["city"]).otherwise(
        (F.col("id") % 100).cast("string")
    )
    literal_columns = {
        name: F.lit(value) for name, value in make_reading(0, winddirection=0.0).items()
    }
    return spark.range(ROWS, numPartitions=8).withColumns(
        {**literal_columns, "reading_id": F.xxhash64("id"), "city": city}
    )


@pytest.fixture
def skewed_stream(spark, skewed_readings, tmp_path):
    TableLayout(schemas.READING).write(skewed_readings, str(tmp_path / "inbox"))
    return stream_parquet(spark, str(tmp_path / "inbox"), schemas.READING)


@pytest.fixture
def profile(spark):
    return make_df(
        spark,
        schemas.DETECTION_PROFILE,
        [{**DEFAULT_PLACE, "month": 1, "avg_temperature": 30.0}],
    )


@pytest.mark.parametrize(
    ("setting", "size"), [("-1", -1), ("512", 512), ("10MB", 10 << 20), ("1g", 1 << 30)]
)
def test_broadcast_threshold_matches_session_config(spark, configure, setting, size):
    configure({BROADCAST_LIMIT: setting})
    assert get_broadcast_threshold(spark) == size


def test_lookup_is_broadcast_only_within_threshold(spark, configure):
    configure({BROADCAST_LIMIT: "1k"})
    for length, is_small in ((100, True), (2_000, False)):
        places_df = make_df(spark, schemas.PLACE_KEY, [{"country": "x" * length}])
        assert Lookup(places_df, schemas.PLACE).is_small == is_small


def test_anomaly_detection_broadcasts_small_profile_without_shuffle(
    skewed_readings, profile, plan_of
):
    plan = plan_of(anomalies.detect_anomalies(skewed_readings, profile))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_large_profile_join_salts_hot_key_across_partitions(
    skewed_readings, profile, configure
):
    configure({BROADCAST_LIMIT: "-1", "spark.sql.adaptive.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": str(8 * NUM_SALT_BUCKETS)})
    anomalies_df = anomalies.detect_anomalies(skewed_readings, profile)
    rows_per_partition = [
        row["count"]
        for row in anomalies_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == ROWS / 3
    assert max(rows_per_partition) < ROWS / 3 / 4


def test_unsalted_lookup_allows_aqe_skew_join(skewed_readings, configure, plan_of):
    configure(SKEW_JOIN_SETTINGS)
    city_counts = Lookup(skewed_readings.groupBy("city").count(), ["city"])
    assert "skew=true" in plan_of(city_counts.join(skewed_readings))


def test_stream_join_with_large_profile_splits_hot_key(
    spark, skewed_stream, profile, configure, tmp_path
):
    configure(SKEW_JOIN_SETTINGS)
    topic = FileTopic(spark, str(tmp_path / "topic"))
    sink = topic.sink(
        anomalies.to_anomaly_messages(
            anomalies.detect_anomalies(skewed_stream, profile)
        )
    )
    await_queries(StreamRun(spark, str(tmp_path / "checkpoint")).start(sink))
    rows_per_file = collect_values(
        topic.read().groupBy(F.input_file_name()).count(), "count"
    )
    assert sum(rows_per_file) == ROWS / 3
    assert max(rows_per_file) < ROWS / 3 / 2


def test_skewed_partition_is_written_by_multiple_tasks(
    skewed_readings, configure, tmp_path
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "160k"})
    layouts.READING_ARCHIVE.write(to_archive_format(skewed_readings), str(tmp_path))
    assert len(list(tmp_path.glob("*/city=Alba/*.json"))) > 1


def test_seasonal_profile_prunes_columns_and_shuffles_once(
    spark, small_tables, plan_of
):
    plan = plan_of(
        build_seasonal_profile(read_table(spark, small_tables, "daily_history"))
    )
    assert "temp_min" not in plan
    assert len(re.findall(r"^\(\d+\) ShuffleQueryStage", plan, re.MULTILINE)) == 1
    assert "partial_avg" in plan


def test_top_extreme_days_applies_partial_window_limit_before_shuffle(
    spark, small_tables, plan_of
):
    plan = plan_of(
        records.find_top_extreme_days(read_table(spark, small_tables, "daily_history"))
    )
    assert re.search(r"row_number\(\), 10, Partial", plan)
