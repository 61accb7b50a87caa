"""Tests that streaming output is unaffected by batch boundaries, restarts and batch replays.

Each job receives the edge-case tables in several batches. It is stopped partway through, its last
checkpoint commit is deleted to simulate a crash, and it is restarted. The output must match the
job's reference SQL query over the full tables.
"""

from pathlib import Path

import pytest

from skytally.operators.anomalies import detect_anomalies
from skytally.operators.grading import graded_readings
from skytally.operators.profiles import build_detection_profile
from skytally.operators.records import compute_monthly_records
from skytally.plans import dashboard_sql, history_sql, live_sql
from skytally.sources import layouts
from skytally.sources.tables import INPUT_TABLES, read_table
from skytally.sources.topics import FileTopic
from skytally.streaming import anomalies, feeds, readings
from skytally.streaming.episodes import EpisodeStore
from skytally.streaming.history import start_landing
from skytally.streaming.level_changes import LevelChangeStore
from skytally.streaming.outages import FeedOutageStore
from skytally.streaming.running import StreamRun, await_queries
from skytally.streaming.speed_layer import SpeedLayer
from tests.awkward import generate_edge_case_rows
from tests.builders import FileStreamSource
from tests.compare import assert_same_rows, run_sql, collect_values

NUM_BATCHES = 3


def delete_last_commits(checkpoint_dir: Path) -> None:
    for commits_dir in checkpoint_dir.rglob("commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


class RecoveryHarness:
    def __init__(self, spark, work_dir, data_dir):
        self.spark = spark
        self.folder = work_dir
        self.data_dir = data_dir
        self.output = str(work_dir / "output")
        self.history = read_table(spark, data_dir, "daily_history")

    def run(self, run_to_completion, table="readings"):
        schema = INPUT_TABLES[table]
        rows = sorted(
            generate_edge_case_rows(table),
            key=lambda row: (row["arrived_at"], row[schema.names[0]]),
        )
        batch_size = -(-len(rows) // NUM_BATCHES)
        *initial_batches, last_batch = (
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        )
        source = FileStreamSource(self.spark, self.folder / "inbox", schema)
        run = StreamRun(self.spark, str(self.folder / "checkpoint"))
        for batch in initial_batches:
            source.deliver(batch[::-1])
        run_to_completion(source.stream(), run)
        delete_last_commits(self.folder / "checkpoint")
        source.deliver(last_batch[::-1])
        run_to_completion(source.stream(), run)

    def run_job(self, start_job, *outputs, table="readings"):
        def run_to_completion(source_df, run):
            queries = start_job(source_df, *outputs, run)
            await_queries(*(queries if isinstance(queries, list) else [queries]))

        self.run(run_to_completion, table)

    def expect(self, actual_df, reference_sql):
        expected = run_sql(reference_sql, self.data_dir)
        assert_same_rows(actual_df.select(*expected.column_names), expected)


@pytest.fixture
def trial(spark, tmp_path, awkward_tables):
    return RecoveryHarness(spark, tmp_path, awkward_tables)


def test_grading(spark, trial):
    topic = FileTopic(spark, trial.output)
    trial.run_job(readings.start_grading, topic, table="reading_messages")
    graded_df = graded_readings(topic.read()).withColumnRenamed(
        "reading_id", "message_id"
    )
    trial.expect(graded_df, live_sql.STREAM_ALERT_GRADING)


def test_deduplication(spark, trial):
    table = readings.observation_table(spark, trial.output)
    trial.run_job(readings.start_deduplication, table)
    trial.expect(table.read(), live_sql.STREAM_DEDUP_READINGS)


def test_episodes(spark, trial):
    store = EpisodeStore(spark, trial.output)
    trial.run_job(store.start)
    trial.expect(store.read(), live_sql.STREAM_ALERT_EPISODES)


def test_level_changes(spark, trial):
    store = LevelChangeStore(spark, trial.output)
    trial.run_job(store.start)
    trial.expect(store.changes.read(), live_sql.STREAM_ALERT_LEVEL_CHANGES)


def test_outages(spark, trial):
    store = FeedOutageStore(spark, trial.output)
    trial.run_job(store.start)
    trial.expect(store.read(), live_sql.STREAM_FEED_OUTAGES)


def test_record_watch(spark, trial):
    trial.run_job(
        anomalies.start_record_watch,
        compute_monthly_records(trial.history),
        trial.output,
    )
    trial.expect(
        anomalies.RECORD_EXTREMES_LAYOUT.read(spark, trial.output),
        live_sql.STREAM_RECORD_BREAKERS,
    )


def test_reading_feed(spark, trial):
    feed = feeds.reading_feed(spark, trial.output)
    trial.run_job(
        lambda source_df, run: feeds.start_feed(graded_readings(source_df), feed, run)
    )
    trial.expect(feed.read(), dashboard_sql.STREAM_LATEST_READINGS)


def test_anomaly_feed(spark, trial):
    feed = feeds.anomaly_feed(spark, trial.output)
    profile_df = build_detection_profile(trial.history)
    trial.run_job(
        lambda source_df, run: feeds.start_feed(
            detect_anomalies(source_df, profile_df), feed, run
        )
    )
    trial.expect(feed.read(), dashboard_sql.STREAM_LATEST_ANOMALIES)


def test_landing_routes_each_message_to_exactly_one_output(spark, trial):
    output_dirs = f"{trial.output}/landed", f"{trial.output}/quarantine"
    trial.run_job(start_landing, *output_dirs, table="history_messages")
    landed_df = layouts.LANDED_MESSAGES.read(spark, output_dirs[0])
    trial.expect(landed_df, history_sql.STREAM_LAND_HISTORY)
    combined_df = landed_df.unionByName(
        layouts.QUARANTINE.read(spark, output_dirs[1]), allowMissingColumns=True
    )
    expected_ids = sorted(
        row["message_id"] for row in generate_edge_case_rows("history_messages")
    )
    assert collect_values(combined_df, "message_id") == expected_ids


def test_speed_layer(spark, trial):
    layer = SpeedLayer(spark, trial.output)
    profile_df = build_detection_profile(trial.history)
    trial.run(
        lambda source_df, run: layer.run(source_df, profile_df, run),
        table="reading_messages",
    )
    trial.expect(layer.account(), live_sql.SPEED_LAYER_RUN)

    timestamped_count = (
        layer.reading_archive.read().where("event_time IS NOT NULL").count()
    )
    assert (
        sum(collect_values(layer.windows.read(), "total_wind_alerts"))
        == 5 * timestamped_count
    )
    for feed, topic in [
        (layer.reading_feed, layer.graded_topic),
        (layer.anomaly_feed, layer.anomaly_topic),
    ]:
        latest_messages = (
            topic.read().orderBy(["arrived_at", "message_id"], ascending=False).take(50)
        )
        feed_ids = collect_values(feed.read(), "reading_id", by="feed_position")
        assert feed_ids == [message.message_id for message in latest_messages]
