"""Tests for streaming behavior across micro-batches."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skytally import schemas
from skytally.plans.live_sql import STREAM_ALERT_LEVEL_CHANGES
from skytally.sources.versioned import VersionedTable
from skytally.streaming import anomalies, readings
from skytally.streaming.episodes import EpisodeStore
from skytally.streaming.level_changes import LevelChangeStore
from skytally.streaming.outages import FeedOutageStore
from skytally.streaming.running import StreamGroup, StreamRun, await_queries
from skytally.streaming.serving import DailyServingStore
from tests.builders import (
    DEFAULT_PLACE,
    FileStreamSource,
    at_minute,
    day,
    make_df,
    make_reading,
    write_parquet,
)
from tests.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    corrupt_files,
    collect_values,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def run(spark, tmp_path):
    return StreamRun(spark, str(tmp_path / "checkpoint"))


@pytest.fixture
def running(spark, tmp_path):
    return StreamRun(spark, str(tmp_path / "checkpoint"), every="50 milliseconds")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def profile_with_mean(spark, avg_temperature):
    row = {
        **DEFAULT_PLACE,
        "month": 1,
        "avg_temperature": avg_temperature,
        "avg_wind_speed": 5.0,
    }
    return make_df(spark, schemas.DETECTION_PROFILE, [row])


def test_watermark_bounds_deduplication_state(spark, inbox, output, tmp_path):
    run = StreamRun(spark, str(tmp_path / "checkpoint"), state_in_memory=True)
    table = readings.observation_table(spark, output)
    for batch in ([(1, 0), (2, 500)], [(3, 500)], [(4, 0), (5, 1), (6, 490)]):
        inbox.deliver(make_reading(*reading_args) for reading_args in batch)
    query = readings.start_deduplication(inbox.stream(), table, run, lateness="1 hour")
    await_queries(query)
    assert collect_values(table.read(), "reading_id") == [1, 2, 6]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_readings_days_late_do_not_change_alert_levels(
    spark, inbox, run, output, tmp_path
):
    rng = Random(6)
    rows = [
        make_reading(
            90 * n,
            90 * (n - rng.choice([0, 0, 0, 1, 2, 20, 50, -20 * (n % 37 == 0)])),
            windspeed=rng.choice([None, 5.0, 15.0, 25.0]),
            temperature=rng.choice([None, None, 20.0, 40.0]),
        )
        for n in range(400)
    ]
    write_parquet(tmp_path / "readings.parquet", schemas.READING, rows)
    inbox.deliver(rows[:205])
    inbox.deliver(rows[205:])
    store = LevelChangeStore(spark, output)
    await_queries(store.start(inbox.stream(), run))
    assert_same_rows(
        store.changes.read(), run_sql(STREAM_ALERT_LEVEL_CHANGES, tmp_path)
    )


def test_late_alert_merges_two_episodes(spark, inbox, run, output):
    store = EpisodeStore(spark, output)
    columns = ("episode_start", "episode_end", "reading_count")
    inbox.deliver(
        make_reading(n, minute, windspeed=21.0) for n, minute in enumerate([0, 60, 121])
    )
    await_queries(store.start(inbox.stream(), run))
    assert store.read().count() == 3
    inbox.deliver(
        [make_reading(3, 30, windspeed=25.0), make_reading(4, -30, windspeed=21.0)]
    )
    await_queries(store.start(inbox.stream(), run))
    assert collect_rows(store.read(), *columns) == [
        (at_minute(-30), at_minute(60), 4),
        (at_minute(121), at_minute(121), 1),
    ]


def test_episode_extends_past_midnight_without_scanning_old_partitions(
    spark, inbox, run, output
):
    store = EpisodeStore(spark, output)
    inbox.deliver(
        [make_reading(1, -9000, windspeed=21.0), make_reading(2, -10, windspeed=21.0)]
    )
    await_queries(store.start(inbox.stream(), run))
    old_partition, recent_partition = sorted(Path(output).glob("*/period=*"))
    corrupt_files(old_partition.glob("*.parquet"))
    inbox.deliver([make_reading(3, 10, windspeed=21.0)])
    await_queries(store.start(inbox.stream(), run))
    recent_df = store.read(
        F.col("period") >= int(recent_partition.name.partition("=")[2])
    )
    assert collect_rows(recent_df, "episode_start", "episode_end") == [
        (at_minute(-10), at_minute(10))
    ]


def test_late_reading_splits_or_cancels_outage_but_never_opens_one(
    spark, inbox, run, output
):
    store = FeedOutageStore(spark, output)
    steps = [
        ([make_reading(n) for n in (0, 300, 350, 400, 450)], [(0, 300)]),
        ([make_reading(310)], [(0, 300)]),
        (
            [make_reading(30), make_reading(200), make_reading(530, city="")],
            [(30, 200), (200, 300), (450, None)],
        ),
        ([make_reading(250), make_reading(480)], [(30, 200)]),
    ]
    for batch, expected in steps:
        inbox.deliver(batch)
        await_queries(store.start(inbox.stream(), run))
        outages = collect_rows(store.read(), "last_seen", "resumed_at")
        assert outages == [
            (at_minute(start), end and at_minute(end)) for start, end in expected
        ]


def test_backfilled_history_supersedes_live_daily_values(spark, inbox, run, output):
    store = DailyServingStore(spark, output)
    columns = ("temp_max", "wind_max", "source", "hours_covered")
    inbox.deliver([make_reading(1, 0)])
    await_queries(store.start(inbox.stream(), run))
    assert collect_rows(store.read(), *columns) == [(10.0, 5.0, "live", 1)]
    store.land(
        make_df(spark, schemas.HISTORY, [day("2025-01-01", 12.0, wind_max=None)])
    )
    inbox.deliver([make_reading(2, 60, temperature=15.0, windspeed=7.0)])
    await_queries(store.start(inbox.stream(), run))
    assert collect_rows(store.read(), *columns) == [(12.0, 7.0, "mixed", 2)]


def test_outage_is_reported_before_feed_resumes(spark, inbox, running, output):
    store = FeedOutageStore(spark, output)
    columns = ("last_seen", "resumed_at", "silent_seconds")
    steps = [
        ([make_reading(0), make_reading(60, city=None)], []),
        ([make_reading(61, city=None)], [(at_minute(0), None, 61 * 60)]),
        ([make_reading(90)], [(at_minute(0), at_minute(90), 90 * 60)]),
    ]
    with StreamGroup() as group:
        (query,) = group.add(store.start(inbox.stream(), running))
        for batch, expected in steps:
            inbox.deliver(batch)
            query.processAllAvailable()
            assert collect_rows(store.read(), *columns) == expected


def test_level_change_store_recovers_from_crash_between_writes(
    spark, inbox, run, output, monkeypatch
):
    def crash(*args):
        raise InterruptedError

    inbox.deliver([make_reading(1, 10)])
    await_queries(LevelChangeStore(spark, output).start(inbox.stream(), run))
    late_reading = make_reading(2, 5, windspeed=30.0)
    duplicate_reading = make_reading(3, 10, windspeed=30.0)
    inbox.deliver(
        [
            late_reading,
            duplicate_reading,
            make_reading(4, 11, windspeed=None),
            make_reading(5, 11, windspeed=15.0),
        ]
    )
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(VersionedTable, "replace", crash)
        await_queries(LevelChangeStore(spark, output).start(inbox.stream(), run))
    inbox.deliver([make_reading(6, 12)])
    store = LevelChangeStore(spark, output)
    await_queries(store.start(inbox.stream(), run))
    assert collect_rows(
        store.changes.read(), "reading_id", "hazard", "old_level", "new_level"
    ) == [
        (5, "wind", "level_0", "level_1"),
        (6, "wind", "level_1", "level_0"),
    ]


def test_running_detector_picks_up_new_profile_version(spark, inbox, running, output):
    profile_store = anomalies.ProfileVersionStore(spark, f"{output}/profile")
    anomaly_table = anomalies.versioned_anomaly_table(spark, f"{output}/anomalies")
    profile_store.publish(profile_with_mean(spark, 20.0))
    with StreamGroup() as group:
        query = anomalies.start_versioned_detection(
            inbox.stream(), profile_store, anomaly_table, running
        )
        group.add(query)
        inbox.deliver([make_reading(1)])
        query.processAllAvailable()
        profile_store.publish(profile_with_mean(spark, 30.0), valid_from=at_minute(3))
        failing_profile_df = profile_with_mean(spark, 40.0).withColumn(
            "month", F.raise_error(F.lit("lost")).cast("int")
        )
        with pytest.raises(Exception, match="lost"):
            profile_store.publish(failing_profile_df, valid_from=at_minute(3))
        inbox.deliver([make_reading(2), make_reading(3)])
        query.processAllAvailable()
    assert collect_rows(
        anomaly_table.read(), "reading_id", "profile_version", "expected_value"
    ) == [
        (1, 1, 20.0),
        (2, 1, 20.0),
        (3, 2, 30.0),
    ]


def test_fan_out_starts_all_sinks_or_none(spark, inbox, running):
    with pytest.raises(Exception, match="path"):
        running.fan_out(
            sound=inbox.stream().writeStream.format("noop"),
            without_a_path=inbox.stream().writeStream.format("json"),
        )
    assert spark.streams.active == []
