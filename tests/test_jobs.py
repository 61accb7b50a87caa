"""Test batch job outputs and rerun behavior."""

import json

import pyarrow.parquet as pq
import pytest

from skytally import schemas
from skytally.jobs import history, ingest, profiles, rollups, topics
from skytally.jobs.batch_layer import BatchLayer
from skytally.jobs.running_profile import IncrementalProfile
from skytally.operators.anomalies import AnomalyRules
from skytally.operators.history import deduplicate
from skytally.operators.profiles import (
    build_detection_profile,
    enrich_with_profile_stats,
    build_seasonal_profile,
)
from skytally.plans import ingestion_sql, profiles_sql
from skytally.sources.layouts import ANOMALY_ARCHIVE, READING_ARCHIVE
from skytally.sources.tables import read_history, read_profile, read_table
from skytally.sources.topics import FileTopic
from skytally.streaming.anomalies import start_detection
from tests.builders import (
    DEFAULT_PLACE,
    at_minute,
    day,
    make_df,
    make_messages,
    make_reading,
)
from tests.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    corrupt_files,
    collect_values,
)


def make_history_messages_df(spark, *days, first_id=0):
    payloads = (
        {
            **DEFAULT_PLACE,
            "date": date,
            "temp_max": temp_max,
            "temp_min": 0,
            "wind_max": 5,
        }
        for date, temp_max in days
    )
    return make_df(spark, schemas.MESSAGE, make_messages(*payloads, first_id=first_id))


def read_payloads(topic):
    return [
        json.loads(text)
        for text in collect_values(topic.read(), "payload", by="message_id")
    ]


def test_publishes_current_weather_with_requested_coordinates(spark, tmp_path):
    weather = {
        "temperature": 1.5,
        "windspeed": 2.0,
        "winddirection": 90.0,
        "time": "soon",
    }
    body = json.dumps({"latitude": 0, "longitude": 0, "current_weather": weather})
    requests = [
        DEFAULT_PLACE,
        {**DEFAULT_PLACE, "city": "Lost"},
        {"asked_latitude": "1.50", "asked_longitude": "2"},
    ]
    responses = make_df(
        spark,
        schemas.CURRENT_RESPONSE,
        (
            {"response_id": n, "fetched_at": at_minute(n), "body": body, **r}
            for n, r in enumerate(requests)
        ),
    )
    position = {"latitude": 10.0, "longitude": 20.0}
    geocode_response = {
        "response_id": 1,
        "fetched_at": at_minute(0),
        **DEFAULT_PLACE,
        "results": [position],
    }
    topic = FileTopic(spark, str(tmp_path / "live"))
    report = ingest.unlocated_report_table(spark, str(tmp_path / "report"))

    ingest.publish_current_by_city(
        responses,
        make_df(spark, schemas.GEOCODE_RESPONSE, [geocode_response]),
        topic,
        report,
    )
    ingest.publish_current_by_coordinate(responses, topic)

    assert read_payloads(topic) == [
        {**DEFAULT_PLACE, **position, **weather},
        {"latitude": "1.50", "longitude": "2", **weather},
    ]
    assert collect_rows(report.read()) == [("Norland", "Lost", 1)]


def test_landing_twice_appends_duplicates(spark, tmp_path):
    for _ in range(2):
        history.land(make_history_messages_df(spark, ("2020-01-01", 30)), str(tmp_path))
    profile = build_seasonal_profile(read_history(spark, str(tmp_path)))
    assert collect_rows(profile) == [("Norland", "Alba", 1, 30.0, 5.0, 1.0, 2)]


def test_all_time_records_payload_is_nested_with_numeric_values(spark, tmp_path):
    days = [
        day("2020-01-02", 30.0, temp_min=None),
        day("2020-01-03", 30.0, city="Brae", wind_max=9.5),
    ]
    topic = FileTopic(spark, str(tmp_path))
    history.publish_all_time_records(make_df(spark, schemas.HISTORY, days), topic)
    brae = {**DEFAULT_PLACE, "city": "Brae", "date": "2020-01-03"}
    assert read_payloads(topic) == [
        {
            **DEFAULT_PLACE,
            "hottest_day": {**DEFAULT_PLACE, "date": "2020-01-02", "value": 30.0},
            "coldest_day": {**brae, "value": 0.0},
            "strongest_wind": {**brae, "value": 9.5},
        }
    ]


def test_rerun_overwrites_profile_and_preserves_all_null_columns(spark, tmp_path):
    for city in ("Gone", "Alba"):
        days = make_df(spark, schemas.HISTORY, [day("2020-01-01", city=city)])
        profile_table = profiles.write_profile(days, str(tmp_path / "profile"))
    profiles.write_enriched_profile(profile_table.read(), str(tmp_path / "enriched"))
    for name in ("profile", "enriched"):
        profile = read_profile(spark, str(tmp_path / name))
        assert collect_rows(profile) == [("Norland", "Alba", 1, 10.0, 5.0, 0.0, None)]


def test_enrichment_handles_multiple_profile_rows_per_key(spark):
    rows = (
        {**DEFAULT_PLACE, "month": 1, "avg_temperature": t, "avg_wind_speed": 5.0}
        for t in (1, 2, 3, 99)
    )
    enriched = enrich_with_profile_stats(make_df(spark, schemas.PROFILE, rows))
    columns = (
        "temp_std",
        "temp_min",
        "temp_q25",
        "temp_median",
        "temp_q75",
        "temp_max",
    )
    assert collect_rows(enriched, *columns) == [(1.0, 1.0, 1.0, 2.0, 3.0, 3.0)] * 3


def test_cleaned_rebuild_leaves_no_stale_profile_data(spark, tmp_path):
    rows = [
        day("2020-01-01", 10.0),
        day("2020-01-01", 100.0),
        day("2020-01-02", 20.0, city="ALBA"),
    ]
    days = make_df(spark, schemas.HISTORY, rows)
    table = profiles.write_enriched_profile(
        build_seasonal_profile(days), str(tmp_path), days
    )
    changes = profiles.rebuild_cleaned_profile(
        table, days, make_df(spark, schemas.READING, [])
    )
    assert collect_rows(
        changes, "city", "change", "old_temperature", "new_temperature"
    ) == [
        ("ALBA", "removed", 20.0, None),
        ("Alba", "kept", 55.0, 15.0),
    ]
    json_df = spark.read.schema(schemas.ENRICHED_PROFILE).json(str(tmp_path))
    assert collect_rows(json_df, "city", "avg_temperature") == [("Alba", 15.0)]


def test_imputes_missing_month_by_inverse_square_distance(spark, tmp_path):
    latitudes = {"Alba": 0.0, "Near": 1.0, "Far": -2.0, "Too far": 3.0}
    places = (
        {**DEFAULT_PLACE, "city": c, "latitude": lat, "longitude": 0.0}
        for c, lat in latitudes.items()
    )
    max_temps = {"Near": 10.0, "Far": 20.0, "Too far": 40.0}
    days = make_df(
        spark,
        schemas.HISTORY,
        (day("2020-01-01", t, city=c) for c, t in max_temps.items()),
    )
    profiles.write_estimates(
        days, make_df(spark, schemas.READING, places), str(tmp_path)
    )
    estimates = read_profile(spark, str(tmp_path)).dropna(subset="avg_temperature")
    expected = ("Alba", 1, pytest.approx((4 * 10 + 20) / 5))
    assert collect_rows(estimates, "city", "month", "avg_temperature") == [expected]


def test_merge_is_idempotent(spark, tmp_path):
    table = history.CorrectedHistory(spark, str(tmp_path))
    table.store(
        deduplicate(
            make_df(spark, schemas.HISTORY, [day("2020-01-01"), day("2020-01-02")])
        )
    )
    updates = make_history_messages_df(
        spark,
        ("2020-01-01", 10),
        ("2020-01-02", 11),
        ("2020-01-02", 12),
        ("2020-01-03", 13),
    )
    table.merge(updates)
    assert collect_values(table.read(), "change", by="obs_date") == [
        "unchanged",
        "updated",
        "inserted",
    ]
    table.merge(updates)
    assert collect_values(table.read(), "change") == ["unchanged"] * 3
    assert collect_values(
        read_history(spark, str(tmp_path)), "temp_max", by="obs_date"
    ) == [10, 12, 13]


def test_merge_reads_only_affected_year_partitions(spark, tmp_path):
    table = history.CorrectedHistory(spark, str(tmp_path))
    table.store(
        deduplicate(
            make_df(spark, schemas.HISTORY, [day("2019-01-01"), day("2020-01-01")])
        )
    )
    corrupt_files(tmp_path.glob("*/period=2019/*.parquet"))
    for temp_max in (11, 12):
        table.merge(make_history_messages_df(spark, ("2020-01-01", temp_max)))
    assert collect_values(
        spark.read.parquet(str(tmp_path / "version=3")), "change"
    ) == ["updated"]


def test_refresh_counts_each_message_once_regardless_of_order(spark, tmp_path):
    profile = IncrementalProfile(spark, str(tmp_path))
    profile.build(
        make_df(spark, schemas.HISTORY, [day("2020-01-01", 10.0, wind_max=2.0)])
    )
    later_messages = make_history_messages_df(spark, ("2020-01-02", 20), first_id=5)
    profile.refresh(later_messages.union(later_messages))
    profile.refresh(
        later_messages.union(make_history_messages_df(spark, ("2020-01-03", 30)))
    )
    columns = ("day_rows", "new_rows", "avg_temperature", "wind_std")
    assert collect_rows(profile.read(), *columns) == [
        (3, 1, 20.0, pytest.approx(3**0.5))
    ]

    corrupt_files(tmp_path.glob("version=2/applied/*.parquet"))
    profile.refresh(later_messages)
    assert collect_rows(profile.read(), "day_rows", "new_rows") == [(3, 0)]
    profile.build(make_df(spark, schemas.HISTORY, []))
    profile.refresh(later_messages)
    assert collect_rows(profile.read(), "day_rows", "new_rows") == [(1, 1)]


def test_hourly_rollup_rerun_replaces_only_affected_hours(spark, tmp_path):
    initial_readings = [
        make_reading(1, 0),
        make_reading(2, 60),
        make_reading(3, 60, city="Brae"),
    ]
    rollups.write_hourly_rollup(
        make_df(spark, schemas.READING, initial_readings), str(tmp_path)
    )
    rerun_readings = [make_reading(2, 60), make_reading(4, 61)]
    table = rollups.write_hourly_rollup(
        make_df(spark, schemas.READING, rerun_readings), str(tmp_path)
    )
    assert collect_rows(table.read(), "city", "hour_start", "observations") == [
        ("Alba", at_minute(0), 1),
        ("Alba", at_minute(60), 2),
        ("Brae", at_minute(60), 1),
    ]


def test_daily_rollup_rerun_does_not_double_count_in_profile(spark, tmp_path):
    for temp_max in (20.0, 30.0):
        readings = make_df(
            spark,
            schemas.READING,
            [make_reading(1), make_reading(2, temperature=temp_max)],
        )
        rollups.write_daily_rollup(readings, str(tmp_path))
    profile = build_seasonal_profile(read_history(spark, str(tmp_path)))
    assert collect_rows(profile, "month", "avg_temperature", "day_rows") == [
        (1, 30.0, 1)
    ]


def test_export_preserves_order_across_files(
    spark, tmp_path, awkward_tables, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    topic_dfs = {
        n: read_table(spark, awkward_tables, n)
        for n in ("reading_messages", "history_messages")
    }
    exported = topics.export_in_order(topic_dfs, str(tmp_path / "export"))
    assert_same_rows(
        exported.drop("arrived_at"), run_sql(ingestion_sql.TOPIC_DUMP, awkward_tables)
    )
    for name, topic_df in topic_dfs.items():
        files = sorted((tmp_path / "export" / f"topic={name}").glob("*.parquet"))
        positions = [
            n for f in files for n in pq.read_table(f)["topic_position"].to_pylist()
        ]
        assert len(files) > 1
        assert positions == list(range(topic_df.count()))


def test_every_live_message_is_either_accepted_or_quarantined(
    spark, tmp_path, awkward_tables
):
    live_messages = read_table(spark, awkward_tables, "reading_messages")
    accepted, quarantined = topics.quarantine_live(
        live_messages, str(tmp_path / "split")
    )
    output_ids = collect_values(accepted, "reading_id") + collect_values(
        quarantined, "message_id"
    )
    assert sorted(output_ids) == collect_values(live_messages, "message_id")
    assert accepted.schema == schemas.READING
    assert None not in collect_values(accepted, "event_time")


def test_batch_layer_resumes_without_duplicating_history(
    spark, tmp_path, awkward_tables
):
    class FlakyTopic(FileTopic):
        def publish(self, messages):
            super().publish(messages.where("message_id % 3 = 0"))
            raise ConnectionError

    class UnreachableTopic(FileTopic):
        def publish(self, messages):
            raise ConnectionError

    base_dir = str(tmp_path)
    topic_path = str(tmp_path / "history_topic")
    inputs = [
        read_table(spark, awkward_tables, f"{n}_responses")
        for n in ("archive", "geocode")
    ]
    with pytest.raises(ConnectionError):
        BatchLayer(spark, base_dir, history_topic=FlakyTopic(spark, topic_path)).run(
            *inputs, "night"
        )
    with pytest.raises(ConnectionError):
        BatchLayer(spark, base_dir, records_topic=UnreachableTopic(spark, "")).run(
            *inputs, "night"
        )
    layer = BatchLayer(
        spark, base_dir, history_topic=UnreachableTopic(spark, topic_path)
    )
    layer.run(*inputs, "night")

    expected = run_sql(profiles_sql.BATCH_LAYER_RUN, awkward_tables)
    assert_same_rows(layer.enriched.read().select(*expected.column_names), expected)
    assert len(layer.history.versions.commits()) == 1
    assert layer.records_topic.read().count() == 1
    assert all(
        months < 12 for months in collect_values(layer.incomplete.read(), "nb_months")
    )


def test_batch_layer_deduplicates_redelivered_messages(spark, tmp_path, awkward_tables):
    class ResendingTopic(FileTopic):
        def publish(self, messages):
            super().publish(messages.union(messages.where("message_id % 3 = 0")))

    inputs = [
        read_table(spark, awkward_tables, f"{n}_responses")
        for n in ("archive", "geocode")
    ]
    layer = BatchLayer(
        spark, str(tmp_path), ResendingTopic(spark, str(tmp_path / "days"))
    )
    layer.run(*inputs, "night")
    expected_count = run_sql(
        ingestion_sql.INGEST_DAILY_ARCHIVE, awkward_tables
    ).num_rows
    assert (
        layer.history.read().count()
        == expected_count
        < layer.history_topic.read().count()
    )
