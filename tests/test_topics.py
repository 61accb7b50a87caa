import json

import pytest

from skytally import schemas
from skytally.operators.grading import graded_readings
from skytally.sources.topics import EARLIEST, LATEST, FileTopic, KafkaTopic, open_topic
from skytally.streaming.readings import start_grading
from skytally.streaming.running import StreamGroup, StreamRun, await_queries
from tests import fake_kafka
from tests.builders import at_minute, make_df, make_messages
from tests.compare import collect_rows, collect_values


def publish_payloads(topic, *payloads, first_id=0):
    topic.publish(
        make_df(
            topic.spark, schemas.MESSAGE, make_messages(*payloads, first_id=first_id)
        )
    )


def test_open_topic_resolves_uri_to_kafka_or_file_topic(spark):
    servers = "a:9092,b:9092"
    assert open_topic(spark, f"kafka://{servers}/live") == KafkaTopic(
        spark, servers, "live"
    )
    rate_limited_topic = open_topic(
        spark, f"kafka://{servers}/live?maxOffsetsPerTrigger=9&minPartitions=4"
    )
    assert rate_limited_topic.options == {
        "maxOffsetsPerTrigger": "9",
        "minPartitions": "4",
    }
    assert open_topic(spark, "hdfs://a/live") == FileTopic(spark, "hdfs://a/live")
    with pytest.raises(ValueError, match="servers/topic"):
        open_topic(spark, "kafka://a:9092")


@pytest.mark.parametrize(
    ("start", "expected"), [(EARLIEST, [0, 1, 2]), (LATEST, [1, 2])]
)
def test_start_position_applies_only_to_first_run(spark, tmp_path, start, expected):
    live_topic, graded_topic = (
        FileTopic(spark, str(tmp_path / name)) for name in ("live", "graded")
    )
    run = StreamRun(spark, str(tmp_path / "checkpoint"))
    for message_id in range(3):
        publish_payloads(live_topic, {}, first_id=message_id)
        await_queries(
            start_grading(live_topic.stream(start, run.checkpoint), graded_topic, run)
        )
    assert collect_values(graded_topic.read(), "message_id") == expected
    with pytest.raises(ValueError, match="filled by a stream"):
        publish_payloads(graded_topic, {})


def test_rejects_unknown_start_position(spark, tmp_path):
    with pytest.raises(ValueError, match="start must be"):
        FileTopic(spark, str(tmp_path)).stream("yesterday")


def test_preserves_reading_id_and_arrival_time_across_kafka_topics(spark, tmp_path):
    connector = fake_kafka.register(spark)
    live_topic, graded_topic = (
        KafkaTopic(spark, str(tmp_path), name, connector=connector)
        for name in ("live", "graded")
    )
    external_record = [json.dumps({"windspeed": 25}), []]
    (tmp_path / "live").write_text(json.dumps(external_record) + "\n")
    publish_payloads(live_topic, {"windspeed": 12}, first_id=7)

    await_queries(
        start_grading(
            live_topic.stream(),
            graded_topic,
            StreamRun(spark, str(tmp_path / "checkpoint")),
        )
    )

    offset_based_id = (1 << 62) + (fake_kafka.PARTITIONS[0] << 44)
    assert collect_rows(
        graded_readings(graded_topic.read()), "reading_id", "wind_alert_level"
    ) == [
        (7, "level_1"),
        (offset_based_id, "level_2"),
    ]
    assert collect_values(graded_topic.read(), "arrived_at", by="message_id")[
        0
    ] == at_minute(7)


def test_kafka_stream_starts_at_latest_offset_and_keeps_duplicates(spark, tmp_path):
    live_topic = KafkaTopic(
        spark, str(tmp_path), "live", connector=fake_kafka.register(spark)
    )
    sink_topic = FileTopic(spark, str(tmp_path / "copy"))
    publish_payloads(live_topic, {})
    run = StreamRun(spark, str(tmp_path / "checkpoint"), every="50 milliseconds")
    with StreamGroup() as group:
        (query,) = group.add(run.start(sink_topic.sink(live_topic.stream(LATEST))))
        for message_id in (2, 1, 2):
            query.processAllAvailable()
            publish_payloads(live_topic, {}, first_id=message_id)
        query.processAllAvailable()
    assert collect_rows(sink_topic.read(), "arrived_at", "message_id") == [
        (at_minute(1), 1),
        (at_minute(2), 2),
        (at_minute(2), 2),
    ]
