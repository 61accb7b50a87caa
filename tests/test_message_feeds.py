from skytally import schemas
from skytally.operators.grading import graded_readings
from skytally.streaming import feeds
from skytally.streaming.running import StreamRun, await_queries
from tests.builders import FileStreamSource, make_messages
from tests.compare import collect_rows


def test_feed_limits_each_batch_to_latest_messages_before_parsing(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox", schemas.MESSAGE)
    source.deliver(
        make_messages(*({"temperature": n} for n in range(40)), first_id=100)
    )
    source.deliver(
        [
            *make_messages(*[{"temperature": -1}] * 20),
            *make_messages(None, first_id=200),
        ]
    )
    parsed_counts = []

    def parse(batch_df):
        parsed_counts.append(batch_df.count())
        return graded_readings(batch_df)

    feed = feeds.reading_feed(spark, str(tmp_path / "feed"))
    run = StreamRun(spark, str(tmp_path / "checkpoint"))
    await_queries(feeds.start_message_feed(source.stream(), parse, feed, run, size=3))
    feed_rows = collect_rows(feed.read(), "feed_position", "reading_id", "temperature")
    assert feed_rows == [(1, 200, None), (2, 139, 39.0), (3, 138, 38.0)]
    assert parsed_counts == [3, 3]
