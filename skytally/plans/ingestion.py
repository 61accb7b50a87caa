"""Plans that ingest weather API responses into topics and validate the topic messages."""

from pyspark.sql import DataFrame, SparkSession

from skytally.jobs import ingest, topics
from skytally.operators import messages, places
from skytally.schemas import PLACE
from skytally.sources.scratch import new_workspace
from skytally.sources.tables import read_table
from skytally.sources.topics import FileTopic

_RAW_TOPICS = ("reading_messages", "history_messages")


def _load_raw_topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in _RAW_TOPICS}


def ingest_current_by_coordinate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish current weather responses for coordinate-based requests to the live topic."""
    topic = FileTopic(spark, new_workspace(spark, "live-topic"))
    responses = read_table(spark, data_dir, "current_responses")
    return ingest.publish_current_by_coordinate(responses, topic).drop("fetched_at")


def ingest_current_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current weather for each geocoded city to the live topic."""
    workspace = new_workspace(spark, "city-ingest")
    return ingest.publish_current_by_city(
        read_table(spark, data_dir, "current_responses"),
        read_table(spark, data_dir, "geocode_responses"),
        FileTopic(spark, f"{workspace}/live_topic"),
        ingest.unlocated_report_table(spark, f"{workspace}/unlocated"),
    ).drop("fetched_at")


def ingest_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each daily observation in the stored archive responses to the history topic."""
    return ingest.publish_archive_days(
        read_table(spark, data_dir, "archive_responses"),
        read_table(spark, data_dir, "geocode_responses"),
        FileTopic(spark, new_workspace(spark, "history-topic")),
    ).drop("fetched_at")


def topic_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both raw topics in arrival order."""
    exported = topics.export_in_order(
        _load_raw_topics(spark, data_dir), new_workspace(spark, "export")
    )
    return exported.drop("arrived_at")


def quarantine_reading_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate malformed live messages from valid readings and return the quarantined rows."""
    live_messages = read_table(spark, data_dir, "reading_messages")
    _, quarantined = topics.quarantine_live(
        live_messages, new_workspace(spark, "quarantine")
    )
    return quarantined


def recover_quoted_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric fields of each live message, including numbers encoded as strings."""
    parsed = messages.parse_live(
        read_table(spark, data_dir, "reading_messages"), lenient=True
    )
    return parsed.select(
        "message_id", *messages.LIVE_NUMERIC_FIELDS, "recovered_fields"
    )


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages in each raw topic by observed field name and JSON type."""
    return messages.count_field_types(
        topics.union_topics(_load_raw_topics(spark, data_dir))
    )


def place_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one geocoded position per place, with null coordinates if every lookup failed."""
    return places.summarize_lookups(read_table(spark, data_dir, "geocode_responses"))


def place_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of the same city and map each to the most frequent spelling."""
    readings, history = (
        read_table(spark, data_dir, name) for name in ("readings", "daily_history")
    )
    return places.find_name_variants(
        readings.select(*PLACE).union(history.select(*PLACE))
    )


def name_unplaced_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse-geocode each reading polled by coordinate to the nearest known city."""
    positions = places.get_place_positions(
        read_table(spark, data_dir, "geocode_responses")
    )
    geocoded = places.reverse_geocode(
        read_table(spark, data_dir, "readings"), positions
    )
    return geocoded.select("reading_id", *PLACE, "distance_km")
