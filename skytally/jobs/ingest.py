"""Ingest saved weather API responses into topics.

Each response is parsed once, and each job returns exactly the records it published.
"""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import responses
from skytally.operators.places import get_place_positions, find_unlocated_places
from skytally.schemas import LONG, PLACE_KEY, build_schema
from skytally.sources.layouts import TableLayout
from skytally.sources.scratch import materialize
from skytally.sources.topics import Topic
from skytally.sources.versioned import VersionedTable


def publish_current_by_coordinate(responses_df: DataFrame, topic: Topic) -> DataFrame:
    """Publish and return the observations from responses to coordinate-based requests."""
    observations = materialize(responses.parse_coordinate_responses(responses_df))
    topic.publish(responses.to_live_messages(observations))
    return observations


def unlocated_report_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the report table of places that were polled but never successfully geocoded."""
    return VersionedTable(
        spark, path, TableLayout(build_schema(PLACE_KEY, requests=LONG), "json")
    )


def publish_current_by_city(
    responses_df: DataFrame, geocodes: DataFrame, topic: Topic, report: VersionedTable
) -> DataFrame:
    """Publish and return observations for geocoded places; write unmatched places to `report`."""
    positions = get_place_positions(geocodes)
    report.replace(find_unlocated_places(responses_df, positions))
    observations = materialize(responses.parse_city_responses(responses_df, positions))
    topic.publish(responses.to_live_messages(observations))
    return observations


def publish_archive_days(
    responses_df: DataFrame, geocodes: DataFrame, topic: Topic
) -> DataFrame:
    """Publish one history message per archived day for geocoded places; return the daily rows."""
    days = materialize(
        responses.parse_archive_responses(responses_df, get_place_positions(geocodes))
    )
    topic.publish(responses.history_messages(days))
    return days
