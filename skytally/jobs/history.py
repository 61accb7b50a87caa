"""Land the daily history and maintain one corrected row per place and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally import schemas
from skytally.operators.history import has_any_measure
from skytally.operators.lookups import Lookup
from skytally.operators.messages import parse_history, validate_history_messages
from skytally.operators.records import build_records_document, to_records_message
from skytally.schemas import DAY_MEASURES, PLACE_DAY, STRING, build_schema
from skytally.sources import layouts
from skytally.sources.layouts import TableLayout
from skytally.sources.scratch import materialize
from skytally.sources.tables import read_history
from skytally.sources.topics import Topic
from skytally.sources.versioned import PERIOD, VERSION, VersionedTable

UNCHANGED = "unchanged"


def land(messages: DataFrame, path: str) -> None:
    """Append all history messages to the landing table. Not idempotent: reruns add duplicates."""
    layouts.LANDED_HISTORY.write(parse_history(messages), path)


def read_place_history(
    spark: SparkSession, path: str, country: str, city: str | None = None
) -> DataFrame:
    """Read the landed history for a country and optional city, using partition pruning."""
    days = read_history(spark, path).where(F.col("country") == country)
    return days if city is None else days.where(F.col("city") == city)


def publish_all_time_records(history: DataFrame, topic: Topic) -> DataFrame:
    """Publish the all-time records as one JSON document, and return that document."""
    document = materialize(build_records_document(history))
    topic.publish(to_records_message(document))
    return document


class CorrectedHistory:
    """A history table keyed by place and day, maintained by upserting new messages.

    A merge reads only the years present in the updates, writes only changed rows and commits them
    atomically. An interrupted merge leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        layout = TableLayout(build_schema(schemas.DAY, change=STRING))
        self._table = VersionedTable(
            spark, path, layout, PLACE_DAY, period=F.year("obs_date")
        )

    def store(self, days: DataFrame) -> None:
        """Overwrite the table with `days`, which must be unique by place and day."""
        self._table.replace(days.withColumn("change", F.lit(UNCHANGED)))

    def merge(self, messages: DataFrame) -> None:
        """Upsert the latest valid message per place and day, ignoring any with no measurements."""
        self._table.tidy()
        valid_df = validate_history_messages(messages).where(
            F.col("reason").isNull() & has_any_measure()
        )
        measures = F.struct(*DAY_MEASURES)
        updates_df = valid_df.groupBy(*PLACE_DAY).agg(
            F.max_by(measures, F.struct("arrived_at", "message_id")).alias("sent")
        )
        updates_df = materialize(updates_df)
        years = [
            year
            for (year,) in updates_df.select(F.year("obs_date")).distinct().collect()
        ]
        existing_df = self._table.read(F.col(PERIOD).isin(years))
        existing_df = Lookup(updates_df.select(*PLACE_DAY), PLACE_DAY).join(
            existing_df, "left_semi"
        )
        existing_df = existing_df.select(*PLACE_DAY, measures.alias("stored"))
        change_type = F.when(F.isnull("stored"), "inserted").otherwise("updated")
        self._table.add(
            updates_df.join(existing_df, list(PLACE_DAY), "left")
            .where(~F.col("sent").eqNullSafe(F.col("stored")))
            .select(*PLACE_DAY, "sent.*", change_type.alias("change"))
        )

    def read(self) -> DataFrame:
        """Return all rows, with `change` marking those inserted or updated by the last merge."""
        latest_version = max(
            (commit.version for commit in self._table.versions.commits()), default=0
        )
        change_type = F.when(
            F.col(VERSION) == latest_version, F.col("change")
        ).otherwise(UNCHANGED)
        return (
            self._table.read_with_version()
            .withColumn("change", change_type)
            .drop(VERSION)
        )
