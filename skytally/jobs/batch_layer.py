"""End-to-end batch layer: from saved archive responses to records and the enriched profile."""

import logging

from pyspark.sql import DataFrame, SparkSession

from skytally import schemas
from skytally.jobs.history import publish_all_time_records
from skytally.jobs.ingest import publish_archive_days
from skytally.jobs.profiles import INCOMPLETE_PLACES_LAYOUT
from skytally.operators import profiles
from skytally.operators.messages import parse_history
from skytally.schemas import LONG, build_schema
from skytally.sources import layouts
from skytally.sources.layouts import TableLayout
from skytally.sources.topics import FileTopic, Topic
from skytally.sources.versioned import VersionedTable, VersionLog

log = logging.getLogger(__name__)

_PROFILE_LAYOUT = TableLayout(build_schema(schemas.PROFILE, day_rows=LONG))
_ENRICHED_LAYOUT = TableLayout(
    build_schema(schemas.ENRICHED_PROFILE, day_rows=LONG, nb_months=LONG)
)


class BatchLayer:
    """Batch pipeline that writes under `output_dir`. Both topics default to that directory too."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        history_topic: Topic | None = None,
        records_topic: Topic | None = None,
    ):
        self.history_topic = history_topic or FileTopic(
            spark, f"{output_dir}/history_topic"
        )
        self.records_topic = records_topic or FileTopic(
            spark, f"{output_dir}/records_topic"
        )
        self.history = VersionedTable(
            spark, f"{output_dir}/history", layouts.LANDED_HISTORY
        )
        self.profile = VersionedTable(spark, f"{output_dir}/profile", _PROFILE_LAYOUT)
        self.incomplete = VersionedTable(
            spark, f"{output_dir}/incomplete", INCOMPLETE_PLACES_LAYOUT
        )
        self.enriched = VersionedTable(
            spark, f"{output_dir}/enriched", _ENRICHED_LAYOUT
        )
        # Topics do not record stage completion, so it is tracked in separate version logs.
        self._days_sent = VersionLog(spark, f"{output_dir}/days_sent")
        self._records_sent = VersionLog(spark, f"{output_dir}/records_sent")

    def run(self, responses_df: DataFrame, geocodes: DataFrame, run_id: str) -> None:
        """Run the stages in order, each reading the persisted output of its upstream stages.

        To resume after a failure, rerun with the same `run_id`. Completed stages are skipped.
        """

        def should_run(stage: str, version_log: VersionLog) -> bool:
            done = version_log.has(run_id)
            log.info(
                "run %s, %s: %s", run_id, stage, "already done" if done else "starting"
            )
            return not done

        if should_run("publish days", self._days_sent):
            with self._days_sent.publishing(label=run_id):
                publish_archive_days(responses_df, geocodes, self.history_topic)
        if should_run("land history", self.history.versions):
            self.history.replace(parse_history(self._distinct_messages()), run_id)

        history = self.history.read()
        if should_run("publish records", self._records_sent):
            with self._records_sent.publishing(label=run_id):
                publish_all_time_records(history, self.records_topic)
        if should_run("build profile", self.profile.versions):
            self.profile.replace(profiles.build_seasonal_profile(history), run_id)

        profile = self.profile.read()
        if should_run("report incomplete places", self.incomplete.versions):
            self.incomplete.replace(profiles.find_incomplete_places(profile), run_id)
        if should_run("enrich profile", self.enriched.versions):
            enriched = profiles.enrich_with_daily_stats(
                profiles.with_month_count(profile), history
            )
            self.enriched.replace(enriched, run_id)

    def _distinct_messages(self) -> DataFrame:
        # Kafka delivery is at-least-once: task retries can duplicate messages even in one run.
        return self.history_topic.read().select("message_id", "payload").distinct()
