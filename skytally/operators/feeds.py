"""Dashboard feeds of the latest readings and anomalies, ordered by arrival time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row limits for feeds, dashboard lists and charts.
FEED_SIZE = 50
LIST_SIZE = 10
CHART_SIZE = 20

ARRIVAL_ORDER = ("arrived_at", "reading_id")


def _get_latest_with_index(df: DataFrame, limit: int, oldest_first: bool) -> DataFrame:
    """Return the latest `limit` rows with a 0-based `index`. Each task emits only its top N."""
    latest_rows = df.orderBy(*map(F.desc, ARRIVAL_ORDER)).limit(limit)
    entries = F.collect_list(F.struct(*ARRIVAL_ORDER, *df.drop(*ARRIVAL_ORDER).columns))
    return (
        latest_rows.agg(F.sort_array(entries, asc=oldest_first).alias("entries"))
        .select(F.posexplode("entries").alias("index", "entry"))
        .select("index", "entry.*")
    )


def get_latest_rows(df: DataFrame, limit: int = FEED_SIZE) -> DataFrame:
    """Return the latest `limit` rows by arrival time, with `feed_position` 1 for the newest."""
    indexed = _get_latest_with_index(df, limit, oldest_first=False)
    return indexed.select((F.col("index") + 1).alias("feed_position"), *df.columns)


def build_dashboard_lists(
    readings: DataFrame, anomalies: DataFrame, limit: int = LIST_SIZE
) -> DataFrame:
    """Union the latest readings and anomalies, with `list_name` "realtime" or "anomalies"."""

    def build_list(name: str, df: DataFrame, *display_columns: str) -> DataFrame:
        entries = get_latest_rows(
            df.select(*ARRIVAL_ORDER, "city", *display_columns), limit
        ).drop("arrived_at")
        return entries.select(F.lit(name).alias("list_name"), "*")

    return build_list("realtime", readings, "temperature", "windspeed").unionByName(
        build_list("anomalies", anomalies, "variable", "observed_value"),
        allowMissingColumns=True,
    )


def build_chart_series(readings: DataFrame, limit: int = CHART_SIZE) -> DataFrame:
    """Return the latest temperature and wind readings, with `point_index` 0 for the oldest."""
    display_columns = ("temperature", "windspeed")
    points = _get_latest_with_index(
        readings.select(*ARRIVAL_ORDER, *display_columns), limit, oldest_first=True
    )
    return points.select(
        F.col("index").alias("point_index"), "reading_id", *display_columns
    )
