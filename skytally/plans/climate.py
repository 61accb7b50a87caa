"""Plans that compute weather records and climate statistics from the daily history."""

from pyspark.sql import DataFrame, SparkSession

from skytally.jobs.history import publish_all_time_records
from skytally.jobs.rollups import write_yearly_sketches
from skytally.operators import climate, records, regions, sketches
from skytally.operators.places import get_place_positions
from skytally.operators.profiles import compute_yearly_departures
from skytally.sources.scratch import new_workspace
from skytally.sources.tables import read_table
from skytally.sources.topics import FileTopic


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_history")


def climate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the all-time hottest, coldest and windiest days and return them as one row."""
    topic = FileTopic(spark, new_workspace(spark, "records-topic"))
    return records.flatten_document(
        publish_all_time_records(_history(spark, data_dir), topic)
    )


def city_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's hottest, coldest and windiest day."""
    return records.compute_place_records(_history(spark, data_dir))


def record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every day on which a city set a new record."""
    return records.compute_record_progression(_history(spark, data_dir))


def top_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest, coldest and windiest city-days per country."""
    return records.find_top_extreme_days(_history(spark, data_dir))


def yearly_profile_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each year's monthly averages with the all-years profile and the previous year."""
    return compute_yearly_departures(_history(spark, data_dir))


def climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the history to city, country and world level, per year and across all years."""
    return climate.rollup(_history(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days well above a city's seasonal normal."""
    return climate.find_heat_waves(_history(spark, data_dir))


def regional_heat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hot days in neighbouring cities into regional heat events."""
    positions = get_place_positions(read_table(spark, data_dir, "geocode_responses"))
    return regions.find_heat_events(_history(spark, data_dir), positions)


def daily_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's smoothed temperature baseline by day of year."""
    return climate.compute_daily_normals(_history(spark, data_dir))


def warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's seasonally adjusted temperature trend per decade."""
    return climate.fit_warming_trend(_history(spark, data_dir))


def seasonal_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sinusoidal annual temperature curve for each city."""
    return climate.fit_seasonal_curves(_history(spark, data_dir))


def wind_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's 10-year and 50-year wind speed return levels."""
    return climate.estimate_wind_return_levels(_history(spark, data_dir))


def approx_country_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate country and world quantiles by merging sketches stored per country and year."""
    sketch_table = write_yearly_sketches(
        _history(spark, data_dir), new_workspace(spark, "sketches")
    )
    return sketches.estimate_quantiles_from_sketches(sketch_table.read())
