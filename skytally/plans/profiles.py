"""Plans for building, validating and enriching the seasonal profile."""

from pyspark.sql import DataFrame, SparkSession

from skytally.jobs.batch_layer import BatchLayer
from skytally.jobs.profiles import (
    rebuild_cleaned_profile,
    write_incomplete_report,
    write_enriched_profile,
    write_estimates,
    write_profile,
)
from skytally.jobs.running_profile import IncrementalProfile
from skytally.operators import clipping, profiles, sketches
from skytally.operators.places import get_place_positions
from skytally.schemas import PLACE_MONTH
from skytally.sources.scratch import cached, new_workspace
from skytally.sources.tables import read_table


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_history")


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each city's monthly profile."""
    return write_profile(
        _history(spark, data_dir), new_workspace(spark, "profile")
    ).read()


def build_enriched_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored profile and write it with dispersion statistics of the profile rows."""
    workspace = new_workspace(spark, "enrichment")
    profile = write_profile(_history(spark, data_dir), f"{workspace}/profile").read()
    with cached(profile):
        write_incomplete_report(profile, f"{workspace}/incomplete")
        return write_enriched_profile(profile, f"{workspace}/enriched").read()


def build_enriched_profile_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid profile rows with the dispersion and exact quartiles of the daily values."""
    history = _history(spark, data_dir)
    path = new_workspace(spark, "enriched-profile")
    return write_enriched_profile(
        profiles.build_seasonal_profile(history), path, history, by_place=False
    ).read()


def find_incomplete_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities whose profile has fewer than twelve months."""
    return profiles.find_incomplete_places(
        profiles.build_seasonal_profile(_history(spark, data_dir))
    )


def find_rejected_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile rows that fail validation, with the rejection reason."""
    return profiles.filter_rejected_rows(
        profiles.build_seasonal_profile(_history(spark, data_dir))
    )


def build_clipped_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly means and standard deviations after sigma clipping to remove outliers."""
    return clipping.compute_clipped_profile(_history(spark, data_dir))


def approx_profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each city's monthly quartiles in bounded memory."""
    return sketches.estimate_profile_quartiles(_history(spark, data_dir))


def profile_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profile from the history, then update it incrementally from the history topic."""
    profile = IncrementalProfile(spark, new_workspace(spark, "running-profile"))
    profile.build(_history(spark, data_dir))
    profile.refresh(read_table(spark, data_dir, "history_messages"))
    return profile.read()


def batch_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch layer on the saved archive responses and return the enriched profile."""
    layer = BatchLayer(spark, new_workspace(spark, "batch-layer"))
    archive_responses = read_table(spark, data_dir, "archive_responses")
    layer.run(
        archive_responses,
        read_table(spark, data_dir, "geocode_responses"),
        run_id="first",
    )
    mean_columns = ("avg_temperature", "avg_wind_speed", "alert_probability")
    return layer.enriched.read().select(
        *PLACE_MONTH, "day_rows", *mean_columns, "temp_std", "wind_std", "nb_months"
    )


def cleaned_profile_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the enriched profile with normalized names and repaired values; return the diff."""
    history = _history(spark, data_dir)
    path = new_workspace(spark, "cleaned-profile")
    table = write_enriched_profile(
        profiles.build_seasonal_profile(history), path, history
    )
    return rebuild_cleaned_profile(
        table, history, read_table(spark, data_dir, "readings")
    )


def estimate_missing_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each city's missing months from nearby cities and write the estimates."""
    positions = get_place_positions(read_table(spark, data_dir, "geocode_responses"))
    path = new_workspace(spark, "estimated-profile")
    return write_estimates(_history(spark, data_dir), positions, path).read()
