"""Imputation of a place's profile from its neighbours for months with no history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.nearest import find_nearest_sites
from skytally.operators.places import NEIGHBOUR_KEY, as_neighbour
from skytally.operators.profiles import (
    MONTHS_PER_YEAR,
    build_profile_with_wind_std,
    filter_valid_rows,
)
from skytally.schemas import COORDINATES, PLACE, PLACE_MONTH
from skytally.sources.scratch import materialize

_PROFILE_STAT_COLUMNS = (
    "avg_temperature",
    "avg_wind_speed",
    "wind_std",
    "alert_probability",
)


def estimate_missing_months(
    history: DataFrame, positions: DataFrame, max_donors: int = 5, max_km: float = 300.0
) -> DataFrame:
    """Estimate a profile row for each geocoded place and month that has no history.

    Donors are the nearest places with a valid profile for that month; the `donors` column counts
    them. They are weighted by inverse squared distance, with a minimum distance of 1 km. Months
    whose own profile was rejected are not estimated. Statistics are null if there are no donors.
    """
    places = materialize(positions.select(*PLACE, *COORDINATES))
    profile = materialize(build_profile_with_wind_std(history))
    place_months = places.withColumn(
        "month", F.explode(F.sequence(F.lit(1), F.lit(MONTHS_PER_YEAR)))
    )
    missing = place_months.join(profile, list(PLACE_MONTH), "left_anti")
    donor_profiles = as_neighbour(filter_valid_rows(profile).join(places, list(PLACE)))
    nearest = find_nearest_sites(
        missing, donor_profiles, max_donors, max_km, NEIGHBOUR_KEY, alike=["month"]
    )

    weight = F.pow(F.greatest("distance_km", F.lit(1.0)), -2)
    weighted_means = (
        (F.sum(weight * F.col(name)) / F.sum(F.when(F.isnotnull(name), weight))).alias(
            name
        )
        for name in _PROFILE_STAT_COLUMNS
    )
    donor_count = F.count("*").cast("int").alias("donors")
    estimates = nearest.groupBy(*COORDINATES, "month").agg(donor_count, *weighted_means)
    imputed = missing.join(estimates, [*COORDINATES, "month"], "left").fillna(
        {"donors": 0}
    )
    return imputed.select(*PLACE_MONTH, "donors", *_PROFILE_STAT_COLUMNS)
