"""Column expressions for place names and geographic coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def has_place() -> Column:
    """Check that country and city are both non-null and non-empty. Never returns null."""
    country, city = F.col("country"), F.col("city")
    return country.isNotNull() & city.isNotNull() & (country != "") & (city != "")


def blank_names_as_null() -> dict[str, Column]:
    """Return a `withColumns` mapping that replaces an empty country or city with null."""
    return {
        name: F.when(F.col(name) != "", F.col(name)) for name in ("country", "city")
    }


def great_circle_km(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    other_latitude: ColumnOrName,
    other_longitude: ColumnOrName,
) -> Column:
    """Compute the haversine distance in km between two coordinates given in degrees."""
    sin_half_dlat = F.sin(
        F.radians(as_column(other_latitude) - as_column(latitude)) / 2
    )
    sin_half_dlon = F.sin(
        F.radians(as_column(other_longitude) - as_column(longitude)) / 2
    )
    cos_product = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
    haversine = F.abs(
        sin_half_dlat * sin_half_dlat + cos_product * sin_half_dlon * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.when(haversine > 1, 1.0).otherwise(F.sqrt(haversine)))
    )


def to_cartesian_km(latitude: ColumnOrName, longitude: ColumnOrName) -> list[Column]:
    """Convert to geocentric x, y and z, avoiding discontinuities at the antimeridian and poles."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    r_xy = EARTH_RADIUS_KM * F.cos(lat_rad)
    return [
        r_xy * F.cos(lon_rad),
        r_xy * F.sin(lon_rad),
        EARTH_RADIUS_KM * F.sin(lat_rad),
    ]
