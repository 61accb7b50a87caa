"""Weather rules: alert scales, plausible ranges and climate alerts."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions import ColumnOrName, as_column

# Alert levels as they appear in messages, in increasing order of severity.
ALERT_LEVELS = LEVEL_0, LEVEL_1, LEVEL_2 = "level_0", "level_1", "level_2"

# Temperatures (Celsius) and wind speeds outside these inclusive ranges are treated as invalid.
PLAUSIBLE_TEMPERATURE_RANGE = (-50.0, 60.0)
PLAUSIBLE_WIND_RANGE = (0.0, 60.0)

# A daily maximum temperature or wind speed at or above its threshold triggers a climate alert.
CLIMATE_ALERT_TEMPERATURE = 25.0
CLIMATE_ALERT_WIND = 20.0

COMPASS_SECTORS = 16


@dataclass(frozen=True)
class AlertScale:
    """Alert thresholds for a measure: normal below `lower`, severe above `upper`, else elevated.

    Null measurements are assigned the `unmeasured` level. It defaults to severe so that sensor
    failures are noticed.
    """

    hazard: str
    measure: str
    lower: float
    upper: float
    unmeasured: str | None = LEVEL_2

    @property
    def column(self) -> str:
        """The name of this scale's alert level column."""
        return f"{self.hazard}_alert_level"

    def level(self) -> Column:
        """Return the alert level of a reading."""
        value = F.col(self.measure)
        return (
            F.when(value.isNull(), F.lit(self.unmeasured).cast("string"))
            .when(value > self.upper, LEVEL_2)
            .when(value >= self.lower, LEVEL_1)
            .otherwise(LEVEL_0)
        )

    def is_raised(self) -> Column:
        """Check whether the alert level column is above `LEVEL_0`."""
        return F.col(self.column) != LEVEL_0


WIND_ALERT_SCALE = AlertScale("wind", "windspeed", lower=10.0, upper=20.0)
HEAT_ALERT_SCALE = AlertScale("heat", "temperature", lower=25.0, upper=35.0)
ALERT_SCALES = (WIND_ALERT_SCALE, HEAT_ALERT_SCALE)


def is_climate_alert(
    temp_threshold: float = CLIMATE_ALERT_TEMPERATURE,
    wind_threshold: float = CLIMATE_ALERT_WIND,
) -> Column:
    """Check whether a history row reaches either threshold. Nulls do not trigger an alert."""
    is_hot = F.col("temp_max") >= temp_threshold
    is_windy = F.col("wind_max") >= wind_threshold
    return F.coalesce(is_hot | is_windy, F.lit(False))


def null_if_out_of_range(value: ColumnOrName, bounds: tuple[float, float]) -> Column:
    """Return `value` if it is within the inclusive `bounds`, otherwise null."""
    value = as_column(value)
    return F.when(value.between(*bounds), value)


def compass_sector(direction: ColumnOrName) -> Column:
    """Return the clockwise sector index (0 is centered on north); null outside 0 to 360 degrees."""
    width = 360 / COMPASS_SECTORS
    sector = F.floor(
        (null_if_out_of_range(direction, (0.0, 360.0)) + width / 2) / width
    )
    return (sector % COMPASS_SECTORS).cast("int")
