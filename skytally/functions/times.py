"""Date and timestamp parsing, with bucketing and truncation in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd date, returning null for invalid dates or other formats."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, returning null if it is invalid.

    Seconds are optional. Timestamps without an offset are interpreted as UTC.
    """
    text = as_column(text)
    after_minutes = F.substr(text, F.lit(17))
    seconds = F.when(after_minutes.startswith(":"), "").otherwise(":00")
    zone = F.when(after_minutes.rlike(_OFFSET_PATTERN), "").otherwise("Z")
    normalized = F.concat(F.substring(text, 1, 16), seconds, after_minutes, zone)
    is_valid_format = text.rlike(
        rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}{_OFFSET_PATTERN}?\z"
    )
    return F.when(is_valid_format, normalized.try_cast("timestamp"))


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned, fixed-width bucket containing `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_year(timestamp: ColumnOrName) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(timestamp))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month of a timestamp (1 to 12)."""
    return F.month(utc_date(timestamp))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp (0 to 23)."""
    return F.pmod(time_bucket(timestamp, SECONDS_PER_HOUR), F.lit(24)).cast("int")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def truncate_to_millis(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return F.timestamp_millis(F.unix_millis(timestamp))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
