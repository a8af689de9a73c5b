"""UTC date and time helpers. They use epoch offsets and do not depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Month abbreviations used by the status feed.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_TIMESTAMP_BOUNDS = (datetime(1, 1, 1), datetime(9999, 12, 31, 23, 59, 59))
_CALENDAR_TIME_PATTERN = (
    rf"\A(?!0000)[0-9]{{4}} (?:{'|'.join(MONTHS)}) [0-9]{{1,2}} "
    r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` from the epoch to `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds` since the epoch."""
    return F.timestamp_seconds(period_index(timestamp, seconds) * seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def parse_calendar_time(
    year: Column, month: Column, day: Column, time: Column
) -> Column:
    """Parse strings such as 2023, Dec, 31 and 22:00:01 into a UTC timestamp, or null if invalid."""
    text = F.concat_ws(
        " ", *(F.coalesce(part, F.lit("")) for part in (year, month, day, time))
    )
    timestamp = F.try_to_timestamp(
        F.concat(text, F.lit("Z")), F.lit("yyyy MMM d HH:mm:ssX")
    )
    return F.when(text.rlike(_CALENDAR_TIME_PATTERN), timestamp)


def is_valid_timestamp(timestamp: Column | str) -> Column:
    """Check whether a timestamp is non-null and within the UTC years 1 to 9999."""
    min_seconds, max_seconds = (
        int(bound.replace(tzinfo=UTC).timestamp()) for bound in _TIMESTAMP_BOUNDS
    )
    return F.coalesce(
        F.unix_seconds(timestamp).between(min_seconds, max_seconds), F.lit(False)
    )


def calendar_fields(timestamp: Column | str) -> dict[str, Column]:
    """Format a timestamp as the strings `parse_calendar_time` accepts, truncated to the second."""
    day = utc_day(timestamp)
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(DAY))
    time_parts = (
        F.floor(second_of_day / HOUR),
        F.floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    )
    return {
        "year": F.format_string("%04d", F.year(day)),
        "month": F.lit(list(MONTHS))[F.month(day) - 1],
        "date": F.format_string("%02d", F.day(day)),
        "time": F.format_string("%02d:%02d:%02d", *time_parts),
    }
