"""UTC date, timestamp and duration helpers, all independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_add,
    date_from_unix_date,
    date_sub,
    lit,
    make_date,
    next_day,
    nullif,
    pmod,
    regexp_replace,
    sequence,
    split,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_date,
    unix_micros,
    weekofyear,
    when,
)

from trunkline.defaults import Period
from trunkline.functions.evaluation import let
from trunkline.functions.numbers import floor_div

# Durations in microseconds, the resolution of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Options for lossless timestamp round trips through JSON and CSV. The default format drops microseconds.
EXACT_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Matches both the basic and extended ISO 8601 formats.
_ISO_TIME_PATTERN = (
    r"^(\d{4})-?(?:(\d\d)-?(\d\d)|(\d{3})|W(\d\d)-?([1-7]))"  # year; month and day, ordinal day, or week and weekday
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d(?:[.,]\d+)?))?)?"  # hour, minute, second
    r"(Z|[+-]\d\d(?::?\d\d)?)?)?\z"  # offset
)
_ISO_GROUP_COUNT = 10
_COMPLETE_ISO_TIME_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)
_FIRST_EPOCH_SECOND = -62_135_596_800  # 0001-01-01T00:00:00Z
_LAST_EPOCH_SECOND = 253_402_300_799  # 9999-12-31T23:59:59Z


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime. Collecting a timestamp directly uses the driver's time zone."""
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)


def day_of_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return date_from_unix_date(floor_div(micros, DAY).cast("int"))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return day_of_micros(unix_micros(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(HOUR)))


def midnight_micros(day: Column | date) -> Column:
    """Return the start of a UTC day in epoch microseconds."""
    return unix_date(lit(day)).cast("long") * DAY


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def date_sequence(period: Period) -> Column:
    """Return an array of all dates in the period."""
    return sequence(lit(period.first), lit(period.last))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset. Returns null if invalid.

    A plain cast would also accept "2024" or "10:30", and would use the session time zone.
    """

    def build_timestamp_string(groups: Column) -> Column:
        year, month, day, day_of_year, week, weekday, *time_parts, offset = (
            nullif(groups[i], lit("")) for i in range(_ISO_GROUP_COUNT)
        )
        year_start = make_date(year, lit(1), lit(1))
        ordinal_date = date_add(year_start, day_of_year.cast("int") - 1)
        iso_year_start = next_day(date_sub(year_start, 4), "Monday")
        week_date = date_add(
            iso_year_start, 7 * week.cast("int") + weekday.cast("int") - 8
        )
        date_str = coalesce(
            concat(year, lit("-"), month, lit("-"), day),
            when(F.year(ordinal_date) == year, ordinal_date)
            .when(weekofyear(week_date) == week, week_date)
            .cast("string"),
        )
        time_str = concat_ws(":", *(coalesce(part, lit("00")) for part in time_parts))
        return concat(
            date_str,
            lit("T"),
            translate(time_str, ",", "."),
            coalesce(offset, lit("Z")),
        )

    replacement = " ".join(f"${i + 1}" for i in range(_ISO_GROUP_COUNT))
    normalized = let(
        split(regexp_replace(text, _ISO_TIME_PATTERN, replacement), " "),
        build_timestamp_string,
    )
    return (
        when(text.rlike(_COMPLETE_ISO_TIME_PATTERN), text)
        .when(text.rlike(_ISO_TIME_PATTERN), normalized)
        .try_cast("timestamp")
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Returns null outside the years 1 to 9999."""
    return timestamp_seconds(
        when(seconds.between(_FIRST_EPOCH_SECOND, _LAST_EPOCH_SECOND), seconds)
    )
