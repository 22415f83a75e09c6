"""Timestamp parsing, arithmetic, formatting and conversion to the market's local time.

Tables store UTC timestamps. Rows are joined, ordered and bucketed in UTC because daylight saving
time (DST) repeats a local hour in autumn and skips one in spring. Local time is derived only for
calendar fields and display. All expressions assume a UTC session time zone (see
``spotcast.session.configure``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_format,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    make_date,
    sequence,
    substring_index,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    try_make_timestamp,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from spotcast.market import MARKET_TIME_ZONE, RUN_BOUND_HOURS

HOUR_SECONDS = 3600
HOUR_MICROS = HOUR_SECONDS * 1_000_000
SATURDAY = 5

# Spark's cast is lenient, so strings are validated against these patterns before casting.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:[0-5]\d"
_OFFSET_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_UTC_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"
_HOUR_MINUTE_PATTERN = r"\A(?:[01]?\d|2[0-3]):[0-5]\d\z"


def parse_offset_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z`` or an offset; return null for other input."""
    # Strip the "Z": the session is already UTC, and the cast is several times faster without a
    # time zone lookup.
    return when(
        text.rlike(_OFFSET_TIMESTAMP_PATTERN),
        substring_index(text, "Z", 1).try_cast("timestamp"),
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD hh:mm:ss`` as a UTC timestamp; return null for other input."""
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def timestamp_from_parts(
    year: Column, month: Column, day: Column, time_of_day: Column
) -> Column:
    """Build a UTC timestamp from date parts and an ``h:mm`` string; return null if invalid."""
    hour = substring_index(time_of_day, ":", 1).try_cast("int")
    minute = substring_index(time_of_day, ":", -1).try_cast("int")
    return when(
        year.between(1, 9999) & time_of_day.rlike(_HOUR_MINUTE_PATTERN),
        try_make_timestamp(year, month, day, hour, minute, lit(0)),
    )


def epoch_hour(ts: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch, rounding down."""
    return floor(unix_seconds(ts) / HOUR_SECONDS)


def truncate_to_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return timestamp_seconds(epoch_hour(ts) * HOUR_SECONDS)


def count_hours_inclusive(start: Column | str, end: Column | str) -> Column:
    """Count the hourly buckets from ``start`` to ``end``, inclusive."""
    return epoch_hour(end) - epoch_hour(start) + 1


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to a timestamp, regardless of DST transitions."""
    return timestamp_micros(unix_micros(ts) + hours * HOUR_MICROS)


def hour_range(start: Column, end: Column, step_hours: int = 1) -> Column:
    """Return an array of timestamps from ``start`` to ``end``, inclusive."""
    return sequence(start, end, expr(f"INTERVAL {step_hours} HOURS"))


def to_local_time(ts: Column | str, time_zone: str = MARKET_TIME_ZONE) -> Column:
    """Convert a UTC timestamp to local time. Never use the result as a join or sort key."""
    return from_utc_timestamp(ts, time_zone)


def local_date(ts: Column | str, time_zone: str = MARKET_TIME_ZONE) -> Column:
    """Return the local date of a UTC timestamp."""
    return to_local_time(ts, time_zone).cast("date")


def local_midnight(date: Column, time_zone: str = MARKET_TIME_ZONE) -> Column:
    """Return the UTC timestamp at which a local date begins."""
    return to_utc_timestamp(date.cast("timestamp"), time_zone)


def run_bound(name: str, as_of: Column | str = "as_of") -> Column:
    """Return the timestamp of a bound in ``RUN_BOUND_HOURS`` for a run started at ``as_of``."""
    return add_hours(local_midnight(local_date(as_of)), RUN_BOUND_HOURS[name])


def calendar_fields(
    ts: Column | str, time_zone: str = MARKET_TIME_ZONE
) -> dict[str, Column]:
    """Return local ``hour``, ``day_of_week`` (Monday = 0), ``month`` and ``is_weekend`` (0/1)."""
    local_ts = to_local_time(ts, time_zone)
    return {
        "hour": F.hour(local_ts),
        "day_of_week": weekday(local_ts),
        "month": F.month(local_ts),
        "is_weekend": (weekday(local_ts) >= SATURDAY).cast("int"),
    }


def day_name(day_of_week: Column) -> Column:
    """Return the full English name for a weekday number (Monday = 0)."""
    reference_monday = lit("2024-01-01").cast("date")
    return date_format(date_add(reference_monday, day_of_week), "EEEE")


def month_name(month: Column) -> Column:
    """Return the full English name for a month number."""
    return date_format(make_date(lit(2024), month, lit(1)), "MMMM")


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, e.g. ``2025-10-17T21:00:00Z``."""
    return date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def format_local_timestamp(
    ts: Column | str,
    separator: str = "T",
    keep_fraction: bool = False,
    time_zone: str = MARKET_TIME_ZONE,
) -> Column:
    """An instant in local time with its offset, like ``2024-10-27T03:00:00+02:00``.

    It is cut to whole seconds, unless ``keep_fraction`` adds microseconds where there are any.
    """
    local_ts = to_local_time(ts, time_zone)
    fmt = f"yyyy-MM-dd'{separator}'HH:mm:ss"
    formatted = date_format(local_ts, fmt)
    if keep_fraction:
        is_whole_second = unix_micros(ts) % 1_000_000 == 0
        formatted = when(is_whole_second, formatted).otherwise(
            date_format(local_ts, f"{fmt}.SSSSSS")
        )
    offset_seconds = unix_seconds(local_ts) - unix_seconds(ts)
    abs_offset = timestamp_seconds(F.abs(offset_seconds))
    return concat(
        formatted,
        when(offset_seconds < 0, "-").otherwise("+"),
        when(offset_seconds % 60 == 0, date_format(abs_offset, "HH:mm")).otherwise(
            date_format(abs_offset, "HH:mm:ss")
        ),
    )
