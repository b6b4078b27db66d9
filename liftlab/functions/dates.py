"""Date and time expressions for wall-clock timestamps. All are independent of the session time zone."""

from liftlab.functions.expressions import literal

FIRST_WEEKDAY = "Friday"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_local_time(time_zone: str, timestamp: str) -> str:
    """Convert a timezone-aware timestamp to wall-clock time in ``time_zone``."""
    return f"convert_timezone('UTC', {literal(time_zone)}, timestampadd(MICROSECOND, unix_micros({timestamp}), {_EPOCH}))"


def to_epoch_hour(timestamp: str) -> str:
    """Convert a wall-clock timestamp to whole hours since 1970. ``date_trunc`` would use the session time zone."""
    return f"floor(unix_timestamp({timestamp}) / 3600)"


def from_epoch_hour(epoch_hour: str) -> str:
    """Convert a :func:`to_epoch_hour` value to the wall-clock timestamp at the start of that hour."""
    return f"timestampadd(HOUR, {epoch_hour}, {_EPOCH})"


def seconds_between(start: str, end: str) -> str:
    """Return the fractional number of seconds between two wall-clock timestamps."""
    return f"double(CAST(CAST({end} - {start} AS INTERVAL SECOND) AS decimal(18, 6)))"


def week_start(day: str = "day", weekday: str = FIRST_WEEKDAY) -> str:
    """Return the latest ``weekday`` on or before ``day``."""
    return f"date_sub(next_day({day}, {literal(weekday)}), 7)"
