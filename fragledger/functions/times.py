"""UTC calendar arithmetic on Unix milliseconds, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
MINUTES_PER_DAY = DAY_MS // MINUTE_MS

# 1 January 1970 was a Thursday (Monday = 0).
_EPOCH_WEEKDAY = 3


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor`` without converting to a double."""
    return _div(value - F.pmod(value, F.lit(divisor)), divisor)


def period_start(ms: Column, period_ms: int) -> Column:
    """Return the start timestamp of the minute, hour or other period containing ``ms``."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(period_ms)))


def utc_day(ms: Column) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(floor_div(ms, DAY_MS).cast("int"))


def utc_week(ms: Column) -> Column:
    """Return the date of the Monday that starts the UTC week."""
    day = floor_div(ms, DAY_MS)
    return F.date_from_unix_date(
        (day - F.pmod(day + _EPOCH_WEEKDAY, F.lit(7))).cast("int")
    )


def minute_of_day(ms: Column) -> Column:
    """Return the number of whole minutes since UTC midnight."""
    return _units_since_period_start(ms, MINUTE_MS, DAY_MS)


def clock_label(ms: Column) -> Column:
    """Format the UTC time of day as HH:MM."""
    parts = _units_since_period_start(ms, HOUR_MS, DAY_MS), _units_since_period_start(
        ms, MINUTE_MS, HOUR_MS
    )
    return F.concat_ws(":", *(F.lpad(part.cast("string"), 2, "0") for part in parts))


def elapsed_ms(start: Column, end: Column) -> Column:
    """Return the milliseconds elapsed from ``start`` to ``end``, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), 1000)


def duration_label(ms: Column) -> Column:
    """Format a duration like ``25h 02m 03s``, or ``2m 03s`` if under an hour. Preserves nulls."""
    hours = floor_div(ms, HOUR_MS)
    minutes = _units_since_period_start(ms, MINUTE_MS, HOUR_MS)
    seconds = _units_since_period_start(ms, SECOND_MS, MINUTE_MS)
    short_label = F.format_string("%dm %02ds", minutes, seconds)
    long_label = F.format_string("%dh %02dm %02ds", hours, minutes, seconds)
    return F.when(hours == 0, short_label).when(hours != 0, long_label)


def _units_since_period_start(ms: Column, unit_ms: int, period_ms: int) -> Column:
    """Return the whole units elapsed in the period, such as the minute of the hour."""
    return _div(F.pmod(ms, F.lit(period_ms)), unit_ms)


def _div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
