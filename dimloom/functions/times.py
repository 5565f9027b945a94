"""UTC date and time arithmetic, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def epoch_millis(moment: Column) -> Column:
    return floor_div(F.unix_micros(moment), 1000)


def epoch_seconds(moment: Column) -> Column:
    return floor_div(F.unix_micros(moment), _MICROS_PER_SECOND)


def epoch_hours(moment: Column) -> Column:
    return floor_div(F.unix_micros(moment), 3600 * _MICROS_PER_SECOND)


def utc_hour(moment: Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(epoch_hours(moment) * 3600)


def utc_day(moment: Column) -> Column:
    return F.date_from_unix_date(
        floor_div(F.unix_micros(moment), 86_400 * _MICROS_PER_SECOND).cast("int")
    )


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time(), UTC)
