"""Date and time expressions. Dates and hours are in UTC regardless of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbtide.functions.columns import explode_rows, floor_div

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
SATURDAY = 5
GRAINS = ("day", "week", "month")

# Calendar features for the model. Monday is weekday 0; is_weekend is 0 for a null date.
CALENDAR_PARTS = {
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "dayofweek": F.weekday,
    "quarter": F.quarter,
    "is_weekend": lambda date: F.when(F.weekday(date) >= SATURDAY, 1).otherwise(0),
}


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(
        floor_div(F.unix_seconds(timestamp), SECONDS_PER_HOUR), HOURS_PER_DAY
    ).cast("int")


def parse_utc_timestamp(date_int: Column, time_int: Column) -> Column:
    """Parse ``yyyyMMdd`` and ``HHmmss`` integers into a timestamp, or null if invalid.

    This runs for every log line, and arithmetic is several times cheaper than a format parser.
    """
    year, month, day_of_month = _split_digit_pairs(date_int)
    hour, minute, second = _split_digit_pairs(time_int)
    month_start = F.when(
        (year >= 1) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )
    is_valid = (
        day_of_month.between(1, F.dayofmonth(F.last_day(month_start)))
        & (hour < HOURS_PER_DAY)
        & (minute < 60)
        & (second < 60)
    )
    epoch_days = (F.unix_date(month_start) + day_of_month - 1).cast("long")
    epoch_seconds = (
        epoch_days * SECONDS_PER_DAY + hour * SECONDS_PER_HOUR + minute * 60 + second
    )
    return F.when(is_valid, F.timestamp_seconds(epoch_seconds))


def _split_digit_pairs(number: Column) -> tuple[Column, Column, Column]:
    """Split a number into its leading digits and its last two pairs of digits."""
    return (number / 10_000).cast("int"), (number / 100).cast("int") % 100, number % 100


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def period_start(date_col: str, grain: str) -> Column:
    """Truncate a date to the start of its day, week (Monday) or month."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return F.col(date_col) if grain == "day" else F.trunc(date_col, grain)


def explode_periods(date_col: str, grains: Sequence[str] = GRAINS) -> Column:
    """Explode a date into one ``(grain, period_start)`` row per grain."""
    return explode_rows(
        {"grain": grain, "period_start": period_start(date_col, grain)}
        for grain in grains
    )


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per date from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(start, end))
