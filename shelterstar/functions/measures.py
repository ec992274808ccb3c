"""Derived measures: calendar age, age groups and rounded percentages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age-key limits, in 30-day months: under a year, one to ten years, over ten years.
ONE_YEAR = 360
TEN_YEARS = 3600


def as_of_column(as_of: date | str | None) -> Column:
    """The reporting date as a column; ``None`` means the current date."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, date) else date.fromisoformat(as_of))


def calendar_age_key(dob: Column, as_of: Column) -> Column:
    """Age as ``30 * months + days`` between a birth date and a reporting date.

    Months and days are counted on the calendar, borrowing one month (with the
    length of the birth month) when the day of month has not been reached yet.
    Comparing the key with 360 and 3600 compares the age with one and ten years,
    counting a month as 30 days.
    """
    months = (F.year(as_of) - F.year(dob)) * 12 + F.month(as_of) - F.month(dob)
    days = F.dayofmonth(as_of) - F.dayofmonth(dob)
    borrow = days < 0
    months = F.when(borrow, months - 1).otherwise(months)
    days = F.when(borrow, days + F.dayofmonth(F.last_day(dob))).otherwise(days)
    return months * 30 + days


def life_stage(age_key: Column) -> Column:
    """Kitten, Adult or Senior from an age key; a null key (unknown birth) is Senior."""
    return (
        F.when(age_key < ONE_YEAR, "Kitten")
        .when(age_key.between(ONE_YEAR, TEN_YEARS), "Adult")
        .otherwise("Senior")
    )


def age_band(age_key: Column) -> Column:
    """under_1, 1_to_10, over_10, or unknown when the key is null."""
    return (
        F.when(age_key.isNull(), "unknown")
        .when(age_key < ONE_YEAR, "under_1")
        .when(age_key <= TEN_YEARS, "1_to_10")
        .otherwise("over_10")
    )


def percent_of(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded to two places, halves away from zero, as a double.

    The division is done in decimal so that halves round the same way on every
    engine; doubles would round some of them down.
    """
    p = part.cast("decimal(20,0)")
    w = whole.cast("decimal(20,0)")
    return F.round(p * F.lit(100).cast("decimal(20,0)") / w, 2).cast("double")


def ratio(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, null when the whole is zero or null."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def wallclock_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp, independent of any time zone."""
    day = F.unix_date(F.to_date(ts)).cast("long")
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * 1_000_000
    seconds = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return day * 86_400_000_000 + clock + seconds


def days_between(start: Column, end: Column) -> Column:
    """Whole calendar days from ``start`` to ``end`` (dates or wall-clock timestamps)."""
    return F.datediff(F.to_date(end), F.to_date(start))


def strip_text(text: Column) -> Column:
    """Text without surrounding white space (any Unicode white space)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def run_date_in_zone(zone: str = "America/Denver", at: Column | None = None) -> Column:
    """The calendar date in ``zone`` of a run time (default: now), as ISO text ``yyyy-MM-dd``.

    The conversion goes through ``convert_timezone`` to a wall-clock time, so
    the result does not depend on the session time zone.
    """
    moment = at if at is not None else F.current_timestamp()
    session_wall_clock = moment.cast("timestamp_ntz")
    local = F.convert_timezone(F.current_timezone(), F.lit(zone), session_wall_clock)
    return F.to_date(local).cast("string")
