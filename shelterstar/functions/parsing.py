"""Typing of raw text: timestamps, dates, integers, space-separated pieces.

Every parser is a plain column expression (regular-expression match plus
integer arithmetic), so it stays inside whole-stage code generation and never
depends on the session time zone: timestamps are wall-clock values
(``TIMESTAMP_NTZ``). A value that has the right shape but names an impossible
day or time yields null, which callers turn into a rejection reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted spellings of an outcome time in the monthly exports.
US_12H = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AP]M\z"  # M/d/yyyy h:mm:ss a
US_24H = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z"  # M/d/yyyy H:mm
ISO_DATETIME_MS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?\z"  # yyyy-MM-ddTHH:mm:ss[.SSS]
# Accepted spellings of a birth date in the monthly exports.
US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}\z"  # M/d/yyyy
ISO_DATE_MIDNIGHT = r"^\d{4}-\d{2}-\d{2}(T00:00:00(\.000)?)?\z"  # yyyy-MM-dd[T00:00:00[.SSS]]
# ISO 8601 as served by the outcomes API: a date, optionally with a time.
ISO_DATE_OPT_TIME = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

INTEGER = r"^[+-]?\d+\z"


def _piece(parts: Column, i: int) -> Column:
    return F.get(parts, i).try_cast("int")


def days_in_month(year: Column, month: Column) -> Column:
    """Length of a calendar month (proleptic Gregorian)."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def _valid_date(y: Column, m: Column, d: Column) -> Column:
    return (
        (y >= 1) & m.between(1, 12) & (d >= 1) & (d <= days_in_month(y, F.least(F.greatest(m, F.lit(1)), F.lit(12))))
    )


def _valid_time(h: Column, mi: Column, s: Column) -> Column:
    return h.between(0, 23) & mi.between(0, 59) & s.between(0, 59)


def _timestamp(y, m, d, h, mi, secs) -> Column:
    return F.make_timestamp_ntz(y, m, d, h, mi, secs)


def parse_export_timestamp(text: Column) -> Column:
    """Outcome time of an export row, or null when the text is not a real time.

    Accepts ``M/d/yyyy h:mm:ss a``, ``M/d/yyyy H:mm`` and
    ``yyyy-MM-ddTHH:mm:ss[.SSS]``.
    """
    us = F.split(text, "[/ :]")
    m, d, y = _piece(us, 0), _piece(us, 1), _piece(us, 2)
    h12, mi, s = _piece(us, 3), _piece(us, 4), _piece(us, 5)
    pm = F.get(us, 6) == "PM"
    h = F.when(pm, h12 % 12 + 12).otherwise(h12 % 12)
    us12 = F.when(
        _valid_date(y, m, d) & h12.between(1, 12) & _valid_time(h, mi, s),
        _timestamp(y, m, d, h, mi, s),
    )
    us24 = F.when(
        _valid_date(y, m, d) & _valid_time(h12, mi, F.lit(0)),
        _timestamp(y, m, d, h12, mi, F.lit(0)),
    )
    return (
        F.when(text.rlike(US_12H), us12)
        .when(text.rlike(US_24H), us24)
        .when(text.rlike(ISO_DATETIME_MS), parse_iso_timestamp(text))
    )


def parse_iso_timestamp(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.fraction]`` as a wall-clock timestamp, else null."""
    p = F.split(text, "[-T:]")
    y, m, d, h, mi = (_piece(p, i) for i in range(5))
    sec_text = F.get(p, 5)
    whole = F.substring(sec_text, 1, 2).try_cast("int")
    secs = sec_text.try_cast("decimal(8,6)")
    return F.when(
        text.rlike(ISO_DATETIME) & _valid_date(y, m, d) & _valid_time(h, mi, whole),
        _timestamp(y, m, d, h, mi, secs),
    )


def parse_export_date(text: Column) -> Column:
    """Birth date of an export row: ``M/d/yyyy`` or an ISO date, optionally at midnight."""
    us = F.split(text, "/")
    um, ud, uy = _piece(us, 0), _piece(us, 1), _piece(us, 2)
    iso = F.split(F.substring(text, 1, 10), "-")
    iy, im, idd = _piece(iso, 0), _piece(iso, 1), _piece(iso, 2)
    return F.when(
        text.rlike(US_DATE), F.when(_valid_date(uy, um, ud), F.make_date(uy, um, ud))
    ).when(
        text.rlike(ISO_DATE_MIDNIGHT), F.when(_valid_date(iy, im, idd), F.make_date(iy, im, idd))
    )


def parse_iso_date(text: Column) -> Column:
    """Calendar date of an ISO date or date-time (the time must be valid too), else null."""
    iso = F.split(F.substring(text, 1, 10), "-")
    y, m, d = _piece(iso, 0), _piece(iso, 1), _piece(iso, 2)
    date_only = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    ok = F.when(date_only, _valid_date(y, m, d)).otherwise(parse_iso_timestamp(text).isNotNull())
    return F.when(text.rlike(ISO_DATE_OPT_TIME) & ok, F.make_date(y, m, d))


def parse_int(text: Column) -> Column:
    """Integer text (optional sign, digits only) that fits a 32-bit int, else null."""
    value = F.when(text.rlike(INTEGER), text.try_cast("long"))
    return F.when(value.between(-(2**31), 2**31 - 1), value.cast("int"))


def split_pieces(text: Column) -> Column:
    """Pieces of a value split at each single space (empty pieces kept)."""
    return F.split(text, " ", -1)


def more_than_two_pieces(text: Column) -> Column:
    """True when splitting at single spaces gives more than two pieces."""
    return F.coalesce(F.size(split_pieces(text)) > 2, F.lit(False))


# English month names, January to December; the first three letters are the abbreviation.
MONTH_NAMES: tuple[str, ...] = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)


_MONTH_LOOKUP: dict[str, int] = {}
for _number, _name in enumerate(MONTH_NAMES, start=1):
    _MONTH_LOOKUP[_name] = _number
    _MONTH_LOOKUP[_name[:3]] = _number


def month_number(text: Column) -> Column:
    """1..12 for an English month abbreviation or full name in any case, else null."""
    entries = []
    for key, number in _MONTH_LOOKUP.items():
        entries += [F.lit(key), F.lit(number)]
    return F.try_element_at(F.create_map(*entries), F.lower(text))


# -- staged parsing over a DataFrame ----------------------------------------------------------
#
# The column expressions above repeat their sub-expressions (the split pieces
# feed the date and time checks several times), and Spark does not share
# sub-expressions across the branches of a CASE. The functions below do the
# same parsing as a few consecutive projections: one split and one shape test,
# then the integer pieces, then the checks, so every piece is computed once
# per row. All pieces are read as integers by one expression over the array:
# written out piece by piece, the code that Spark generates for a row grows
# past the 8,000 bytes up to which the JVM compiles a method.


def _integers(pieces: Column) -> Column:
    """Year, month, day, hour and minute of a split date or time as ints, in the order of the text.

    Only these five are sure to be digits; a failing cast costs many times a working one.
    """
    return F.transform(F.slice(pieces, 1, 5), lambda piece: piece.try_cast("int"))


def _ts_parts(df: DataFrame, text: Column, prefix: str) -> DataFrame:
    form = (
        F.when(text.rlike(US_12H), 1)
        .when(text.rlike(US_24H), 2)
        .when(text.rlike(ISO_DATETIME_MS), 3)
        .when(text.rlike(ISO_DATETIME), 4)
    )
    return df.withColumn(f"{prefix}form", form).withColumn(
        f"{prefix}p", F.when(F.col(f"{prefix}form").isNotNull(), F.split(text, "[-/ :T]"))
    )


def _ts_pieces(df: DataFrame, prefix: str) -> DataFrame:
    form, p = F.col(f"{prefix}form"), F.col(f"{prefix}p")
    us, n = form.isin(1, 2), F.col(f"{prefix}n")
    sec_text = F.when(form == 1, F.get(p, 5)).when(form == 2, F.lit("0")).otherwise(F.get(p, 5))
    return df.withColumn(f"{prefix}n", _integers(p)).select(
        "*",
        F.when(us, F.get(n, 2)).otherwise(F.get(n, 0)).alias(f"{prefix}y"),
        F.when(us, F.get(n, 0)).otherwise(F.get(n, 1)).alias(f"{prefix}m"),
        F.when(us, F.get(n, 1)).otherwise(F.get(n, 2)).alias(f"{prefix}d"),
        F.get(n, 3).alias(f"{prefix}h"),
        F.get(n, 4).alias(f"{prefix}mi"),
        F.substring(sec_text, 1, 2).try_cast("int").alias(f"{prefix}s"),
        F.when(form >= 3, F.regexp_extract(F.element_at(p, -1), r"^\d{2}(\.\d+)?$", 0))
        .otherwise(sec_text)
        .try_cast("decimal(8,6)")
        .alias(f"{prefix}secs"),
        (F.get(p, 6) == "PM").alias(f"{prefix}pm"),
    )


def with_timestamp(df: DataFrame, text: Column, out: str, forms: str = "export") -> DataFrame:
    """Add ``out``: the wall-clock time in ``text``, or null when it is not a real time.

    ``forms="export"`` accepts ``M/d/yyyy h:mm:ss a``, ``M/d/yyyy H:mm`` and
    ``yyyy-MM-ddTHH:mm:ss[.SSS]``; ``forms="iso"`` accepts
    ``yyyy-MM-ddTHH:mm:ss[.fraction]`` only. Same results as
    ``parse_export_timestamp`` and ``parse_iso_timestamp``.
    """
    pre = f"_{out}_"
    staged = _ts_pieces(_ts_parts(df, text, pre), pre)
    form = F.col(f"{pre}form")
    allowed = form.isin(1, 2, 3) if forms == "export" else form.isin(3, 4)
    y, m, d = F.col(f"{pre}y"), F.col(f"{pre}m"), F.col(f"{pre}d")
    h12, mi, s = F.col(f"{pre}h"), F.col(f"{pre}mi"), F.col(f"{pre}s")
    hour = F.when(form == 1, F.when(F.col(f"{pre}pm"), h12 % 12 + 12).otherwise(h12 % 12)).otherwise(h12)
    hour_ok = F.when(form == 1, h12.between(1, 12)).otherwise(F.lit(True))
    ok = allowed & _valid_date(y, m, d) & hour_ok & _valid_time(hour, mi, s)
    value = F.when(ok, F.make_timestamp_ntz(y, m, d, hour, mi, F.col(f"{pre}secs")))
    temps = [c for c in staged.columns if c.startswith(pre)]
    return staged.withColumn(out, value).drop(*temps)


def _date_parts(df: DataFrame, text: Column, prefix: str, forms: str) -> DataFrame:
    if forms == "export":
        form = F.when(text.rlike(US_DATE), 1).when(text.rlike(ISO_DATE_MIDNIGHT), 2)
    else:
        form = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), 2).when(text.rlike(ISO_DATETIME), 3)
    return df.withColumn(f"{prefix}form", form).withColumn(
        f"{prefix}p", F.when(F.col(f"{prefix}form").isNotNull(), F.split(text, "[-/ :T]"))
    )


def with_date(df: DataFrame, text: Column, out: str, forms: str = "export") -> DataFrame:
    """Add ``out``: the calendar date in ``text``, or null when it is not a real date.

    ``forms="export"`` accepts ``M/d/yyyy`` and an ISO date optionally at
    midnight; ``forms="iso"`` accepts an ISO date or a valid ISO date-time
    (its date is taken). Same results as ``parse_export_date`` and
    ``parse_iso_date``.
    """
    pre = f"_{out}_"
    staged = _date_parts(df, text, pre, forms)
    form, p, n = F.col(f"{pre}form"), F.col(f"{pre}p"), F.col(f"{pre}n")
    staged = staged.withColumn(f"{pre}n", _integers(p)).select(
        "*",
        F.when(form == 1, F.get(n, 2)).otherwise(F.get(n, 0)).alias(f"{pre}y"),
        F.when(form == 1, F.get(n, 0)).otherwise(F.get(n, 1)).alias(f"{pre}m"),
        F.when(form == 1, F.get(n, 1)).otherwise(F.get(n, 2)).alias(f"{pre}d"),
        F.get(n, 3).alias(f"{pre}h"),
        F.get(n, 4).alias(f"{pre}mi"),
        F.substring(F.get(p, 5), 1, 2).try_cast("int").alias(f"{pre}s"),
    )
    y, m, d = F.col(f"{pre}y"), F.col(f"{pre}m"), F.col(f"{pre}d")
    time_ok = F.when(form == 3, _valid_time(F.col(f"{pre}h"), F.col(f"{pre}mi"), F.col(f"{pre}s"))).otherwise(
        F.lit(True)
    )
    value = F.when(form.isNotNull() & _valid_date(y, m, d) & time_ok, F.make_date(y, m, d))
    temps = [c for c in staged.columns if c.startswith(pre)]
    return staged.withColumn(out, value).drop(*temps)
