"""Forecast of the monthly number of outcomes per animal type.

A type's level is its number of outcomes in the latest twelve months; its
season is the share of each calendar month in the latest three years. Their
product is the forecast, which is steadier than last year's month alone and
still follows growth and decline.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTHS = 12
SEASON_YEARS = 3


def month_after_latest(events: DataFrame) -> date | None:
    """First day of the month after the latest event; ``None`` without events."""
    latest = F.max(F.col("timestmp").cast("date"))
    return events.agg(F.add_months(F.trunc(latest, "month"), 1)).first()[0]


def outcome_forecast(events: DataFrame, first_month: date | None = None) -> DataFrame:
    """Expected outcomes per animal type for the twelve months from ``first_month`` on.

    ``events`` are distinct cleaned rows. Only events before ``first_month``
    (default: the month after the latest event) are used. Types are compared
    in lower case without surrounding spaces; a type without outcomes in the
    latest twelve months is forecast as 0.
    """
    known = events.where("animal_type IS NOT NULL AND timestmp IS NOT NULL")
    start = F.lit(first_month or month_after_latest(known)).cast("date")
    start = F.trunc(start, "month")
    day = F.col("timestmp").cast("date")
    months_back = (F.year(start) - F.year(day)) * 12 + F.month(start) - F.month(day)
    past = known.where(day < start).select(
        F.lower(F.trim("animal_type")).alias("animal_type"), months_back.alias("months_back")
    )
    # an event lies in the same calendar month as one of the forecast months
    slot = F.pmod(-F.col("months_back"), F.lit(MONTHS))
    in_season = F.col("months_back") <= SEASON_YEARS * MONTHS
    per_type = past.groupBy("animal_type").agg(
        F.count_if(F.col("months_back") <= MONTHS).alias("level"),
        F.count_if(in_season).alias("season_total"),
        F.array(*[F.count_if(in_season & (slot == i)) for i in range(MONTHS)]).alias("season"),
    )
    return per_type.select(
        "animal_type", "level", "season_total", F.posexplode("season").alias("ahead", "in_month")
    ).select(
        "animal_type",
        F.add_months(start, F.col("ahead")).alias("month"),
        F.when(F.col("season_total") == 0, F.lit(0.0))
        .otherwise(F.col("level") * F.col("in_month") / F.greatest("season_total", F.lit(1)))
        .alias("forecast"),
    )
