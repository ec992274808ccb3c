"""The report book: the further outcome reports of a stored star A, each kept as a table of its own.

All reports read the stored staging table, never the exports, so they agree with each other and with the
facts that were loaded. What many of them count, the distinct events and the staging rows with their numbers of facts, is stored once.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterstar.plans import event_reports as er
from shelterstar.plans import warehouse_reports as wr
from shelterstar.plans.cleaning import CLEAN_COLUMNS, NAME_FILL
from shelterstar.plans.star_a import FACT_JOIN_COLUMNS, StarA, weighted_facts

# Reports over the staging rows, whose counts are outcome facts.
FACT_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "cumulative_outcomes": wr.cumulative_outcomes,
    "top_months_by_year": wr.top_months_by_year,
    "monthly_outcome_counts": wr.monthly_outcome_counts,
    "hourly_weekday_profile": wr.hourly_weekday_profile,
    "daily_counts_moving_average": wr.daily_counts_moving_average,
    "busiest_days": wr.busiest_days,
    "outcome_subtype_shares": wr.outcome_subtype_shares,
    "monthly_type_pivot": wr.monthly_type_pivot,
    "year_over_year_change": wr.year_over_year_change,
}
# Reports over the distinct events.
EVENT_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "sex_outcome_crosstab": er.sex_outcome_crosstab,
    "birth_cohort_outcomes": er.birth_cohort_outcomes,
    "euthanasia_rate_trend": er.euthanasia_rate_trend,
    "breed_outcome_rates": er.breed_outcome_rates,
    "color_breakdown": er.color_breakdown,
    "age_at_outcome_by_type": er.age_at_outcome_by_type,
    "adoption_rate_by_age_group": er.adoption_rate_by_age_group,
    "intact_at_outcome_rate": er.intact_at_outcome_rate,
    "outcomes_per_animal_histogram": er.outcomes_per_animal_histogram,
    "time_between_outcomes": er.time_between_outcomes,
    "return_after_adoption": er.return_after_adoption,
}


def report_lines(name: str, report: DataFrame) -> DataFrame:
    """The rows of a report as ``(report, line)``: its values as text in column order, without its fractions."""

    def text(field: T.StructField) -> Column:
        value = F.col(field.name)
        return wr.millis_text(value) if isinstance(field.dataType, T.TimestampNTZType) else value.cast("string")

    values = [text(f) for f in report.schema if not isinstance(f.dataType, T.DoubleType)]
    return report.select(F.lit(name).alias("report"), F.array(*values).alias("line"))


def write_report_book(spark: SparkSession, star: StarA, folder: str, as_of: date | str | None = None) -> DataFrame:
    """Answer every report from ``star``, store each under ``folder`` by its name, and return all their lines."""
    staged = star.temp_table.select(*CLEAN_COLUMNS)
    staged.distinct().write.parquet(f"{folder}/events")
    events = spark.read.parquet(f"{folder}/events")
    weighted_facts(staged, *FACT_JOIN_COLUMNS, "outcome_subtype").write.parquet(f"{folder}/weighted_facts")
    weighted = spark.read.parquet(f"{folder}/weighted_facts")
    reports = {name: report(weighted) for name, report in FACT_REPORTS.items()}
    reports |= {name: report(events) for name, report in EVENT_REPORTS.items()}
    reports["age_group_distribution"] = wr.age_group_distribution(staged, as_of)
    named = events.withColumns({"has_name": F.col("animal_name") != NAME_FILL, "reasons": F.array().cast("array<string>")})
    reports["name_popularity"] = er.name_popularity(named)
    for name, report in reports.items():
        report.write.parquet(f"{folder}/{name}")
    return reduce(DataFrame.unionByName, [report_lines(name, spark.read.parquet(f"{folder}/{name}")) for name in reports])
