"""Forecasts, CSV handover and source comparison, on the given exports and on small rows made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelterstar import entrypoints as ep
from shelterstar.plans import forecast, handover
from shelterstar.plans.reconciliation import source_reconciliation
from shelterstar.schemas import STAR_B_SCHEMAS

NOON = dt.datetime(2023, 7, 4, 12)


def _monthly(events):
    day = F.col("timestmp").cast("date")
    return {
        (r.animal_type, r.month): r["count"]
        for r in events.where("animal_type IS NOT NULL AND timestmp IS NOT NULL")
        .groupBy(F.lower(F.trim("animal_type")).alias("animal_type"), F.trunc(day, "month").alias("month"))
        .count()
        .collect()
    }


def test_forecast_is_no_worse_than_repeating_last_year(spark, sf001):
    start = dt.date(2025, 12, 1)
    events = ep._events(spark, sf001).cache()
    got = {(r.animal_type, r.month): r.forecast for r in forecast.outcome_forecast(events, start).collect()}
    counts = _monthly(events)
    types = {t for t, month in counts if month < start}
    assert len(got) == 12 * len(types) and min(got.values()) >= 0
    error = sum(abs(v - counts.get(k, 0)) for k, v in got.items())
    repeated = sum(abs(counts.get((t, m.replace(year=m.year - 1)), 0) - counts.get((t, m), 0)) for t, m in got)
    assert error <= 1.2 * repeated


def test_forecast_uses_earlier_events_only_and_starts_after_the_latest(spark):
    rows = [("Dog ", dt.datetime(2023, m, 5)) for m in range(1, 13)] + [("dog", dt.datetime(2024, 1, 9)), (None, NOON)]
    events = spark.createDataFrame(rows, "animal_type string, timestmp timestamp_ntz")
    early = forecast.outcome_forecast(events, dt.date(2024, 1, 1)).collect()
    assert [(r.animal_type, r.forecast) for r in early] == [("dog", 1.0)] * 12
    assert min(r.month for r in forecast.outcome_forecast(events).collect()) == dt.date(2024, 2, 1)
    assert forecast.outcome_forecast(events.limit(0)).count() == 0


def test_sources_are_compared_per_event(spark):
    schema = "animal_id string, animal_type string, timestmp timestamp_ntz, outcome_type string"
    exports = [("A1", "Dog", NOON, "Adoption")] * 2 + [("A2", "Cat", NOON, None), ("A3", "Cat", NOON, "Died")]
    api = [("A1", "Dog", NOON, "Adoption"), ("A3", "Cat", NOON, "Transfer"), ("A4", "Cat", NOON, "Died"), (None, "Cat", NOON, "Died")]
    got = source_reconciliation(spark.createDataFrame(exports, schema), spark.createDataFrame(api, schema))
    assert {r.animal_id: tuple(r)[3:] for r in got.collect()} == {
        "A1": (2, 1, ["Adoption"], ["Adoption"], "same"),
        "A2": (1, 0, [], [], "only exports"),
        "A3": (1, 1, ["Died"], ["Transfer"], "different"),
        "A4": (0, 1, [], ["Died"], "only api"),
    }


def test_handed_over_tables_read_back_as_written(spark, tmp_path):
    name = ' Rex "R",\r\nJr\\ Émile '
    rows = {
        "animaldimension": [(1, "A1", name, dt.date(2020, 5, 1), "NULL", "", "Dog", "Boxer", None, NOON)],
        "outcomedimension": [(1, "Adoption")],
        "datedimension": [(1, 2023, 7)],
        "outcomesfact": [(1, 1, 1, 1), (2, 1, 1, None)],
    }
    folder = str(tmp_path / "csv")
    handover.write_star_csv({t: spark.createDataFrame(r, STAR_B_SCHEMAS[t]) for t, r in rows.items()}, folder)
    first, second = handover.handed_over_events(spark, folder).orderBy("outcome_id").collect()
    assert tuple(first) == (1, "A1", name, dt.date(2020, 5, 1), None, None, "Dog", "Boxer", None, NOON, 2023, 7, "Adoption")
    assert second.outcome_type is None and second.animal_id == "A1"
    with pytest.raises(ValueError, match="unknown file"):
        handover.read_star_csv(spark, folder, "dim_other.csv")
    spark.createDataFrame([("1",)], "date_key string").write.option("header", True).csv(f"{tmp_path}/short/dim_dates.csv")
    with pytest.raises(ValueError, match="year_recorded"):
        handover.read_star_csv(spark, f"{tmp_path}/short", "dim_dates.csv")
