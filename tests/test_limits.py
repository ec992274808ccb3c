"""Inputs just past limits that must not exist, and texts that only look valid (all made up for the tests)."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shelterstar.functions import parsing
from shelterstar.plans import api_pages, event_reports, star_b_jobs
from shelterstar.sources.csv_exports import EXPORT_HEADER, read_export_csv


def _value(spark, expression, text):
    return spark.createDataFrame([(text,)], "t string").select(expression(F.col("t"))).first()[0]


def test_text_with_a_final_line_break_is_not_a_value(spark):
    assert _value(spark, parsing.parse_export_timestamp, "07/04/2023 05:30:00 PM\n") is None
    assert _value(spark, parsing.parse_int, "2023\n") is None
    assert _value(spark, parsing.parse_int, "00000002023") == 2023
    assert _value(spark, parsing.parse_int, "9" * 30) is None
    assert _value(spark, event_reports.primary_breed, "Lab Mix") == "Lab"


@pytest.mark.parametrize(
    "body,objects",
    [("[]", 0), ("[] <html>", None), ("[1,2]", 0), ('[{"name":"Rex"}]', 1), ('[{"name":"Rex"},3]', 1), ('{"a":1}', None), ("[{", None), ("[],[]", None), ("", None)],
)
def test_only_a_single_json_array_is_a_page(spark, body, objects):
    row = api_pages.classify_fetches(spark.createDataFrame([(200, body)], "http_status int, body string")).first()
    assert (None if row.objects is None else len(row.objects)) == objects
    assert (row.reason is None) == (objects is not None)


def test_wide_csv_files_are_read(spark, tmp_path):
    extra = [f"Extra {i}" for i in range(50)]
    lines = [",".join([*extra, *EXPORT_HEADER]), ",".join(["x"] * 50 + [f"v{i}" for i in range(12)])]
    (tmp_path / "wide.csv").write_text("\n".join(lines) + "\n")
    row = read_export_csv(spark, str(tmp_path)).first()
    assert (row.animal_id, row.color) == ("v0", "v11")


def _snapshot_row(day, animal_id, name, outcome="Adoption"):
    return ("f", day, animal_id, name, "2023-07-04T17:30:00.000", "2023-07-01T00:00:00.000", "2020-01-01T00:00:00.000", outcome,
            "Dog", "Neutered Male", "3 years", "Boxer", "Brown")


def test_merge_keeps_the_keys_of_lines_landed_twice(spark, tmp_path):
    first, second = date(2026, 12, 1), date(2026, 12, 2)
    rows = [_snapshot_row(first, "A1", "Rex"), _snapshot_row(first, "A2", "Bo"), _snapshot_row(first, "A2", "Bo")]
    rows += [_snapshot_row(second, "A1", "Rex"), _snapshot_row(second, "A1", "Rex"), _snapshot_row(second, "A2", "Bo", "Transfer")]
    fields = "feed string, snapshot_date date, animal_id string, name string, datetime string, monthyear string, date_of_birth string, outcome_type string"
    fields += ", animal_type string, sex_upon_outcome string, age_upon_outcome string, breed string, color string"
    snaps = spark.createDataFrame(rows, fields)
    before = star_b_jobs.incremental_star_merge(spark, snaps.where(F.col("snapshot_date") == F.lit(first)), str(tmp_path / "m")).collect()
    after = star_b_jobs.incremental_star_merge(spark, snaps, str(tmp_path / "m")).collect()
    keys = lambda rows, animal: {r.animal_key for r in rows if r.animal_id == animal and r.first_loaded == first}
    assert len(after) == 3 and keys(after, "A1") == keys(before, "A1")
    assert len(keys(after, "A2")) == 1 and keys(after, "A2") <= keys(before, "A2")
    assert [r.outcome_type for r in after if r.animal_id == "A2"] == ["Transfer"]


def _fetches(spark, folder, rows):
    fields = "fetch_id long, feed string, snapshot_date date, page_offset long, page_limit int, order_by string, fetched_at timestamp, http_status int, body string"
    spark.createDataFrame(rows, fields).coalesce(1).write.mode("append").parquet(folder)


def test_attribute_values_of_animals_are_collected_in_many_tasks(spark):
    rows = [(f"A{i % 500}", "Dog", date(2020, 1, 1 + i % 2 * (i % 500 == 7)), f"Breed {i % 500}") for i in range(1000)]
    rows += [("A7", "Cat", date(2020, 1, 3), None), (None, "Cat", None, "Boxer"), ("B1", None, None, None)]
    clean = spark.createDataFrame(rows, "animal_id string, animal_type string, dob date, breed string").coalesce(1)
    found = event_reports.conflicting_animal_attributes(clean)
    assert [tuple(r) for r in found.collect()] == [("A7", 2, 2, 1)]
    # no values are gathered while the rows are read: the first aggregation stands above the exchange into many tasks
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert f", {event_reports.VALUE_TASKS})" in plan[plan.rindex("HashAggregate"):]
