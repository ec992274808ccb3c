"""Plan shape: no Python UDFs, no Cartesian products, filters reach the scan."""

import re

import pytest

from shelterstar import entrypoints as ep

PLANNED = [
    "animals_by_type", "multi_outcome_animals", "top_months", "top_months_by_year", "cat_age_distribution",
    "age_group_distribution", "cumulative_timestamps", "cumulative_outcomes", "monthly_outcome_counts",
    "busiest_days", "hourly_weekday_profile", "daily_counts_moving_average", "outcome_subtype_shares",
    "monthly_type_pivot", "year_over_year_change", "unmatched_fact_rows", "repeated_event_keys",
    "adoption_rate_by_age_group", "age_at_outcome_by_type", "birth_cohort_outcomes", "breed_outcome_rates",
    "color_breakdown", "euthanasia_rate_trend", "intact_at_outcome_rate", "sex_outcome_crosstab",
    "outcomes_per_animal_histogram", "conflicting_animal_attributes", "animal_master",
    "latest_outcome_per_animal", "outcome_sequences", "time_between_outcomes", "return_after_adoption",
    "name_popularity", "birth_after_outcome", "age_text_consistency", "monthyear_mismatch",
    "approx_distinct_animals", "approx_age_quantiles", "missing_value_profile", "exact_duplicate_rows",
    "rejected_rows_by_reason", "late_rows", "export_file_summary", "snapshot_diff", "field_change_counts",
    "record_first_seen", "snapshot_duplicate_lines", "animal_history_scd2", "ordered_page",
    "snapshot_monthly_outcomes", "feed_fetch_health", "page_edge_repeats",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf_or_cartesian_product(spark, odd, name):
    plan = _plan(getattr(ep, name)(spark, odd))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_report_reads_only_needed_columns(spark, odd):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(ep.animals_by_type(spark, odd))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert "animal_id:string" in read and "animal_type:string" in read
    for unused in ("breed", "color", "age_upon_outcome", "source_file"):
        assert unused not in read


def test_snapshot_day_filter_reaches_the_scan(spark, odd):
    plan = _plan(ep.snapshot_monthly_outcomes(spark, odd))
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date" in plan


def test_cube_does_not_multiply_its_rows(spark, odd):
    assert "Expand" not in _plan(ep.outcome_cube(spark, odd))


def test_code_made_for_cleaning_is_small_enough_to_be_compiled(spark, odd):
    plan = ep._clean(spark, odd)
    code = spark._jvm.PythonSQLUtils.explainString(plan._jdf.queryExecution(), "codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= 8000  # bytes; the JVM only interprets larger methods
