"""Each report against an independently written DuckDB statement over the same tables.

Runs on the small table copy that carries nulls, repeated rows and repeated
keys, so the edge cases of every rule are exercised.
"""

import pytest

from shelterstar import entrypoints as ep
from shelterstar.oracle import diff
from shelterstar.plans import api_pages as api
from shelterstar.plans import cleaning, cube
from shelterstar.plans import event_reports as er
from shelterstar.plans import quality as qu
from shelterstar.plans import snapshots as sn
from shelterstar.plans import star_b as sb
from shelterstar.plans import warehouse_jobs as wj
from shelterstar.plans import warehouse_reports as wr

CASES = {
    "clean_outcomes": (ep.clean_outcomes, cleaning.CLEAN_OUTCOMES_SQL),
    "animals_by_type": (ep.animals_by_type, wr.ANIMALS_BY_TYPE_SQL),
    "multi_outcome_animals": (ep.multi_outcome_animals, wr.MULTI_OUTCOME_ANIMALS_SQL),
    "top_months": (ep.top_months, wr.TOP_MONTHS_SQL),
    "top_months_by_year": (ep.top_months_by_year, wr.TOP_MONTHS_BY_YEAR_SQL),
    "cat_age_distribution": (ep.cat_age_distribution, wr.CAT_AGE_DISTRIBUTION_SQL),
    "age_group_distribution": (ep.age_group_distribution, wr.AGE_GROUP_DISTRIBUTION_SQL),
    "cumulative_timestamps": (ep.cumulative_timestamps, wr.CUMULATIVE_TIMESTAMPS_SQL),
    "cumulative_outcomes": (ep.cumulative_outcomes, wr.CUMULATIVE_OUTCOMES_SQL),
    "monthly_outcome_counts": (ep.monthly_outcome_counts, wr.MONTHLY_OUTCOME_COUNTS_SQL),
    "busiest_days": (ep.busiest_days, wr.BUSIEST_DAYS_SQL),
    "hourly_weekday_profile": (ep.hourly_weekday_profile, wr.HOURLY_WEEKDAY_PROFILE_SQL),
    "daily_counts_moving_average": (ep.daily_counts_moving_average, wr.DAILY_COUNTS_MOVING_AVERAGE_SQL),
    "outcome_subtype_shares": (ep.outcome_subtype_shares, wr.OUTCOME_SUBTYPE_SHARES_SQL),
    "monthly_type_pivot": (ep.monthly_type_pivot, wr.MONTHLY_TYPE_PIVOT_SQL),
    "year_over_year_change": (ep.year_over_year_change, wr.YEAR_OVER_YEAR_CHANGE_SQL),
    "unmatched_fact_rows": (ep.unmatched_fact_rows, wr.UNMATCHED_FACT_ROWS_SQL),
    "repeated_event_keys": (ep.repeated_event_keys, wr.REPEATED_EVENT_KEYS_SQL),
    "adoption_rate_by_age_group": (ep.adoption_rate_by_age_group, er.ADOPTION_RATE_BY_AGE_GROUP_SQL),
    "age_at_outcome_by_type": (ep.age_at_outcome_by_type, er.AGE_AT_OUTCOME_BY_TYPE_SQL),
    "birth_cohort_outcomes": (ep.birth_cohort_outcomes, er.BIRTH_COHORT_OUTCOMES_SQL),
    "breed_outcome_rates": (ep.breed_outcome_rates, er.BREED_OUTCOME_RATES_SQL),
    "color_breakdown": (ep.color_breakdown, er.COLOR_BREAKDOWN_SQL),
    "euthanasia_rate_trend": (ep.euthanasia_rate_trend, er.EUTHANASIA_RATE_TREND_SQL),
    "intact_at_outcome_rate": (ep.intact_at_outcome_rate, er.INTACT_AT_OUTCOME_RATE_SQL),
    "sex_outcome_crosstab": (ep.sex_outcome_crosstab, er.SEX_OUTCOME_CROSSTAB_SQL),
    "outcomes_per_animal_histogram": (ep.outcomes_per_animal_histogram, er.OUTCOMES_PER_ANIMAL_HISTOGRAM_SQL),
    "outcome_cube": (ep.outcome_cube, cube.OUTCOME_CUBE_SQL),
    "conflicting_animal_attributes": (ep.conflicting_animal_attributes, er.CONFLICTING_ANIMAL_ATTRIBUTES_SQL),
    "animal_master": (ep.animal_master, er.ANIMAL_MASTER_SQL),
    "latest_outcome_per_animal": (ep.latest_outcome_per_animal, er.LATEST_OUTCOME_PER_ANIMAL_SQL),
    "outcome_sequences": (ep.outcome_sequences, er.OUTCOME_SEQUENCES_SQL),
    "time_between_outcomes": (ep.time_between_outcomes, er.TIME_BETWEEN_OUTCOMES_SQL),
    "return_after_adoption": (ep.return_after_adoption, er.RETURN_AFTER_ADOPTION_SQL),
    "name_popularity": (ep.name_popularity, er.NAME_POPULARITY_SQL),
    "birth_after_outcome": (ep.birth_after_outcome, er.BIRTH_AFTER_OUTCOME_SQL),
    "age_text_consistency": (ep.age_text_consistency, er.AGE_TEXT_CONSISTENCY_SQL),
    "monthyear_mismatch": (ep.monthyear_mismatch, er.MONTHYEAR_MISMATCH_SQL),
    "missing_value_profile": (ep.missing_value_profile, qu.MISSING_VALUE_PROFILE_SQL),
    "exact_duplicate_rows": (ep.exact_duplicate_rows, qu.EXACT_DUPLICATE_ROWS_SQL),
    "rejected_rows_by_reason": (ep.rejected_rows_by_reason, qu.REJECTED_ROWS_BY_REASON_SQL),
    "late_rows": (ep.late_rows, qu.LATE_ROWS_SQL),
    "export_file_summary": (ep.export_file_summary, qu.EXPORT_FILE_SUMMARY_SQL),
    "snapshot_diff": (ep.snapshot_diff, sn.SNAPSHOT_DIFF_SQL),
    "record_first_seen": (ep.record_first_seen, sn.RECORD_FIRST_SEEN_SQL),
    "snapshot_duplicate_lines": (ep.snapshot_duplicate_lines, sn.SNAPSHOT_DUPLICATE_LINES_SQL),
    "ordered_page": (ep.ordered_page, sn.ORDERED_PAGE_SQL),
    "snapshot_monthly_outcomes": (ep.snapshot_monthly_outcomes, sb.SNAPSHOT_MONTHLY_OUTCOMES_SQL),
    "field_change_counts": (ep.field_change_counts, sn.FIELD_CHANGE_COUNTS_SQL),
    "animal_history_scd2": (ep.animal_history_scd2, sn.ANIMAL_HISTORY_SCD2_SQL),
    "probable_same_animal": (ep.probable_same_animal, er.PROBABLE_SAME_ANIMAL_SQL),
    "snapshot_extract": (ep.snapshot_extract, api.SNAPSHOT_EXTRACT_SQL),
    "feed_fetch_health": (ep.feed_fetch_health, api.FEED_FETCH_HEALTH_SQL),
    "page_edge_repeats": (ep.page_edge_repeats, api.PAGE_EDGE_REPEATS_SQL),
    "stored_star_reports": (ep.stored_star_reports, wr.STORED_STAR_REPORTS_SQL),
    "star_integrity_checks": (ep.star_integrity_checks, wj.STAR_INTEGRITY_CHECKS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, odd, name):
    fn, sql = CASES[name]
    assert diff(fn(spark, odd), sql, odd) == ""


def test_warehouse_load_facts_match_the_fact_join(spark, odd):
    # surrogate keys are open, so compare the natural values each fact resolves to
    facts = ep.warehouse_load(spark, odd).drop("outcomesfact_key", "outcome_dim_key", "animal_dim_key", "time_dim_key")
    sql = (
        "WITH "
        + wr.STAR_A_FACT_CTES
        + "\nSELECT animal_id, animal_type, timestmp, outcome_type, outcome_subtype, monthh, yearr FROM fact"
    )
    assert diff(facts, sql, odd) == ""


def test_incremental_load_facts_match_per_file_fact_join(spark, odd):
    facts = ep.warehouse_incremental_load(spark, odd).drop("outcomesfact_key")
    sql = (
        "WITH "
        + cleaning.CLEAN_OUTCOMES_CTES
        + """,
v AS (SELECT * FROM validated WHERE NOT (bad_datetime OR bad_dob OR bad_monthyear OR bad_sex))
SELECT s.source_file, a.animal_id, a.animal_type, a.timestmp, s.outcome_type, s.outcome_subtype, s.monthh, s.yearr
FROM v s JOIN v a ON s.source_file = a.source_file AND s.animal_id = a.animal_id
  AND s.animal_type = a.animal_type AND s.timestmp = a.timestmp
WHERE s.outcome_type IS NOT NULL AND s.monthh IS NOT NULL AND s.yearr IS NOT NULL"""
    )
    assert diff(facts, sql, odd) == ""
