"""Runnable jobs and reports: each takes a Spark session and the folder of landed tables.

These are the functions a scheduler or a notebook calls. Each reads the
tables it needs from ``base_dir`` (``<table>.parquet`` datasets), runs one
job or report and returns its result as a DataFrame. Jobs that write tables
write under a fresh folder inside the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterstar.plans import api_pages as api
from shelterstar.plans import (
    archive,
    cleaning,
    cube,
    event_reports,
    forecast,
    prediction,
    quality,
    report_book,
    snapshots,
    star_a,
    star_b,
    star_b_jobs,
    warehouse_jobs,
    warehouse_reports,
)
from shelterstar.plans.publish import read_current
from shelterstar.sources import jdbc
from shelterstar.sources.tables import api_pages, outcome_records, outcome_snapshots
from shelterstar.workspace import run_dir

# Reporting date used when a report is run without one, so results are reproducible.
DEFAULT_AS_OF = date(2026, 12, 31)
# Start of the twelve months that the registered forecast covers; the recorded outcomes show how good it is.
FORECAST_START = date(2025, 12, 1)
# Last year of export files in the first of the two deliveries that the reports on a growing star compare.
FIRST_DELIVERY = 2025


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_outcomes(outcome_records(spark, base_dir))


def animals_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct animals per animal type."""
    return warehouse_reports.animals_by_type(_clean(spark, base_dir))


def multi_outcome_animals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of animals with more than one outcome row."""
    return warehouse_reports.multi_outcome_animals(_clean(spark, base_dir))


def top_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five busiest month names by outcome facts, pooling years."""
    return warehouse_reports.top_months(_clean(spark, base_dir))


def top_months_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three busiest months of each year by outcome facts."""
    return warehouse_reports.top_months_by_year(_clean(spark, base_dir))


def cat_age_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cats with an outcome fact per life stage as of the default reporting date."""
    return warehouse_reports.cat_age_distribution(_clean(spark, base_dir), DEFAULT_AS_OF)


def age_group_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Animals with an outcome fact per type and life stage as of the default reporting date."""
    return warehouse_reports.age_group_distribution(_clean(spark, base_dir), DEFAULT_AS_OF)


def cumulative_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of distinct outcome timestamps."""
    return warehouse_reports.cumulative_timestamps(_clean(spark, base_dir))


def cumulative_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of outcome facts per distinct timestamp."""
    return warehouse_reports.cumulative_outcomes(_clean(spark, base_dir))


def monthly_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts per year, month and outcome type with a year-to-date total."""
    return warehouse_reports.monthly_outcome_counts(_clean(spark, base_dir))


def busiest_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten busiest calendar days with their busiest outcome type."""
    return warehouse_reports.busiest_days(_clean(spark, base_dir))


def hourly_weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts per weekday and hour."""
    return warehouse_reports.hourly_weekday_profile(_clean(spark, base_dir))


def daily_counts_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts per day with a trailing seven-day mean."""
    return warehouse_reports.daily_counts_moving_average(_clean(spark, base_dir))


def outcome_subtype_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each subtype within its outcome type."""
    return warehouse_reports.outcome_subtype_shares(_clean(spark, base_dir))


def monthly_type_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts per year and month, one column per main animal type."""
    return warehouse_reports.monthly_type_pivot(_clean(spark, base_dir))


def year_over_year_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts per outcome type and year with the change from the previous year, in percent."""
    return warehouse_reports.year_over_year_change(_clean(spark, base_dir))


def unmatched_fact_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging rows without a fact, by which join columns are null."""
    return warehouse_reports.unmatched_fact_rows(_clean(spark, base_dir))


def repeated_event_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated animal id, type and time groups and the facts they make."""
    return warehouse_reports.repeated_event_keys(_clean(spark, base_dir))


def _write_clean(spark: SparkSession, base_dir: str, job: str) -> tuple[str, DataFrame]:
    root = run_dir(spark, job)
    cleaning.write_clean_outcomes(outcome_records(spark, base_dir), f"{root}/clean")
    return root, cleaning.read_accepted(spark, f"{root}/clean")


def clean_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the exports into a fresh folder (accepted rows, quarantined rejects); the accepted rows."""
    return _write_clean(spark, base_dir, "clean_outcomes")[1]


# -- event reports ---------------------------------------------------------------


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.outcome_events(outcome_records(spark, base_dir))


def _validated(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.validate_outcomes(outcome_records(spark, base_dir))


def adoption_rate_by_age_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adoption rate per animal type and age band at outcome."""
    return event_reports.adoption_rate_by_age_group(_events(spark, base_dir))


def age_at_outcome_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact age quantiles per animal and outcome type."""
    return event_reports.age_at_outcome_by_type(_events(spark, base_dir))


def birth_cohort_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcomes per birth-year cohort and animal type."""
    return event_reports.birth_cohort_outcomes(_events(spark, base_dir))


def breed_outcome_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome mix per primary breed."""
    return event_reports.breed_outcome_rates(_events(spark, base_dir))


def color_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per primary coat colour and animal type."""
    return event_reports.color_breakdown(_events(spark, base_dir))


def euthanasia_rate_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly euthanasia rate with a trailing twelve-month rate."""
    return event_reports.euthanasia_rate_trend(_events(spark, base_dir))


def intact_at_outcome_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of outcomes of still-intact animals per type and year."""
    return event_reports.intact_at_outcome_rate(_events(spark, base_dir))


def sex_outcome_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproductive status and gender against outcome type."""
    return event_reports.sex_outcome_crosstab(_events(spark, base_dir))


def outcomes_per_animal_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many animals have one, two, three or more events."""
    return event_reports.outcomes_per_animal_histogram(_events(spark, base_dir))


def outcome_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and animals for every combination of year, month, animal type and outcome type, with all subtotals."""
    return cube.outcome_cube(_events(spark, base_dir))


def conflicting_animal_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Animal ids whose rows disagree on type, birth date or breed."""
    return event_reports.conflicting_animal_attributes(_clean(spark, base_dir))


def animal_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current record per animal."""
    return event_reports.animal_master(_events(spark, base_dir))


def latest_outcome_per_animal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each animal's latest outcome time and types."""
    return event_reports.latest_outcome_per_animal(_events(spark, base_dir))


def outcome_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered outcome types of animals with two or more events."""
    return event_reports.outcome_sequences(_events(spark, base_dir))


def time_between_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transitions between consecutive outcomes and their gaps."""
    return event_reports.time_between_outcomes(_events(spark, base_dir))


def return_after_adoption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of adoptions followed by another outcome within 180 days."""
    return event_reports.return_after_adoption(_events(spark, base_dir))


def name_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most common names per animal type."""
    return event_reports.name_popularity(_validated(spark, base_dir))


def birth_after_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose birth date falls after the outcome date."""
    return event_reports.birth_after_outcome(_clean(spark, base_dir))


def age_text_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age text checked against the birth and outcome dates."""
    return event_reports.age_text_consistency(_validated(spark, base_dir))


def monthyear_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-year text checked against the outcome time."""
    return event_reports.monthyear_mismatch(_clean(spark, base_dir))


def approx_distinct_animals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct animals per type and year."""
    return event_reports.approx_distinct_animals(_clean(spark, base_dir))


def approx_age_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate age quantiles per animal type."""
    return event_reports.approx_age_quantiles(_events(spark, base_dir))


def approx_top_breeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Breeds holding at least one percent of rows."""
    return event_reports.approx_top_breeds(outcome_records(spark, base_dir))


# -- data quality of the raw exports ------------------------------------------------------


def missing_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls and missing-value tokens per raw column."""
    return quality.missing_value_profile(outcome_records(spark, base_dir))


def exact_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines that occur more than once."""
    return quality.exact_duplicate_rows(outcome_records(spark, base_dir))


def rejected_rows_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rows per reason."""
    return quality.rejected_rows_by_reason(outcome_records(spark, base_dir))


def late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows sitting in a file later than their outcome month."""
    return quality.late_rows(outcome_records(spark, base_dir))


def export_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load-monitoring summary per export file."""
    return quality.export_file_summary(outcome_records(spark, base_dir))


# -- daily snapshots and star B -----------------------------------------------------

# Snapshot day and page used when these reports run without parameters.
DEFAULT_SNAPSHOT_DATE = date(2026, 12, 4)
DEFAULT_RUN_DATE = date(2026, 12, 6)


def snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records added, removed, changed or ambiguous between consecutive snapshots."""
    return snapshots.snapshot_diff(outcome_snapshots(spark, base_dir))


def field_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which fields change between consecutive snapshots."""
    return snapshots.field_change_counts(outcome_snapshots(spark, base_dir))


def record_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records first appearing after the first snapshot, with their lateness."""
    return snapshots.record_first_seen(outcome_snapshots(spark, base_dir))


def snapshot_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated lines per landed snapshot."""
    return snapshots.snapshot_duplicate_lines(outcome_snapshots(spark, base_dir))


def animal_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history of records across snapshots."""
    return snapshots.animal_history_scd2(outcome_snapshots(spark, base_dir))


def snapshot_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every landed snapshot day by day, then the last day again (a no-op); the archive's runs."""
    root, snaps = run_dir(spark, "snapshot_archive"), outcome_snapshots(spark, base_dir)
    days = sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect())
    for day in [*days, *days[-1:]]:
        archive.archive_day(spark, snaps.where(F.col("snapshot_date") == F.lit(day)), root, day)
    return archive.archived_runs(spark, root)


def ordered_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second page (offset 1000, limit 1000) of feed-000's snapshot of 2026-12-04."""
    return snapshots.ordered_page(outcome_snapshots(spark, base_dir), "feed-000", DEFAULT_SNAPSHOT_DATE, 1000, 1000)


def snapshot_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild and publish star B for 2026-12-04; return its resolved fact rows."""
    root = run_dir(spark, "snapshot_refresh")
    rows = outcome_snapshots(spark, base_dir).where(F.col("snapshot_date") == F.lit(DEFAULT_SNAPSHOT_DATE))
    star_b.refresh_star_b(spark, rows, root)
    tables = {t: read_current(spark, root, t) for t in star_b.STAR_B_TABLES}
    return star_b.resolved_facts(tables)


def snapshot_monthly_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star B facts of 2026-12-04 per recorded year, month and outcome type."""
    rows = outcome_snapshots(spark, base_dir).where(F.col("snapshot_date") == F.lit(DEFAULT_SNAPSHOT_DATE))
    return star_b.monthly_outcomes(star_b.validate_snapshot_rows(rows))


def snapshot_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract every landed day's API pages into a dated CSV snapshot; return the snapshot rows."""
    root = run_dir(spark, "snapshot_extract")
    api.extract_snapshot(spark, api_pages(spark, base_dir), f"{root}/snapshots", f"{root}/quarantine")
    return api.read_snapshot_csv(spark, f"{root}/snapshots")


def _parsed_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return api.store_fetches(api_pages(spark, base_dir), run_dir(spark, "parsed_fetches"))


def feed_fetch_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health of each feed's daily API scan."""
    return api.feed_fetch_health(_parsed_fetches(spark, base_dir))


def page_edge_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records served twice across a page boundary."""
    return api.page_edge_repeats(_parsed_fetches(spark, base_dir))


# -- loading star A ----------------------------------------------------------------------------


def warehouse_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the exports and load them into an empty star A in a fresh folder; the resolved fact rows."""
    root, accepted = _write_clean(spark, base_dir, "warehouse_load")
    return warehouse_jobs.warehouse_load(spark, accepted, f"{root}/star", stored=True)


def star_integrity_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load star A into a fresh folder and run its nine integrity checks."""
    root, accepted = _write_clean(spark, base_dir, "star_integrity_checks")
    warehouse_jobs.load_star_a(spark, accepted, f"{root}/star", stored=True)
    return warehouse_jobs.star_integrity_checks(spark, f"{root}/star")


def warehouse_incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append all exports to a new star A in file-ordered batches, then rerun (a no-op); the resolved facts."""
    root = run_dir(spark, "warehouse_incremental_load")
    raw = outcome_records(spark, base_dir)
    warehouse_jobs.incremental_load(spark, raw, root, warehouse_jobs.FILES_PER_BATCH)
    warehouse_jobs.incremental_load(spark, raw, root, warehouse_jobs.FILES_PER_BATCH)
    return warehouse_jobs.incremental_facts(spark, root)


def stored_star_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load and store star A, then answer the five standard reports from its stored tables alone."""
    root, accepted = _write_clean(spark, base_dir, "stored_star_reports")
    star_a.load_star_a(spark, accepted, f"{root}/star", stored=True)
    return warehouse_reports.stored_star_reports(star_a.read_star_a(spark, f"{root}/star"), DEFAULT_AS_OF)


def stored_report_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load and store star A, then answer and store all further reports from its stored tables alone; their lines."""
    root, accepted = _write_clean(spark, base_dir, "stored_report_book")
    star_a.load_star_a(spark, accepted, f"{root}/star", stored=True)
    return report_book.write_report_book(spark, star_a.read_star_a(spark, f"{root}/star"), f"{root}/reports", DEFAULT_AS_OF)


def appended_star_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the export files up to ``FIRST_DELIVERY``, then the later ones; the five standard reports after each delivery."""
    root, raw = run_dir(spark, "appended_star_reports"), outcome_records(spark, base_dir)
    year = F.regexp_extract("source_file", r"outcomes_(\d{4})_\d\d\.csv$", 1).cast("int")
    for loaded_to, files in ((FIRST_DELIVERY, year <= FIRST_DELIVERY), (FIRST_DELIVERY + 1, year > FIRST_DELIVERY)):
        warehouse_jobs.incremental_load(spark, raw.where(files), root)
        lines = warehouse_reports.stored_star_reports(warehouse_jobs.read_appended_star(spark, root), DEFAULT_AS_OF)
        lines.write.parquet(f"{root}/reports/loaded_to={loaded_to}")
    return spark.read.parquet(f"{root}/reports").select("loaded_to", "report", "item", "total", "percentage")


def outcome_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected outcomes per animal type for the twelve months from ``FORECAST_START`` on."""
    return forecast.outcome_forecast(_events(spark, base_dir), FORECAST_START)


def probable_same_animal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Animal ids that probably belong to the same animal, grouped transitively."""
    return event_reports.probable_same_animal(_validated(spark, base_dir))


def outcome_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted outcome types of events from 2024 on, trained on earlier years."""
    return prediction.outcome_prediction(_events(spark, base_dir))


def jdbc_publisher(spark: SparkSession):
    """A publish step for ``daily_refresh`` when ``spark.shelterstar.jdbc.url`` is set, else ``None``.

    ``spark.shelterstar.jdbc.user``, ``.password`` and ``.driver`` are passed on
    as connection properties when present.
    """
    url = spark.conf.get("spark.shelterstar.jdbc.url", None)
    if not url:
        return None
    props = {}
    for name in ("user", "password", "driver"):
        value = spark.conf.get(f"spark.shelterstar.jdbc.{name}", None)
        if value:
            props[name] = value

    def publish(tables: dict[str, DataFrame]):
        return jdbc.publish_jdbc(spark, tables, url, props).collect()

    return publish


def outcome_prediction_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall of the outcome predictor per outcome type, and its overall accuracy."""
    return prediction.evaluate_predictions(prediction.outcome_prediction(_events(spark, base_dir)))


def daily_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily job for 2026-12-06, run twice (a rerun must not change anything); the resolved facts.

    Publishes to the database named by ``spark.shelterstar.jdbc.url`` when it is set.
    """
    root = run_dir(spark, "daily_refresh")
    pages = api_pages(spark, base_dir)
    publish = jdbc_publisher(spark)
    star_b_jobs.daily_refresh(spark, pages, root, DEFAULT_RUN_DATE, publish)
    facts, _ = star_b_jobs.daily_refresh(spark, pages, root, DEFAULT_RUN_DATE, publish)
    return facts


def snapshot_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star B for every landed snapshot date, then a rerun that skips them all; rows per date and table."""
    root = run_dir(spark, "snapshot_backfill")
    snaps = outcome_snapshots(spark, base_dir)
    star_b_jobs.snapshot_backfill(spark, snaps, root)
    return star_b_jobs.snapshot_backfill(spark, snaps, root)


def incremental_star_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star B kept current by merging each snapshot date in order; fact rows with their first-loaded date."""
    root = run_dir(spark, "incremental_star_merge")
    snaps = outcome_snapshots(spark, base_dir)
    star_b_jobs.incremental_star_merge(spark, snaps, root)
    return star_b_jobs.incremental_star_merge(spark, snaps, root)
