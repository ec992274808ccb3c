"""Star B jobs: refresh, daily job, backfill and incremental merge agree with each other."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelterstar.plans import api_pages as api
from shelterstar.plans import checks
from shelterstar.plans import star_b, star_b_jobs
from shelterstar.plans.publish import read_current
from shelterstar.sources.tables import api_pages, outcome_snapshots

NATURAL = ["animal_id", "animal_type", "datetime", "year_recorded", "month_recorded", "outcome_type"]


def _same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def snaps(spark, odd):
    return outcome_snapshots(spark, odd)


def _refresh_facts(rows):
    return star_b.resolved_facts(star_b.build_star_b(star_b.validate_snapshot_rows(rows)))


def test_refresh_publishes_checked_tables_and_is_repeatable(spark, snaps, tmp_path):
    day = snaps.where(F.col("snapshot_date") == F.lit(date(2026, 12, 4)))
    root = str(tmp_path / "star")
    first = star_b.refresh_star_b(spark, day, root)
    tables = {t: read_current(spark, root, t) for t in star_b.STAR_B_TABLES}
    summary = checks.run_checks(spark, star_b.star_b_checks(tables))
    assert all(r.passed for r in summary.collect())
    assert first["animaldimension"] == first["outcomesfact"] == day.count() - first["rejected"]
    second = star_b.refresh_star_b(spark, day, root)
    assert first == second
    assert _same_multiset(star_b.resolved_facts(tables), _refresh_facts(day))


def test_daily_refresh_matches_a_refresh_of_the_extracted_day(spark, odd, tmp_path):
    pages = api_pages(spark, odd)
    run = date(2026, 12, 6)
    facts, report = star_b_jobs.daily_refresh(spark, pages, str(tmp_path / "daily"), run)
    expected = _refresh_facts(api.snapshot_extract(pages, run))
    assert _same_multiset(facts.select(*NATURAL), expected.select(*NATURAL))
    again, _ = star_b_jobs.daily_refresh(spark, pages, str(tmp_path / "daily"), run)
    assert _same_multiset(again, facts)


def test_backfill_counts_match_per_date_refreshes_and_rerun_skips(spark, snaps, tmp_path):
    root = str(tmp_path / "backfill")
    report = {(r.snapshot_date, r.table_name): (r.rows, r.rejected) for r in star_b_jobs.snapshot_backfill(spark, snaps, root).collect()}
    dates = [r[0] for r in snaps.select("snapshot_date").distinct().collect()]
    for d in dates:
        day = snaps.where(F.col("snapshot_date") == F.lit(d))
        validated = star_b.validate_snapshot_rows(day)
        tables = star_b.build_star_b(validated)
        rejected = validated.where(F.size("reasons") > 0).count()
        for name, df in tables.items():
            assert report[(d, name)] == (df.count(), rejected)
    assert len(report) == 4 * len(dates)
    rerun = {(r.snapshot_date, r.table_name): (r.rows, r.rejected) for r in star_b_jobs.snapshot_backfill(spark, snaps, root).collect()}
    assert rerun == report


def test_backfill_resumes_after_a_stop_and_reports_empty_tables(spark, snaps, tmp_path, monkeypatch):
    root = str(tmp_path / "backfill")
    first, second = sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect())[:2]
    # every row of the second date is made unreadable for the test, so its tables are empty
    unreadable = F.when(F.col("snapshot_date") == F.lit(first), F.col("datetime")).otherwise("no time")
    rows = snaps.where(F.col("snapshot_date").isin(first, second)).withColumn("datetime", unreadable)
    built, refresh = [], star_b_jobs.refresh_star_b

    def stop_at_second(spark, day, folder):
        built.append(folder.rsplit("/", 1)[1])
        if len(built) == 2:
            raise RuntimeError("stopped")
        return refresh(spark, day, folder)

    monkeypatch.setattr(star_b_jobs, "refresh_star_b", stop_at_second)
    with pytest.raises(RuntimeError):
        star_b_jobs.snapshot_backfill(spark, rows, root)
    assert {r.snapshot_date for r in star_b_jobs.backfill_report(spark, root).collect()} == {first}
    report = star_b_jobs.snapshot_backfill(spark, rows, root).collect()
    assert built == [first.isoformat(), second.isoformat(), second.isoformat()]
    n = rows.where(F.col("snapshot_date") == F.lit(second)).count()
    assert len(report) == 8 and {(r.rows, r.rejected) for r in report if r.snapshot_date == second} == {(0, n)}


def test_incremental_merge_ends_equal_to_a_refresh_and_keeps_keys(spark, snaps, tmp_path):
    root = str(tmp_path / "merge")
    merged = star_b_jobs.incremental_star_merge(spark, snaps, root)
    last = max(r[0] for r in snaps.select("snapshot_date").distinct().collect())
    expected = _refresh_facts(snaps.where(F.col("snapshot_date") == F.lit(last)))
    assert _same_multiset(merged.select(*NATURAL), expected.select(*NATURAL))
    assert merged.select("outcome_id").distinct().count() == merged.count()
    first = min(r[0] for r in snaps.select("snapshot_date").distinct().collect())
    assert merged.where(F.col("first_loaded") == F.lit(first)).count() > 0
    again = star_b_jobs.incremental_star_merge(spark, snaps, root)
    assert _same_multiset(again, merged)
