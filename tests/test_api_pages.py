"""Paging rules of the API extraction on small made-up page fetches."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterstar.plans import api_pages as api
from shelterstar.sources.dated_store import read_days

SCHEMA = (
    "fetch_id bigint, feed string, snapshot_date date, page_offset bigint, page_limit int, "
    "order_by string, fetched_at timestamp, http_status int, body string"
)
DAY = date(2026, 12, 5)


def _record(i):
    # made-up record; "intake_note" is an extra key that must be dropped
    return {"animal_id": f"A{i:09d}", "datetime": "2023-07-04T17:30:00.000", "outcome_subtype": "Foster", "intake_note": "x"}


def _pages(spark, available, limit=2, bound=5, extra=()):
    rows, fid = [], 0
    for offset in range(0, bound, limit):
        page = [_record(i) for i in range(offset, min(offset + limit, available))]
        fid += 1
        rows.append((fid, "feed-000", DAY, offset, limit, "animal_id", datetime(2026, 12, 5, 13, 0, fid), 200, json.dumps(page)))
    rows += list(extra)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("available,expected", [(0, 0), (3, 3), (9, 6)])
def test_paging_cases(spark, available, expected):
    out = api.snapshot_extract(_pages(spark, available), offset_bound=5)
    assert out.count() == expected
    assert out.columns == ["feed", "snapshot_date"] + list(api.RECORD_FIELDS)


def test_absent_keys_are_null_and_extra_keys_dropped(spark):
    out = api.snapshot_extract(_pages(spark, 3), offset_bound=5).collect()
    assert all(r.name is None and r.animal_id.startswith("A") for r in out)


def test_latest_good_fetch_wins_and_bad_fetches_are_quarantined(spark):
    retry = [
        # a failed fetch and a truncated body, made up for the test, both retried earlier
        (90, "feed-000", DAY, 0, 2, "animal_id", datetime(2026, 12, 5, 12, 0, 0), 502, "<html>bad gateway</html>"),
        (91, "feed-000", DAY, 0, 2, "animal_id", datetime(2026, 12, 5, 12, 0, 1), 200, '[{"animal_id": "A1"'),
    ]
    pages = _pages(spark, 3, extra=retry)
    rows, quarantine, status = api.snapshot_rows(pages, offset_bound=5)
    assert rows.count() == 3
    assert sorted(r.reason for r in quarantine.collect()) == ["http_status", "malformed"]
    health = api.feed_fetch_health(pages, offset_bound=5).first()
    assert (health.fetches, health.failed, health.malformed, health.repeated, health.pages, health.records, health.complete) == (
        5, 1, 1, 0, 3, 3, True
    )


def test_missing_page_fails_only_that_scan(spark):
    pages = _pages(spark, 3).where("page_offset <> 2")
    assert api.snapshot_extract(pages, offset_bound=5).count() == 0
    assert api.feed_fetch_health(pages, offset_bound=5).first().complete is False


def test_snapshot_csv_round_trip_is_exact(spark, odd, tmp_path):
    from shelterstar.sources.tables import api_pages

    pages = api_pages(spark, odd)
    root = str(tmp_path / "snap")
    api.extract_snapshot(spark, pages, root + "/snapshots", root + "/quarantine")
    written = api.read_snapshot_csv(spark, root + "/snapshots")
    expected = api.snapshot_extract(pages)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    quarantined = read_days(spark, root + "/quarantine", T.StructType.fromDDL("fetch_id bigint, snapshot_date date"))
    assert quarantined.count() == pages.where("http_status <> 200").count() + (
        api.classify_fetches(pages).where("reason = 'malformed'").count()
    )


def test_a_rerun_replaces_only_its_day_even_by_nothing(spark, tmp_path):
    root, other = str(tmp_path / "out"), date(2026, 12, 6)
    both = _pages(spark, 3).unionByName(_pages(spark, 3).withColumn("snapshot_date", F.lit(other)))
    extract = lambda pages, day=None: api.extract_snapshot(spark, pages, f"{root}/snapshots", f"{root}/quarantine", day, offset_bound=5)
    assert {r.snapshot_date: r.records for r in extract(both).collect()} == {DAY: 3, other: 3}
    before = api.read_snapshot_csv(spark, f"{root}/snapshots")
    assert extract(_pages(spark, 0), DAY).count() == 0
    assert [r.snapshot_date for r in api.read_snapshot_csv(spark, f"{root}/snapshots").select("snapshot_date").distinct().collect()] == [other]
    assert api.read_snapshot_csv(spark, f"{root}/snapshots", [DAY]).count() == 0
    assert before.count() == 6  # a reader that began before the rerun still sees whole days


def test_stored_fetches_are_parsed_once(spark, tmp_path):
    stored = api.store_fetches(_pages(spark, 3), str(tmp_path / "parsed"))
    for frame in (api.snapshot_extract(stored, offset_bound=5), api.feed_fetch_health(stored, offset_bound=5), api.page_edge_repeats(stored, offset_bound=5)):
        assert "from_json" not in frame._jdf.queryExecution().optimizedPlan().toString()
    assert api.snapshot_extract(stored, offset_bound=5).count() == 3
    health = api.feed_fetch_health(stored, offset_bound=5)
    assert "objects:array" not in health._jdf.queryExecution().executedPlan().toString()  # counts alone need no records
