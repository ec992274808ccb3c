"""The paged JSON data source against page files written by the test (made-up records)."""

import json
import os

import pytest
from pyspark.sql import functions as F

from shelterstar.plans import api_pages
from shelterstar.sources.paged_api import FIELDS, register


def _pages(folder, available, limit=2, bound=5):
    os.makedirs(folder, exist_ok=True)
    for offset in range(0, bound, limit):
        page = [
            {"animal_id": f"A{i:03d}", "datetime": "2023-07-04T17:30:00.000", "outcome_subtype": "Foster", "name": 'Kiwi "K", Jr'}
            for i in range(offset, min(offset + limit, available))
        ]
        with open(os.path.join(folder, f"page_{offset}.json"), "w", encoding="utf-8") as f:
            json.dump(page, f)
    return os.path.join(folder, "page_{offset}.json")


@pytest.mark.parametrize("available,expected", [(0, 0), (3, 3), (5, 5)])
def test_paging_cases(spark, tmp_path, available, expected):
    register(spark)
    url = _pages(str(tmp_path / "pages"), available)
    rows = spark.read.format("paged_json").option("url", url).option("limit", 2).option("offset_bound", 5).load()
    got = rows.collect()
    assert len(got) == expected
    assert rows.columns == list(FIELDS)
    assert all(r.outcome_type is None and r.name == 'Kiwi "K", Jr' for r in got)


def test_full_last_page_fails_instead_of_losing_records(spark, tmp_path):
    register(spark)
    url = _pages(str(tmp_path / "pages"), 9)
    rows = spark.read.format("paged_json").option("url", url).option("limit", 2).option("offset_bound", 5).load()
    with pytest.raises(Exception, match="last planned page"):
        rows.collect()


def test_snapshot_extract_writes_one_dated_partition(spark, tmp_path):
    url = _pages(str(tmp_path / "pages"), 3)
    root = str(tmp_path / "snapshots")
    day = api_pages.extract_api_snapshot(spark, url, root, limit=2, offset_bound=5)
    again = api_pages.extract_api_snapshot(spark, url, root, limit=2, offset_bound=5)
    snap = api_pages.read_snapshot_csv(spark, root)
    assert day == again
    assert snap.where(F.col("snapshot_date") == F.lit(day)).count() == 3
    assert snap.select("name").distinct().first().name == 'Kiwi "K", Jr'


def test_a_rerun_without_records_leaves_an_empty_day(spark, tmp_path):
    root = str(tmp_path / "snapshots")
    url = _pages(str(tmp_path / "pages"), 3)
    day = api_pages.extract_api_snapshot(spark, url, root, limit=2, offset_bound=5)
    assert api_pages.read_snapshot_csv(spark, root, [day]).count() == 3
    _pages(str(tmp_path / "pages"), 0)
    assert api_pages.extract_api_snapshot(spark, url, root, limit=2, offset_bound=5) == day
    assert api_pages.read_snapshot_csv(spark, root).count() == 0


def test_records_after_the_first_empty_answer_do_not_count(spark, tmp_path):
    url = _pages(str(tmp_path / "pages"), 40, bound=64)
    for offset in (10, 12):
        with open(url.format(offset=offset), "w", encoding="utf-8") as f:
            f.write("[]")
    for offset in range(30, 64, 2):  # 15 pages are asked for: 1, 2, 4 and 8
        os.remove(url.format(offset=offset))
    rows, counts = api_pages.fetch_all_records(spark, {"feed": url}, str(tmp_path / "out"), limit=2)
    assert counts == {"feed": 10} and sorted(r.animal_id for r in rows.collect()) == [f"A{i:03d}" for i in range(10)]


def test_all_records_are_requested_until_the_answers_are_empty(spark, tmp_path):
    span = 2 * spark.sparkContext.defaultParallelism
    url = _pages(str(tmp_path / "long"), span + 3, bound=3 * span)
    short = _pages(str(tmp_path / "short"), 1, bound=3 * span)
    rows, counts = api_pages.fetch_all_records(spark, {"long": url, "short": short}, str(tmp_path / "out"), limit=2)
    assert counts == {"long": span + 3, "short": 1}
    ids = rows.where("feed = 'long'").select("animal_id")
    assert ids.distinct().count() == span + 3


def test_a_malformed_answer_fails_the_fetch(spark, tmp_path):
    url = _pages(str(tmp_path / "pages"), 3, bound=64)
    with open(url.format(offset=2), "w", encoding="utf-8") as f:
        f.write('[{"animal_id": ')  # cut off on purpose for the test
    with pytest.raises(Exception):
        api_pages.fetch_all_records(spark, {"feed": url}, str(tmp_path / "out"), limit=2)
