"""A star that grows by appended export files: keys, commits, parts of files and reports (made-up rows)."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelterstar import entrypoints
from shelterstar.operators.keys import with_stored_keys
from shelterstar.plans import cleaning, publish, warehouse_jobs, warehouse_reports
from shelterstar.sources.tables import EXPORT_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in [*EXPORT_COLUMNS, "source_file"])


def _row(animal, month, file):
    day = f"{month:02d}/04/2023 05:30:00 PM"
    return (animal, "Rex", day, date(2023, month, 1).strftime("%b %Y"), "05/01/2020", "Adoption", None, "Cat", "Neutered Male", "3 years", "Manx", "Grey", file)


@pytest.fixture
def exported(spark):
    rows = [_row("A1", 1, "a.csv"), _row("A1", 1, "a.csv"), _row("A2", 2, "b.csv"), _row("A1", 1, "b.csv"), _row("A3", 3, "c.csv")]
    return spark.createDataFrame(rows, SCHEMA)


def test_stored_rows_are_numbered_without_a_sort(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(1_000).repartition(7).withColumn("even", F.col("id") % 2 == 0).write.partitionBy("even").parquet(path)
    keyed = with_stored_keys(spark.read.parquet(path).where("even = 'true'").select(F.col("id").alias("value")), "key", start=11)
    assert sorted(r.key for r in keyed.collect()) == list(range(11, 511)) and keyed.columns == ["key", "value"]
    assert {r.value % 2 for r in keyed.collect()} == {0}
    plan = keyed._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
    assert "Sort" not in plan and "Exchange" not in plan


def test_each_file_is_committed_on_its_own_and_a_stop_repeats_none(spark, tmp_path, exported, monkeypatch):
    root, real, seen = str(tmp_path / "star"), warehouse_jobs.append_to_log, []

    def stop_after_one(spark, folder, number, line):
        if seen:
            raise KeyboardInterrupt  # the run is stopped on purpose between two commits
        seen.append(number)
        real(spark, folder, number, line)

    monkeypatch.setattr(warehouse_jobs, "append_to_log", stop_after_one)
    with pytest.raises(KeyboardInterrupt):
        warehouse_jobs.incremental_load(spark, exported, root)
    assert {r.source_file for r in warehouse_jobs.incremental_facts(spark, root).collect()} == {"a.csv"}
    assert warehouse_jobs.read_committed(spark, root, "timing_dim").count() == 1
    monkeypatch.setattr(warehouse_jobs, "append_to_log", real)
    assert {r.source_file for r in warehouse_jobs.incremental_load(spark, exported, root).collect()} == {"b.csv", "c.csv"}
    facts = warehouse_jobs.incremental_facts(spark, root).collect()
    assert len(facts) == 7 and len({f.outcomesfact_key for f in facts}) == 7  # 2 * 2 pairs in a.csv


def test_of_two_loads_at_once_only_one_commits_a_file(spark, tmp_path, exported, monkeypatch):
    root, real, late = str(tmp_path / "star"), warehouse_jobs._check_references, [True]

    def other_load_first(*args):
        if late.pop() if late else False:
            warehouse_jobs.incremental_load(spark, exported.where("source_file = 'a.csv'"), root)
        real(*args)

    monkeypatch.setattr(warehouse_jobs, "_check_references", other_load_first)
    warehouse_jobs.incremental_load(spark, exported, root)
    ledger = warehouse_jobs.read_ledger(spark, root).collect()
    assert sorted(r.source_file for r in ledger) == ["a.csv", "b.csv", "c.csv"]
    facts = warehouse_jobs.incremental_facts(spark, root).collect()
    assert len(facts) == 7 and len({f.outcomesfact_key for f in facts}) == 7


def test_log_entries_are_never_overwritten(spark, tmp_path):
    folder = str(tmp_path / "log")
    publish.append_to_log(spark, folder, 1, "first")
    with pytest.raises(publish.CommitConflict):
        publish.append_to_log(spark, folder, 1, "second")
    assert [r.value for r in spark.read.text(folder).collect()] == ["first"]


def test_reports_on_a_growing_star_pair_rows_within_their_file(spark, tmp_path, exported):
    root = str(tmp_path / "star")

    def report():
        lines = warehouse_reports.stored_star_reports(warehouse_jobs.read_appended_star(spark, root), date(2026, 12, 31)).collect()
        return {(r.report, r.item): r.total for r in lines}

    warehouse_jobs.incremental_load(spark, exported.where("source_file = 'a.csv'"), root)
    first = report()
    assert first["top_months", "Jan"] == 4 and first["animals_by_type", "Cat"] == 1
    warehouse_jobs.incremental_load(spark, exported, root)
    second = report()
    assert (second["top_months", "Jan"], second["top_months", "Feb"], second["animals_by_type", "Cat"]) == (5, 1, 3)
    assert second["multi_outcome_animals", None] == 1
    warehouse_jobs.incremental_load(spark, exported, root)
    assert report() == second


def test_registered_reports_tell_deliveries_apart(spark, odd):
    found = {(r.loaded_to, r.report, r.item): r.total for r in entrypoints.appended_star_reports(spark, odd).collect()}
    files = entrypoints.outcome_records(spark, odd)
    for year in (2025, 2026):
        rows = cleaning.clean_outcomes(files.where(F.regexp_extract("source_file", r"_(\d{4})_", 1) <= str(year)))
        expected = warehouse_reports.animals_by_type(rows).collect()
        assert {(year, "animals_by_type", r.animal_type): r.number_of_animals for r in expected}.items() <= found.items()
        stamps = rows.where("timestmp is not null").select("timestmp").distinct().count()
        assert max(n for (y, report, _), n in found.items() if (y, report) == (year, "cumulative_timestamps")) <= stamps
    assert found[2026, "animals_by_type", "Dog"] > found[2025, "animals_by_type", "Dog"]


def test_many_small_export_files_share_the_jobs_that_write_them(spark, tmp_path):
    rows = spark.createDataFrame([_row("A1", 1, f"{n:03d}.csv") for n in range(70)], SCHEMA)
    warehouse_jobs.incremental_load(spark, rows, str(tmp_path / "star"), warehouse_jobs.FILES_PER_BATCH)
    ledger = warehouse_jobs.read_ledger(spark, str(tmp_path / "star")).collect()
    assert len(ledger) == 70 and len({r.batch for r in ledger}) == 1


def test_committed_rows_are_read_without_a_shuffle(spark, tmp_path, exported):
    warehouse_jobs.incremental_load(spark, exported, str(tmp_path / "star"))
    plan = warehouse_jobs.read_appended_star(spark, str(tmp_path / "star")).temp_table._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
