"""Validation rules, failure cases and the approximate reports' error bounds."""

import pytest
from pyspark.sql import functions as F

from shelterstar import entrypoints as ep
from shelterstar.plans import cleaning, event_reports
from shelterstar.sources.tables import EXPORT_COLUMNS


def _raw(spark, **overrides):
    # one made-up export row; keyword arguments replace fields
    row = {
        "animal_id": "A1", "name": "Rex", "datetime": "07/04/2023 05:30:00 PM", "monthyear": "Jul 2023",
        "date_of_birth": "05/01/2020", "outcome_type": "Adoption", "outcome_subtype": None,
        "animal_type": "Dog", "sex_upon_outcome": "Neutered Male", "age_upon_outcome": "3 years",
        "breed": "Boxer", "color": "Brown",
    }
    row.update(overrides)
    return spark.createDataFrame([tuple(row[c] for c in EXPORT_COLUMNS)], ", ".join(f"{c} string" for c in EXPORT_COLUMNS)).withColumn(
        "source_file", F.lit("site00/outcomes_2023_07.csv")
    )


@pytest.mark.parametrize(
    "field,value,reason",
    [
        ("datetime", "02/30/2023 05:30:00 PM", "datetime"),
        ("datetime", "13/45/2019 10:00:00 AM", "datetime"),
        ("datetime", "07/04/2023 00:30:00 AM", "datetime"),
        ("datetime", "2019-02-30 08:00", "datetime"),
        ("datetime", "yesterday", "datetime"),
        ("date_of_birth", "0000-00-00", "date_of_birth"),
        ("date_of_birth", "12-31-2019", "date_of_birth"),
        ("date_of_birth", "unknown", "date_of_birth"),
        ("monthyear", "Jul  2023", "monthyear"),
        ("monthyear", "Jul 20x3", "monthyear"),
        ("sex_upon_outcome", "Intact  Male", "sex_upon_outcome"),
        ("sex_upon_outcome", "Spayed Female ", "sex_upon_outcome"),
    ],
)
def test_rejections(spark, field, value, reason):
    v = cleaning.validate_outcomes(_raw(spark, **{field: value})).first()
    assert v.reasons == [reason]


@pytest.mark.parametrize(
    "field,value,column,expected",
    [
        ("datetime", "1/5/2020 13:05", "timestmp", "2020-01-05T13:05:00"),
        ("datetime", "2019-03-04T17:05:00", "timestmp", "2019-03-04T17:05:00"),
        ("datetime", "2019-03-10T02:30:00.250", "timestmp", "2019-03-10T02:30:00.250000"),
        ("date_of_birth", "2019-03-04T00:00:00.000", "dob", "2019-03-04"),
        ("monthyear", "March 2021", "monthh", "March"),
        ("sex_upon_outcome", "Neutered", "gender", None),
        ("name", "NaN", "animal_name", "Name_less"),
        ("name", " nan", "animal_name", " nan"),
    ],
)
def test_accepted_values(spark, field, value, column, expected):
    row = cleaning.clean_outcomes(_raw(spark, **{field: value})).first()
    got = row[column]
    assert (got.isoformat() if hasattr(got, "isoformat") else got) == expected


def test_missing_column_fails(spark):
    with pytest.raises(ValueError, match="breed"):
        cleaning.validate_outcomes(_raw(spark).drop("breed"))


def test_empty_input_gives_empty_reports(spark):
    empty = _raw(spark).where("false")
    assert cleaning.clean_outcomes(empty).count() == 0
    assert event_reports.animal_master(cleaning.outcome_events(empty)).count() == 0


def test_approx_distinct_within_five_percent(spark, odd):
    est = {(r.animal_type, r.yearr): r.animals_estimate for r in ep.approx_distinct_animals(spark, odd).collect()}
    clean = ep.clean_outcomes(spark, odd).where("animal_id IS NOT NULL AND yearr IS NOT NULL")
    exact = {(r.animal_type, r.yearr): r.n for r in clean.groupBy("animal_type", "yearr").agg(F.count_distinct("animal_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_age_quantiles_rank_error(spark, odd):
    events = ep._events(spark, odd).where("dob IS NOT NULL AND timestmp IS NOT NULL")
    ages = events.select("animal_type", F.datediff(F.to_date("timestmp"), "dob").alias("a"))
    by_type = {}
    for r in ages.collect():
        by_type.setdefault(r.animal_type, []).append(r.a)
    for r in ep.approx_age_quantiles(spark, odd).collect():
        vals = sorted(by_type[r.animal_type])
        n = len(vals)
        assert r.events == n
        for p, v in ((0.5, r.median_age_days), (0.9, r.p90_age_days)):
            target = -(-int(p * n * 10) // 10) if p * n != int(p * n) else int(p * n)
            ranks = [i for i, x in enumerate(vals, 1) if x == v]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n + 1


def test_approx_top_breeds_threshold(spark, odd):
    raw = ep.outcome_records(spark, odd).where("breed IS NOT NULL")
    n = raw.count()
    exact = {r.breed: r.c for r in raw.groupBy("breed").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.breed: r.rows_estimate for r in ep.approx_top_breeds(spark, odd).collect()}
    assert {b for b, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[b] >= 0.009 * n and abs(got[b] - exact[b]) <= 0.001 * n for b in got)


def test_run_date_in_zone_is_session_independent(spark):
    from datetime import datetime, timezone

    from shelterstar.functions import run_date_in_zone

    instant = F.lit(datetime(2026, 12, 5, 3, 0, tzinfo=timezone.utc))  # 2026-12-04 20:00 in Denver
    original = spark.conf.get("spark.sql.session.timeZone")
    got = []
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got.append(spark.range(1).select(run_date_in_zone("America/Denver", instant)).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert got == ["2026-12-04"] * 3


def test_prediction_beats_the_animal_type_baseline(spark, odd):
    from shelterstar.plans import prediction

    events = ep._events(spark, odd)
    scored = prediction.outcome_prediction(events)
    assert scored.where("probability < 0 OR probability > 1 OR predicted_outcome IS NULL").count() == 0
    assert prediction.accuracy(scored) > prediction.baseline_accuracy(events)


def test_incremental_load_matches_per_file_counts_and_reruns_add_nothing(spark, odd, tmp_path):
    from shelterstar.oracle import duckdb_rows, normalise
    from shelterstar.plans import warehouse_jobs

    raw = ep.outcome_records(spark, odd)
    root = str(tmp_path / "inc")
    first = warehouse_jobs.incremental_load(spark, raw, root, files_per_batch=100)
    assert first.select("batch").distinct().count() == 2
    assert warehouse_jobs.incremental_load(spark, raw, root, files_per_batch=100).count() == 0
    ledger = warehouse_jobs.read_ledger(spark, root).drop("batch", "delivery", "replaced_rows", "part")
    _, want = duckdb_rows(warehouse_jobs.INCREMENTAL_LOAD_LEDGER_SQL, odd)
    assert normalise([tuple(r) for r in ledger.collect()]) == normalise(want)
    facts = warehouse_jobs.incremental_facts(spark, root)
    assert facts.count() == sum(r.fact_rows for r in ledger.collect())
    assert facts.select("outcomesfact_key").distinct().count() == facts.count()


def test_prediction_evaluation_is_consistent(spark, odd):
    from shelterstar.plans import prediction

    events = ep._events(spark, odd)
    scored = prediction.outcome_prediction(events)
    rows = {r.outcome: r for r in prediction.evaluate_predictions(scored).collect()}
    overall = rows.pop(prediction.EVALUATION_OVERALL)
    assert overall.events == overall.predicted == scored.count()
    assert overall.correct == sum(r.correct for r in rows.values())
    assert abs(overall.recall - prediction.accuracy(scored)) < 1e-12


def test_page_is_a_slice_of_the_sorted_rows(spark, odd):
    from datetime import date

    from shelterstar.plans import snapshots

    snaps = ep.outcome_snapshots(spark, odd)
    day = date(2026, 12, 4)
    page = [tuple(r) for r in snapshots.ordered_page(snaps, "feed-000", day, 700, 300).collect()]
    order = [F.col(c).asc_nulls_last() for c in snapshots.PAGE_ORDER]
    rows = snaps.where((F.col("feed") == "feed-000") & (F.col("snapshot_date") == F.lit(day))).orderBy(*order)
    expected = rows.select(*snapshots.RECORD_FIELDS).offset(700).limit(300).collect()
    assert len(page) > 0
    assert sorted(page) == [(701 + i, *r) for i, r in enumerate(expected)]


def test_probable_same_animal_links_transitively(spark):
    from shelterstar.plans import event_reports

    # made-up rows: A2 matches A1 as "Rex", and A3 matches A2 as "*Bo "; A9 stands alone
    def raw_row(animal_id, name, dob):
        return (animal_id, name, "07/04/2023 05:30:00 PM", "Jul 2023", dob, "Adoption", None, "Dog",
                "Neutered Male", "3 years", "Boxer", "Brown", "f.csv")

    rows = [
        raw_row("A1", "Rex", "05/01/2020"),
        raw_row("A2", " rex", "05/01/2020"),
        raw_row("A2", "Bo", "06/02/2019"),
        raw_row("A3", "*Bo ", "06/02/2019"),
        raw_row("A9", "Rex", "01/01/2018"),
    ]
    schema = ", ".join(f"{c} string" for c in list(EXPORT_COLUMNS) + ["source_file"])
    validated = cleaning.validate_outcomes(spark.createDataFrame(rows, schema))
    got = {r.animal_id: (r.cluster_id, r.cluster_size) for r in event_reports.probable_same_animal(validated).collect()}
    assert got == {"A1": ("A1", 3), "A2": ("A1", 3), "A3": ("A1", 3)}
