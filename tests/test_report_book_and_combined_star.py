"""Reports kept as tables beside a stored star, and one star from two sources (made-up rows)."""

from collections import Counter
from datetime import date, datetime

from shelterstar import entrypoints as ep
from shelterstar.plans import combined_star, report_book, star_a, star_b
from shelterstar.sources.tables import EXPORT_COLUMNS, RECORD_FIELDS, outcome_snapshots


def _text(value):
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}.{value.microsecond // 1000:03d}"
    return None if value is None else str(value)


def test_book_holds_every_report_as_its_own_query_gives_it(spark, odd):
    lines = ep.stored_report_book(spark, odd).collect()
    names = {*report_book.FACT_REPORTS, *report_book.EVENT_REPORTS, "age_group_distribution", "name_popularity"}
    assert {r.report for r in lines} == names and len(names) == 22
    for name in sorted(names):
        report = getattr(ep, name)(spark, odd)
        kept = [c for c, kind in report.dtypes if kind != "double"]
        expected = Counter(tuple(_text(row[c]) for c in kept) for row in report.collect())
        assert Counter(tuple(r.line) for r in lines if r.report == name) == expected, name


def test_fact_reports_share_weighted_facts(spark, odd):
    clean = ep._clean(spark, odd)
    weighted = star_a.weighted_facts(clean, *star_a.FACT_JOIN_COLUMNS, "outcome_subtype").localCheckpoint()
    for name in ("outcome_subtype_shares", "monthly_type_pivot"):
        report = report_book.FACT_REPORTS[name]
        assert Counter(map(tuple, report(weighted).collect())) == Counter(map(tuple, report(clean).collect())), name


def _export(animal, day, outcome, subtype, breed="Manx"):
    return (animal, "Rex", f"{day} 05:30:00 PM", "Jan 2020", "05/01/2019", outcome, subtype, "Cat", "Neutered Male", "3 years", breed, "Grey", "a.csv")


def _served(animal, day, outcome, breed="Bombay"):
    return ("feed-000", date(2024, 1, 9), animal, None, f"{day}T17:30:00.000", None, None, outcome, "Cat", "Intact Female", None, breed, "Black")


def test_an_outcome_in_both_sources_counts_once(spark, tmp_path):
    exports = [
        _export("A1", "03/04/2023", "Adoption", "Foster"),
        _export("A1", "03/04/2023", "Adoption", None, "Persian"),
        _export("A2", "03/04/2023", "Transfer", "Partner"),
        _export("A2", "03/04/2023", "Transfer", "Snr"),
        _export("A3", "12/31/2022", "Adoption", None),
        _export("A3", "12/31/2022", "Adoption", None),
        _export(None, "12/31/2022", "Adoption", None),
        _export("A5", "99/99/2022", "Adoption", None),
    ]
    api = [_served("A1", "2023-03-04", "Adoption"), _served("A2", "2023-03-04", "Transfer"), _served("A4", "2023-03-05", None), _served("A6", "soon", None)]
    records = spark.createDataFrame(exports, ", ".join(f"{c} string" for c in [*EXPORT_COLUMNS, "source_file"]))
    snapshot = spark.createDataFrame(api, "feed string, snapshot_date date, " + ", ".join(f"{c} string" for c in RECORD_FIELDS))
    root = str(tmp_path / "star")
    facts = combined_star.load_combined_star(spark, records, snapshot, root)
    got = {(r.source, r.animal_id, r.breed, r.outcome_type, r.outcome_subtype, r.monthh, r.yearr) for r in facts.collect()}
    assert facts.count() == 4 and got == {
        ("api", "A1", "Bombay", "Adoption", "Foster", "Mar", 2023),
        ("api", "A2", "Bombay", "Transfer", "Not_Available", "Mar", 2023),
        ("api", "A4", "Bombay", None, "Not_Available", "Mar", 2023),
        ("exports", "A3", "Manx", "Adoption", "Not_Available", "Dec", 2022),
    }
    rejected = spark.read.parquet(f"{root}/quarantine").collect()
    assert {(r.source, r.animal_id, *r.reasons) for r in rejected} == {("exports", "A5", "datetime"), ("api", "A6", "datetime")}


def test_rows_of_both_sources_are_exchanged_once(spark, odd):
    served = star_b.validate_snapshot_rows(outcome_snapshots(spark, odd))
    plan = combined_star.combine_sources(ep._clean(spark, odd), served)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
