"""Twelve export rows built to hit each edge of the load and the core warehouse reports.

The rows are made up for the test. Reporting date 2024-01-15.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelterstar.plans import cleaning, star_a, warehouse_jobs
from shelterstar.plans import warehouse_reports as wr
from shelterstar.sources.tables import EXPORT_COLUMNS

# animal_id, name, datetime, monthyear, date_of_birth, outcome_type, outcome_subtype,
# animal_type, sex_upon_outcome, age_upon_outcome, breed, color
ROWS = [
    ("A01", "Miso", "07/04/2023 05:30:00 PM", "Jul 2023", "05/01/2023", "Adoption", "Foster", "Cat", "Spayed Female", "2 months", "Shorthair", "Black"),
    ("A01", "Miso", "09/10/2023 09:00:00 AM", "Sep 2023", "05/01/2023", "Adoption", "", "Cat", "Spayed Female", "4 months", "Shorthair", "Black"),
    ("A02", "", "07/04/2023 05:30:00 PM", "Jul 2023", "01/16/2023", "Transfer", "Partner", "Cat", "Unknown", "5 months", "Siamese", "Cream"),
    ("A03", "Pip", "07/20/2022 12:00:00 PM", "Jul 2022", "01/15/2014", "Adoption", "", "Cat", "Neutered Male", "8 years", "Manx", "Grey"),
    ("A04", "Olive", "03/01/2023 12:15:00 AM", "Mar 2023", "01/14/2014", "Return to Owner", "", "Cat", "Intact Female", "9 years", "Persian", "White"),
    ("A05", "N/A", "03/02/2023 10:00:00 AM", "Mar 2023", "", "Transfer", "Partner", "Cat", "NULL", "", "Shorthair", "Tabby"),
    ("A06", "Rex", "04/05/2023 02:00:00 PM", "Apr 2023", "06/01/2020", "", "", "Dog", "Intact Male", "2 years", "Boxer", "Brown"),
    ("A07", "Bo", "05/06/2023 11:00:00 AM", "May 2023", "02/29/2020", "Adoption", "", "Dog", "Neutered Male", "3 years", "Beagle", "Tan"),
    ("A07", "Bo", "05/06/2023 11:00:00 AM", "May 2023", "02/29/2020", "Adoption", "", "Dog", "Neutered Male", "3 years", "Beagle", "Tan"),
    ("A08", 'Kiwi "K", Jr', "06/07/2023 08:00:00 AM", "Jun 2023", "06/07/2022", "Died", "In Kennel", "Bird", "Unknown", "1 year", "Parakeet", "Green/Yellow"),
    ("A09", "Fig", "08/08/2023 04:45:00 PM", "Aug 2023", "01/17/2023", "Adoption", "Foster", "Cat", "Intact Male", "6 months", "Shorthair", "Orange"),
    ("A10", "Juno", "09/11/2023 01:00:00 PM", "Sep 2023", "01/15/2023", "Transfer", "Partner", "Cat", "Spayed Female", "7 months", "Bengal", "Spotted"),
]
AS_OF = date(2024, 1, 15)


@pytest.fixture(scope="module")
def clean(spark):
    raw = spark.createDataFrame(ROWS, list(EXPORT_COLUMNS)).withColumn("source_file", F.lit("site00/outcomes_2023_09.csv"))
    return cleaning.clean_outcomes(raw).cache()


def test_every_row_is_accepted_and_typed(clean):
    rows = {(r.animal_id, r.timestmp.isoformat()): r for r in clean.collect()}
    assert clean.count() == 12
    a02 = rows[("A02", "2023-07-04T17:30:00")]
    assert a02.animal_name == "Name_less" and a02.reprod == "Unknown" and a02.gender is None
    a05 = rows[("A05", "2023-03-02T10:00:00")]
    assert a05.animal_name == "Name_less" and a05.dob is None and a05.reprod is None
    assert rows[("A04", "2023-03-01T00:15:00")].timestmp.hour == 0
    assert rows[("A03", "2022-07-20T12:00:00")].timestmp.hour == 12
    assert rows[("A07", "2023-05-06T11:00:00")].dob == date(2020, 2, 29)
    assert rows[("A08", "2023-06-07T08:00:00")].animal_name == 'Kiwi "K", Jr'


def test_load_row_counts(spark, clean, tmp_path):
    counts = star_a.load_star_a(spark, clean, str(tmp_path / "star"))
    assert counts == {
        "temp_table": 12,
        "animal_dim_info": 12,
        "outcome_dim": 6,
        "timing_dim": 8,
        "outcome_fact": 13,
        "staging_without_fact": 1,
    }
    facts = star_a.resolved_facts(star_a.read_star_a(spark, str(tmp_path / "star")))
    assert facts.count() == 13 and facts.select("outcomesfact_key").distinct().count() == 13
    assert facts.where("animal_id = 'A07'").count() == 4
    summary = {r["check"]: r["violations"] for r in warehouse_jobs.star_integrity_checks(spark, str(tmp_path / "star")).collect()}
    assert summary.pop("animal_dim_info natural key") == 2
    assert set(summary.values()) == {0} and len(summary) == 8


def test_animals_by_type(clean):
    assert {tuple(r) for r in wr.animals_by_type(clean).collect()} == {("Bird", 1), ("Cat", 7), ("Dog", 2)}


def test_multi_outcome_animals(clean):
    assert wr.multi_outcome_animals(clean).first()[0] == 2


def test_top_months_in_order(clean):
    assert [tuple(r) for r in wr.top_months(clean).collect()] == [
        ("May", 4), ("Jul", 3), ("Mar", 2), ("Sep", 2), ("Aug", 1)
    ]


def test_cat_age_distribution(clean):
    got = {r.catage: (r.total_cats, r.percentage) for r in wr.cat_age_distribution(clean, AS_OF).collect()}
    assert got == {"Adult": (3, 42.86), "Kitten": (2, 28.57), "Senior": (2, 28.57)}


def test_cumulative_timestamps(clean):
    totals = [r.cumulative_total for r in wr.cumulative_timestamps(clean).collect()]
    assert totals == list(range(1, 10))


def test_cumulative_outcomes(clean):
    totals = [r.cumulative_total for r in wr.cumulative_outcomes(clean).collect()]
    assert totals == [1, 2, 3, 7, 8, 10, 11, 12, 13]


def test_loaded_tables_match_declared_schemas(spark, clean, tmp_path):
    from shelterstar.schemas import STAR_A_SCHEMAS, reset_table

    root = str(tmp_path / "typed")
    star_a.load_star_a(spark, clean, root)
    star = star_a.read_star_a(spark, root)
    for name, schema in STAR_A_SCHEMAS.items():
        written = getattr(star, name).schema
        assert [(f.name, f.dataType) for f in written] == [(f.name, f.dataType) for f in schema]
    empty = reset_table(spark, "outcome_dim", f"{root}/empty_outcome_dim")
    assert empty.count() == 0 and empty.columns == ["outcome_dim_key", "outcome_type", "outcome_subtype"]
