"""Integrity checks on planted violations, and randomized properties of the key and running-total operators."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelterstar.operators.keys import with_dense_keys
from shelterstar.operators.running import running_total
from shelterstar.plans import checks, cleaning
from shelterstar.schemas import declared_schema


def test_checks_find_planted_violations(spark):
    # made-up dimension and fact rows with one violation of each kind
    dim = spark.createDataFrame([(1, "Adoption"), (2, "Transfer"), (2, "Died"), (None, "Missing")], "k bigint, v string")
    fact = spark.createDataFrame([(10, 1), (11, 3), (12, None)], "id bigint, k bigint")
    summary = {
        r["check"]: r["violations"]
        for r in checks.run_checks(
            spark,
            [
                checks.primary_key("dim", dim, "k"),
                checks.not_null("dim", dim, ["k"]),
                checks.foreign_key("fact", fact, "k", "dim", dim, "k"),
                checks.repeated_natural_key("dim", dim, ["k"]),
                checks.primary_key("fact", fact, "id"),
            ],
        ).collect()
    }
    assert summary == {
        "dim primary key": 3,
        "dim not null (k)": 1,
        "fact.k references dim": 1,
        "dim natural key": 2,
        "fact primary key": 0,
    }


def test_repeated_keys_are_counted_without_a_join(spark):
    # made-up keys: 2 comes three times, and one is missing
    table = spark.createDataFrame([(1,), (2,), (2,), (2,), (None,)], "k bigint")
    for check, violations in ((checks.primary_key("t", table, "k"), 4), (checks.repeated_natural_key("t", table, ["k"]), 3)):
        assert "Join" not in check.counts._jdf.queryExecution().optimizedPlan().toString()
        assert check.counts.agg(F.sum("_n")).first()[0] == check.offending.count() == violations


def test_writes_by_status_do_not_sort_whole_rows(spark):
    spark.sql("CREATE TABLE IF NOT EXISTS by_status (id bigint, status string) USING parquet PARTITIONED BY (status)")
    insert = "EXPLAIN INSERT INTO by_status SELECT id, CAST(id % 2 AS string) FROM range(4)"
    with cleaning.unsorted_partition_writes(spark):
        assert "Sort" not in spark.sql(insert).first()[0]
    assert "Sort" in spark.sql(insert).first()[0]


def test_unknown_table_name_fails():
    with pytest.raises(KeyError, match="unknown table"):
        declared_schema("outcomes")


rows = st.lists(
    st.tuples(st.integers(0, 5), st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))), min_size=0, max_size=40
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, parts=st.integers(1, 5))
def test_dense_keys_property(spark, data, parts):
    df = spark.createDataFrame(data, "x int, y string").repartition(parts)
    keyed = with_dense_keys(df, "k", buckets=3)
    got = keyed.collect()
    assert sorted(r.k for r in got) == list(range(1, len(data) + 1))
    assert sorted((r.x, r.y or "") for r in got) == sorted((x, y or "") for x, y in data)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.dictionaries(st.integers(0, 3000), st.integers(1, 9), max_size=40))
def test_running_total_property(spark, values):
    df = spark.createDataFrame(list(values.items()) or [(0, 0)], "t int, v int")
    if not values:
        df = df.where("false")
    got = {r.t: r.run for r in running_total(df, "t", "v", "run", buckets=4).collect()}
    total, want = 0, {}
    for t in sorted(values):
        total += values[t]
        want[t] = total
    assert got == want


def test_daily_running_total_matches_window(spark):
    from datetime import datetime, timedelta

    base = datetime(2020, 1, 1)
    data = [(base + timedelta(minutes=37 * i), i % 5 + 1) for i in range(400)]
    df = spark.createDataFrame(data, "t timestamp_ntz, v int")
    got = running_total(df, "t", "v", "run")
    want = df.withColumn("run", F.sum("v").over(Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
