"""Matching the outcome events of two sources: the monthly exports and the outcomes API.

Both sources describe the same outcomes, but rows arrive late, are repeated,
or are corrected in one source only. An event is an animal id, animal type
and outcome time; the comparison shows which source lacks it and where the
recorded outcome types disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterstar.plans.star_a import EVENT_KEY


def _source_rows(rows: DataFrame, source: str) -> DataFrame:
    present = rows.where(" AND ".join(f"{c} IS NOT NULL" for c in EVENT_KEY))
    return present.select(*EVENT_KEY, "outcome_type", F.lit(source).alias("source"))


def source_reconciliation(exports: DataFrame, api: DataFrame) -> DataFrame:
    """One row per event of either source, with its rows and outcome types in each and a ``status``.

    Both inputs have ``animal_id``, ``animal_type``, ``timestmp`` and
    ``outcome_type``; rows with a null in the first three are left out.
    Repeated rows are counted before anything else, so an event that one
    source repeats many times costs one row from there on.
    """
    counted = (
        _source_rows(exports, "exports")
        .unionByName(_source_rows(api, "api"))
        .groupBy(*EVENT_KEY, "source", "outcome_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def rows(source: str):
        return F.coalesce(F.sum(F.when(F.col("source") == source, F.col("n"))), F.lit(0)).cast("long")

    def outcomes(source: str):
        return F.array_sort(F.collect_set(F.when(F.col("source") == source, F.col("outcome_type"))))

    events = counted.groupBy(*EVENT_KEY).agg(
        rows("exports").alias("export_rows"),
        rows("api").alias("api_rows"),
        outcomes("exports").alias("export_outcomes"),
        outcomes("api").alias("api_outcomes"),
    )
    status = (
        F.when(F.col("api_rows") == 0, "only exports")
        .when(F.col("export_rows") == 0, "only api")
        .when(F.col("export_outcomes") == F.col("api_outcomes"), "same")
        .otherwise("different")
    )
    return events.withColumn("status", status)
