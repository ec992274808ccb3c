"""Outcome and animal counts for every combination of four dimensions, with all subtotals, for dashboards."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterstar.plans.cleaning import CLEAN_OUTCOMES_CTES
from shelterstar.workspace import shared_dir

DIMENSIONS: tuple[str, ...] = ("year", "month", "animal_type", "outcome_type")


def outcome_cube(events: DataFrame) -> DataFrame:
    """One row per subset of ``DIMENSIONS`` and combination of their values among the events with a time.

    ``dimensions`` names the subset, which tells a subtotal from a missing value. Events are first counted per animal and stored in the shared
    checkpoint folder, dealt out by animal. Each subset then finds its distinct animals by itself from those counts, so that no task holds the
    rows of all 16 subsets at once.
    """
    shared_dir(events.sparkSession)
    timed = events.where("timestmp IS NOT NULL").withColumns({"year": F.year("timestmp"), "month": F.month("timestmp")})
    per_animal = timed.groupBy(*DIMENSIONS, "animal_id").agg(F.count(F.lit(1)).alias("n")).repartition("animal_id").checkpoint()

    def counts(subset: tuple[str, ...]) -> DataFrame:
        animals = per_animal.groupBy(*subset, "animal_id").agg(F.sum("n").alias("n"))
        counted = animals.groupBy(*subset).agg(F.sum("n").alias("events"), F.count("animal_id").alias("animals"))
        values = [F.col(d) if d in subset else F.lit(None).cast(per_animal.schema[d].dataType).alias(d) for d in DIMENSIONS]
        return counted.where("events IS NOT NULL").select(F.lit(",".join(subset)).alias("dimensions"), *values, "events", "animals")

    subsets = [s for size in range(len(DIMENSIONS) + 1) for s in combinations(DIMENSIONS, size)]
    return reduce(DataFrame.unionByName, [counts(s) for s in subsets])


OUTCOME_CUBE_SQL = (
    "WITH "
    + CLEAN_OUTCOMES_CTES
    + """,
e AS (
  SELECT *, CAST(year(timestmp) AS INT) AS year, CAST(month(timestmp) AS INT) AS month
  FROM (SELECT DISTINCT * FROM clean) WHERE timestmp IS NOT NULL
)
SELECT concat_ws(',', CASE WHEN GROUPING(year) = 0 THEN 'year' END, CASE WHEN GROUPING(month) = 0 THEN 'month' END,
    CASE WHEN GROUPING(animal_type) = 0 THEN 'animal_type' END, CASE WHEN GROUPING(outcome_type) = 0 THEN 'outcome_type' END) AS dimensions,
  year, month, animal_type, outcome_type, COUNT(*) AS events, COUNT(DISTINCT animal_id) AS animals
FROM e GROUP BY CUBE (year, month, animal_type, outcome_type) HAVING COUNT(*) > 0"""
)
