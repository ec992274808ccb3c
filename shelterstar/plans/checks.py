"""Integrity checks that stand in for database constraints on Parquet tables.

Each check returns the offending rows; a summary has one row per check with
its number of violations. Keys are counted with one aggregation each, and
foreign keys with an anti join, so no check gathers a table in one place.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


@dataclass
class Check:
    """The offending rows, and optionally ``counts``, whose column ``_n`` sums to their number at less cost."""

    name: str
    offending: DataFrame
    counts: DataFrame | None = None


def primary_key(table: str, df: DataFrame, key: str) -> Check:
    """Rows whose key is null or shared with another row."""
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    shared = groups.where("_n > 1").select(key)
    bad = df.where(F.col(key).isNull()).unionByName(df.join(shared, key, "left_semi"))
    return Check(f"{table} primary key", bad, groups.where((F.col("_n") > 1) | F.col(key).isNull()))


def not_null(table: str, df: DataFrame, cols: list[str]) -> Check:
    """Rows with a null in any of ``cols``."""
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return Check(f"{table} not null ({', '.join(cols)})", df.where(cond))


def foreign_key(fact_table: str, fact: DataFrame, key: str, dim_table: str, dim: DataFrame, dim_key: str) -> Check:
    """Fact rows whose non-null key is absent from the dimension (null is allowed)."""
    keys = dim.select(F.col(dim_key).alias(key))
    bad = fact.where(F.col(key).isNotNull()).join(keys, key, "left_anti")
    return Check(f"{fact_table}.{key} references {dim_table}", bad)


def repeated_natural_key(table: str, df: DataFrame, cols: list[str]) -> Check:
    """All rows of groups of more than one row sharing the same non-null natural key."""
    present = df.where(" AND ".join(f"{c} IS NOT NULL" for c in cols))
    groups = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return Check(f"{table} natural key", present.join(groups.select(*cols), cols, "left_semi"), groups)


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType(), False),
        T.StructField("violations", T.LongType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)


def run_checks(spark: SparkSession, checks: list[Check], offending_dir: str | None = None) -> DataFrame:
    """Count each check's violations; write offending rows of failed checks under ``offending_dir``.

    All counts come from one job: each check is counted by itself and tagged
    with its number, and the single rows are unioned. Checks that were unioned
    before they are counted would share the tasks of one stage, and each task
    would hold several times as many keys. The summary has one row per check,
    so it is built on the driver from those counts.
    """
    counted = None
    for i, check in enumerate(checks):
        total = F.count(F.lit(1)) if check.counts is None else F.sum("_n")
        part = (check.offending if check.counts is None else check.counts).agg(total.alias("n")).select(F.lit(i).alias("_check"), "n")
        counted = part if counted is None else counted.unionByName(part)
    counts = {} if counted is None else {r["_check"]: int(r["n"] or 0) for r in counted.collect()}
    rows = []
    for i, check in enumerate(checks):
        violations = counts.get(i, 0)
        if violations:
            log.warning("check failed: %s (%d rows)", check.name, violations)
            if offending_dir:
                check.offending.write.mode("overwrite").parquet(f"{offending_dir}/check_{i:02d}")
        rows.append((check.name, violations, violations == 0))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)
