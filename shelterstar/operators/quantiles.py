"""Exact discrete quantiles per group from value counts.

Collecting a group's values into one buffer (as exact percentile aggregates
do) puts a large group into one task's memory. Here the values are first
counted per group and value (combined map-side), and only the distinct
values of a group are ordered to find the cumulative position. The
p-quantile is the smallest value ``v`` with ``count(values <= v) >= p * n``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def discrete_quantiles(
    df: DataFrame, group_cols: list[str], value_col: str, probs: dict[str, float]
) -> DataFrame:
    """One row per group with ``n`` and a column per entry of ``probs`` (name -> p)."""
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    upto = (
        Window.partitionBy(*group_cols)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    whole = Window.partitionBy(*group_cols)
    cum = counts.select(
        *group_cols,
        value_col,
        F.sum("_c").over(upto).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
    )
    picks = []
    for name, p in probs.items():
        frac = Fraction(p).limit_denominator(10**6)
        reached = F.col("_cum") * frac.denominator >= F.col("_n") * frac.numerator
        picks.append(F.min(F.when(reached, F.col(value_col))).alias(name))
    return cum.groupBy(*group_cols).agg(F.max("_n").alias("n"), *picks)
