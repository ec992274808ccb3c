"""Running totals over a global order without a single-partition window.

``SUM(x) OVER (ORDER BY k ROWS UNBOUNDED PRECEDING)`` with no partition moves
every row into one task. Here the order key is cut into order-preserving
ranges: calendar days for dates and times (no extra pass over the data), or
at most ``buckets`` equal-width ranges of a number (the bounds come from one
min/max aggregate). The totals per range form a small table whose running
offsets are joined back, and a window partitioned by range adds the running
total inside the range. Input rows are expected to be pre-aggregated, one
per distinct order key, so a range holds at most the distinct keys that fit
in it (for times, the distinct timestamps of one day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterstar.operators.keys import bucket_offsets

RUNNING_BUCKETS = 1 << 14


def _ordinal(df: DataFrame, col: str) -> Column:
    """A long that never decreases as ``col`` increases (coarser is fine)."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        return F.unix_date(F.to_date(c)).cast("long")
    return F.floor(c).cast("long")


def running_total(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    buckets: int = RUNNING_BUCKETS,
) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over rows whose ``order_col`` is at or before this row's.

    ``order_col`` must be unique and non-null in ``df``.
    """
    dtype = df.schema[order_col].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        # one range per calendar day present; the offsets table has one row per day
        ranged = df.withColumn("_range", F.unix_date(F.to_date(F.col(order_col))).cast("long"))
        bounded = False
    else:
        ordinal = _ordinal(df, order_col)
        bounds = df.agg(F.min(ordinal).alias("lo"), F.max(ordinal).alias("hi")).first()
        if bounds is None or bounds["lo"] is None:
            return df.withColumn(out_col, F.lit(None).cast("long"))
        lo, hi = int(bounds["lo"]), int(bounds["hi"])
        width = max(1, -(-(hi - lo + 1) // buckets))
        ranged = df.withColumn("_range", F.floor((ordinal - F.lit(lo)) / F.lit(width)).cast("long"))
        bounded = True
    sizes = ranged.groupBy("_range").agg(F.sum(value_col).alias("_size"))
    offsets = bucket_offsets(sizes, "_range", "_size")
    if bounded:
        # at most ``buckets`` rows, so broadcasting is safe; day ranges are left to the planner
        offsets = F.broadcast(offsets)
    upto = (
        Window.partitionBy("_range")
        .orderBy(F.col(order_col).asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        ranged.join(offsets, "_range")
        .withColumn(out_col, (F.col("_offset") + F.sum(value_col).over(upto)).cast("long"))
        .drop("_range", "_offset")
    )
