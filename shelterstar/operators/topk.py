"""Top-k rows per group without funnelling a large group into one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY ...)`` processes each
group in a single task. When one group is huge that task does all the work.
Here each group is first split into hash buckets of a tie-free column; the
top ``k`` of every bucket is kept, and the final ranking runs over at most
``k * buckets`` candidates per group. The result is exact: a row in the top
``k`` of its group is in the top ``k`` of its bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOPK_BUCKETS = 64


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rnk",
    spread_col: str | None = None,
    buckets: int = TOPK_BUCKETS,
) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (which must break all ties), with ``rank_col``.

    ``spread_col`` (default: the first ordering column's source) spreads a group
    over buckets; it must be a column of ``df``.
    """
    if spread_col is not None:
        bucket = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(buckets))
        local = Window.partitionBy(*group_cols, "_topk_bucket").orderBy(*order)
        df = (
            df.withColumn("_topk_bucket", bucket)
            .withColumn("_topk_local", F.row_number().over(local))
            .filter(F.col("_topk_local") <= k)
            .drop("_topk_bucket", "_topk_local")
        )
    ranked = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(ranked)).filter(F.col(rank_col) <= k)
