"""Exact positions (1, 2, 3, ...) of rows in a global sort order.

The rows are range-partitioned on the sort order, so partition ``i`` holds
only rows that sort before those of partition ``i + 1``. The partitioning is
checkpointed to the shared checkpoint folder so that a recomputed task sees
the same rows, the per-partition row counts (one row per partition) give
each partition's starting offset, and a window partitioned by partition
numbers the rows inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterstar.operators.keys import bucket_offsets
from shelterstar.workspace import shared_dir


def with_positions(df: DataFrame, order: list[Column], col: str, partitions: int | None = None) -> DataFrame:
    """Add ``col`` = the row's 1-based position in ``order`` (ties in arbitrary but fixed order)."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    stable = tagged.checkpoint(eager=True)
    sizes = stable.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = bucket_offsets(sizes, "_part", "_n")
    inside = Window.partitionBy("_part").orderBy(*order)
    return (
        stable.join(F.broadcast(offsets), "_part")
        .withColumn(col, (F.col("_offset") + F.row_number().over(inside)).cast("long"))
        .drop("_part", "_offset")
    )
