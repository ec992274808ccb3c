"""Deterministic dense surrogate keys (1, 2, 3, ...) without a single-partition window.

A global ``row_number()`` sends every row to one task. Instead:

1. Exact copies are collapsed first (``groupBy`` of all columns with a count,
   which Spark combines map-side), so a group of identical rows, however
   large, is one row with a multiplicity.
2. A group with more than ``COPY_CHUNK`` copies is cut into chunks of at most
   that many copies; every other row is one chunk.
3. Chunks are hashed (row values and chunk number) into a fixed number of
   buckets. The per-bucket totals form a table of at most ``buckets`` rows,
   so broadcasting their running offsets has a proven size bound.
4. Inside each bucket a window (partitioned by bucket, ordered by the row's
   own columns and chunk number) gives each chunk its first key; adding the
   bucket offset makes the keys dense and unique across the table.
5. Each chunk is expanded into its copies with consecutive keys. The chunks
   of one hot group sit in different buckets, so their copies are generated
   by many tasks.

The numbering depends only on the data (hash and sort of the row's values),
not on partitioning, so a rerun gives the same keys; identical rows are
interchangeable.

Rows that are already stored as Parquet need none of this: ``with_stored_keys``
numbers them by their position in their file, without a sort or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_BUCKETS = 1 << 14
# The most stored files whose offsets are sent to every executor; with more, rows are joined with them.
BROADCAST_FILES = 100_000
COPY_CHUNK = 1 << 16


def _order(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def bucket_offsets(sizes: DataFrame, bucket: str, size: str) -> DataFrame:
    """Exclusive running sum of ``size`` over buckets in ascending order.

    ``sizes`` holds one row per bucket and at most a fixed number of buckets,
    so the single ordered window below works on a bounded table.
    """
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        bucket, F.coalesce(F.sum(size).over(before), F.lit(0)).cast("long").alias("_offset")
    )


def with_dense_keys(
    df: DataFrame,
    key: str,
    order_by: list[str] | None = None,
    start: int = 1,
    rows_unique: bool = False,
    buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Add ``key`` numbering the rows ``start, start + 1, ...`` densely.

    ``order_by`` (default: all columns) picks the hash and the order inside a
    bucket; the remaining columns break ties. Set ``rows_unique`` when no two
    rows are identical, to skip collapsing and expanding copies.
    ``start`` continues the keys of a table being appended to.
    """
    cols = list(df.columns)
    order = list(order_by or cols) + [c for c in cols if c not in (order_by or cols)]
    if rows_unique:
        chunks = df.select(*cols, F.lit(0).cast("long").alias("_chunk"), F.lit(1).cast("long").alias("_n"))
    else:
        copies = F.col("_copies")
        chunk_no = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((copies - 1) / COPY_CHUNK).cast("long")))
        chunks = (
            df.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("_copies"))
            .select(*cols, "_copies", chunk_no.alias("_chunk"))
            .select(
                *cols,
                "_chunk",
                F.least(F.lit(COPY_CHUNK).cast("long"), copies - F.col("_chunk") * COPY_CHUNK).alias("_n"),
            )
        )
    bucketed = chunks.withColumn(
        "_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in order], F.col("_chunk")), F.lit(buckets))
    )
    sizes = bucketed.groupBy("_bucket").agg(F.sum("_n").alias("_size"))
    offsets = bucket_offsets(sizes, "_bucket", "_size")
    before = (
        Window.partitionBy("_bucket")
        .orderBy(*_order(order), F.col("_chunk"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = bucketed.join(F.broadcast(offsets), "_bucket").withColumn(
        "_first",
        F.lit(int(start)).cast("long") + F.col("_offset") + F.coalesce(F.sum("_n").over(before), F.lit(0)),
    )
    if rows_unique:
        return numbered.select(F.col("_first").alias(key), *cols)
    offset = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1))
    return numbered.select(*cols, "_first", offset.alias("_i")).select(
        (F.col("_first") + F.col("_i")).alias(key), *cols
    )


def with_stored_keys(stored: DataFrame, key: str, start: int = 1) -> DataFrame:
    """Add ``key`` numbering stored rows ``start, start + 1, ...`` densely by file and position in the file.

    ``stored`` reads Parquet files and may leave out columns or whole
    partitions, but not single rows. Counting the rows per file reads no
    column; the files' offsets are the only other input.
    """
    rows = stored.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    sizes = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_size"))
    offsets = bucket_offsets(sizes, "_file", "_size")
    if len(stored.inputFiles()) <= BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    number = F.lit(int(start)).cast("long") + F.col("_offset") + F.col("_row")
    return rows.join(offsets, "_file").select(number.alias(key), *[F.col(f"`{c}`") for c in stored.columns])
