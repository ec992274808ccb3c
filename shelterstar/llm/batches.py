"""Reading Arrow batches in small pieces, so that tasks hold few whole texts at a time."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Rows that Spark hands to a Python worker at a time. Whole texts can be long, and each batch exists several times over on its way.
ROWS_PER_BATCH = 1_000


def bound_batches(spark: SparkSession) -> None:
    """Let this session send texts to Python workers in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def release_memory() -> None:
    """Return memory that this worker no longer uses to the operating system; workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL(None).malloc_trim(0)
    except AttributeError:  # only the GNU C library has it
        pass


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Every batch cut into slices of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_rows(df: DataFrame, schema: str, fn: Callable[[pa.RecordBatch], dict[str, list]], rows: int = 256) -> DataFrame:
    """Apply ``fn`` to slices of ``df``; it returns one list (or array) per column of ``schema``."""
    fields = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, rows):
            yield record_batch(fn(piece), fields)
        release_memory()

    return df.mapInArrow(run, schema)


def record_batch(columns: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    """A record batch with the fields of ``schema`` taken from ``columns`` by name."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], type=f.type) for f in schema], schema=schema)


def arrow_schema(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(StructType.fromDDL(schema))
