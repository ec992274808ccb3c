"""Publishing tables to a relational database over JDBC.

Each table replaces its target (``mode("overwrite")``, with ``truncate`` so
the target keeps its declared types and constraints when the driver
supports it). The dimensions are written first; the fact is written only
after all of them succeeded, and any failure stops the run. Writes run in
parallel from the executors, ``numPartitions`` connections at most.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("rows_written", T.LongType(), False)]
)


def publish_jdbc(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str] | None = None,
    fact_tables: tuple[str, ...] = ("outcomesfact",),
    connections: int = 8,
) -> DataFrame:
    """Replace each target table with its DataFrame, dimensions before facts; rows written per table."""
    props = {"truncate": "true", "batchsize": "10000", **(properties or {})}
    order = [t for t in tables if t not in fact_tables] + [t for t in tables if t in fact_tables]
    written = []
    for name in order:
        obs = Observation(f"jdbc-{name}")
        df = tables[name].observe(obs, F.count(F.lit(1)).alias("rows"))
        df.coalesce(connections).write.mode("overwrite").option("numPartitions", connections).jdbc(
            url, name, properties=props
        )
        rows = int(obs.get["rows"])
        log.info("published %d rows to %s", rows, name)
        written.append((name, rows))
    return spark.createDataFrame(written, REPORT_SCHEMA)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """A database table as a DataFrame."""
    return spark.read.jdbc(url, table, properties=properties or {})
