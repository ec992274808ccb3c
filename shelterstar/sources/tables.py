"""The landed input tables, read from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` under a base
folder. Reads are lazy, so column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Data columns of a monthly outcome export row, in file order.
EXPORT_COLUMNS: tuple[str, ...] = (
    "animal_id",
    "name",
    "datetime",
    "monthyear",
    "date_of_birth",
    "outcome_type",
    "outcome_subtype",
    "animal_type",
    "sex_upon_outcome",
    "age_upon_outcome",
    "breed",
    "color",
)

# The eleven fields kept from an outcomes API record, in record order.
RECORD_FIELDS: tuple[str, ...] = (
    "animal_id",
    "name",
    "datetime",
    "monthyear",
    "date_of_birth",
    "outcome_type",
    "animal_type",
    "sex_upon_outcome",
    "age_upon_outcome",
    "breed",
    "color",
)


def read_table(spark: SparkSession, base_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """One landed table as a DataFrame; ``partitions`` deals its rows out anew, for inputs of few large row groups."""
    table = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return table.repartition(partitions) if partitions else table


def outcome_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the monthly export files: twelve text columns plus ``source_file``."""
    return read_table(spark, base_dir, "outcome_records")


def outcome_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the landed daily API snapshots: ``feed``, ``snapshot_date`` and eleven text fields."""
    return read_table(spark, base_dir, "outcome_snapshots")


def api_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw page fetches of the outcomes API, one row per HTTP response."""
    return read_table(spark, base_dir, "api_pages")
