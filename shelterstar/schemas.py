"""Declared schemas of the two star schemas, and creating a table empty.

Keys are 64-bit integers; times are wall-clock ``TIMESTAMP_NTZ``. The
declarations are checked against what the loads write (see the tests) and
used to reset a table to empty with its declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_TYPES: dict[str, T.DataType] = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "SMALLINT": T.ShortType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """``"name TYPE, name TYPE"`` as a StructType of nullable fields (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


STAR_A_SCHEMAS: dict[str, T.StructType] = {
    "animal_dim_info": _schema(
        "animal_dim_key BIGINT, animal_id STRING, animal_type STRING, animal_name STRING, dob DATE, breed STRING, "
        "color STRING, reprod STRING, gender STRING, timestmp TIMESTAMP_NTZ"
    ),
    "outcome_dim": _schema("outcome_dim_key BIGINT, outcome_type STRING, outcome_subtype STRING"),
    "timing_dim": _schema("time_dim_key BIGINT, monthh STRING, yearr INT"),
    "outcome_fact": _schema(
        "outcomesfact_key BIGINT, outcome_dim_key BIGINT, animal_dim_key BIGINT, time_dim_key BIGINT"
    ),
    "temp_table": _schema(
        "temp_key BIGINT, animal_id STRING, animal_type STRING, animal_name STRING, dob DATE, breed STRING, "
        "color STRING, reprod STRING, gender STRING, timestmp TIMESTAMP_NTZ, monthh STRING, yearr INT, "
        "outcome_type STRING, outcome_subtype STRING"
    ),
}

STAR_B_SCHEMAS: dict[str, T.StructType] = {
    "animaldimension": _schema(
        "animal_key BIGINT, animal_id STRING, name STRING, dob DATE, reprod STRING, gender STRING, "
        "animal_type STRING, breed STRING, color STRING, datetime TIMESTAMP_NTZ"
    ),
    "outcomedimension": _schema("outcome_type_key BIGINT, outcome_type STRING"),
    "datedimension": _schema("date_key BIGINT, year_recorded SMALLINT, month_recorded SMALLINT"),
    "outcomesfact": _schema("outcome_id BIGINT, animal_key BIGINT, date_key BIGINT, outcome_type_key BIGINT"),
}


def declared_schema(table: str) -> T.StructType:
    """The declared schema of a star A or star B table."""
    if table in STAR_A_SCHEMAS:
        return STAR_A_SCHEMAS[table]
    if table in STAR_B_SCHEMAS:
        return STAR_B_SCHEMAS[table]
    raise KeyError(f"unknown table {table!r}; known: {sorted(STAR_A_SCHEMAS) + sorted(STAR_B_SCHEMAS)}")


def reset_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Replace the table at ``path`` with an empty one of its declared schema; return it."""
    empty = spark.createDataFrame([], declared_schema(table))
    empty.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
