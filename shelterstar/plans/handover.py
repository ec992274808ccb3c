"""Handing star B over as headed CSV tables, and reading them back by file name.

Each table becomes one CSV dataset named as its receivers know it. Every
field is quoted, so text keeps its spaces, quotes, commas and line breaks.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterstar.functions import null_if_missing
from shelterstar.plans.cleaning import require_columns
from shelterstar.schemas import declared_schema

log = logging.getLogger(__name__)

# CSV name of each star B table.
STAR_B_FILES: dict[str, str] = {
    "dim_animal.csv": "animaldimension",
    "dim_outcome_types.csv": "outcomedimension",
    "dim_dates.csv": "datedimension",
    "fct_outcomes.csv": "outcomesfact",
}

EVENT_COLUMNS: tuple[str, ...] = (
    "outcome_id",
    "animal_id",
    "name",
    "dob",
    "reprod",
    "gender",
    "animal_type",
    "breed",
    "color",
    "datetime",
    "year_recorded",
    "month_recorded",
    "outcome_type",
)


def write_star_csv(tables: dict[str, DataFrame], folder: str) -> None:
    """Write the star B ``tables`` under ``folder``, one headed CSV dataset each."""
    for file_name, table in STAR_B_FILES.items():
        text = tables[table].select(*[F.col(c).cast("string") for c in tables[table].columns])
        (
            text.write.option("header", True)
            .option("quoteAll", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{folder}/{file_name}")
        )


def read_star_csv(spark: SparkSession, folder: str, file_name: str) -> DataFrame:
    """The table stored as ``file_name``, its columns found by header name, with their declared types.

    Text that is a missing-value token reads as null; other text is
    unchanged. An unknown file name or a missing column raises ``ValueError``.
    """
    if file_name not in STAR_B_FILES:
        raise ValueError(f"unknown file {file_name!r}; known: {', '.join(STAR_B_FILES)}")
    text = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{folder}/{file_name}")
    )
    fields = declared_schema(STAR_B_FILES[file_name]).fields
    require_columns(text, [f.name for f in fields])
    values = {f.name: null_if_missing(F.col(f.name)) for f in fields}
    return text.select(
        *[(values[f.name] if f.dataType == T.StringType() else values[f.name].cast(f.dataType)).alias(f.name) for f in fields]
    )


def handed_over_events(spark: SparkSession, folder: str) -> DataFrame:
    """The facts read back from ``folder`` with the values their keys stand for; a null key gives nulls.

    The rows read per file are logged.
    """
    read = {table: read_star_csv(spark, folder, file_name) for file_name, table in STAR_B_FILES.items()}
    log.info("rows read: %s", {table: df.count() for table, df in read.items()})
    return (
        read["outcomesfact"]
        .join(read["animaldimension"], "animal_key", "left")
        .join(read["datedimension"], "date_key", "left")
        .join(read["outcomedimension"], "outcome_type_key", "left")
        .select(*EVENT_COLUMNS)
    )
