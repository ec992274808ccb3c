"""Reading a folder of monthly outcome export CSV files.

Export files carry a header, but not always with the same column order, and
Spark's CSV reader binds columns by position. So every line is read as
positional text columns, each file's header line is found, and the
positions named in that header pick the columns of that file's data lines.

With ``multiLine`` on (needed for quoted line breaks) a file is never split
between tasks, so within a file the header is the line with the lowest
``monotonically_increasing_id``. The header table has one row per file and
is joined back to the lines. Files whose header lacks a required column fail the read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterstar.functions import null_if_missing
from shelterstar.sources.tables import EXPORT_COLUMNS
from shelterstar.workspace import run_dir

# Header names of the export files and the column each one fills, in file order.
EXPORT_HEADER: dict[str, str] = {
    "Animal ID": "animal_id",
    "Name": "name",
    "DateTime": "datetime",
    "MonthYear": "monthyear",
    "Date of Birth": "date_of_birth",
    "Outcome Type": "outcome_type",
    "Outcome Subtype": "outcome_subtype",
    "Animal Type": "animal_type",
    "Sex upon Outcome": "sex_upon_outcome",
    "Age upon Outcome": "age_upon_outcome",
    "Breed": "breed",
    "Color": "color",
}



def _widest_header(spark: SparkSession, folder: str) -> int:
    """Fields of the widest header line; commas inside quotes only make the result larger."""
    text = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(folder)
    headers = text.where(F.col("value").contains(next(iter(EXPORT_HEADER))))
    widest = headers.agg(F.max(F.size(F.split("value", ",")))).first()[0]
    return max(widest or 0, len(EXPORT_HEADER))


def _relative(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.toUri().getPath().rstrip("/")


def read_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of the ``*.csv`` files under ``folder`` as the twelve export columns plus ``source_file``.

    Columns are bound by header name; a field that is empty or a missing-value
    token becomes null, every other field keeps its exact text (spaces,
    quotes, commas). ``source_file`` is the file's path relative to ``folder``.
    Raises ``ValueError`` if a file's header lacks a required column; the error names a table of all such files.
    """
    max_columns = _widest_header(spark, folder)
    positional = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(max_columns)])
    lines = (
        spark.read.schema(positional)
        .option("header", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(folder)
        .select("*", F.col("_metadata.file_path").alias("_file"))
        .withColumn("_line", F.monotonically_increasing_id())
    )

    def fields(alias: str):
        return F.array(*[F.col(f"{alias}._c{i}") for i in range(max_columns)])

    first = lines.groupBy("_file").agg(F.min("_line").alias("_header_line")).alias("f")
    head = lines.alias("l")
    headers = head.join(
        first, (F.col("l._file") == F.col("f._file")) & (F.col("l._line") == F.col("f._header_line"))
    ).select(
        F.col("l._file").alias("_hfile"),
        F.col("f._header_line").alias("_header_line"),
        *[F.array_position(fields("l"), name).alias(f"_pos_{col}") for name, col in EXPORT_HEADER.items()],
    )
    missing = F.concat_ws(
        ", ", *[F.when(F.col(f"_pos_{col}") == 0, F.lit(name)) for name, col in EXPORT_HEADER.items()]
    )
    bad = headers.select(F.col("_hfile").alias("source_file"), missing.alias("missing")).where("missing <> ''")
    first_bad = bad.first()
    if first_bad:
        listed = run_dir(spark, "export_header_errors")
        bad.write.parquet(listed)
        raise ValueError(
            f"export files lack required header columns, such as {first_bad['source_file']}: {first_bad['missing']}; all are listed in {listed}"
        )
    d, h = lines.alias("d"), headers.alias("h")
    data = d.join(h, (F.col("d._file") == F.col("h._hfile")) & (F.col("d._line") > F.col("h._header_line")))
    root = _relative(spark, folder)
    relative = F.url_decode(F.regexp_extract(F.col("d._file"), "^.*?" + re.escape(root) + "/(.*)$", 1))
    return data.select(
        *[
            null_if_missing(F.element_at(fields("d"), F.col(f"h._pos_{col}").cast("int"))).alias(col)
            for col in EXPORT_COLUMNS
        ],
        relative.alias("source_file"),
    )

