"""Validate and type raw export rows into the cleaned staging shape.

One projection does all the work: missing-value tokens become null, names and
subtypes get their fill values, ``monthyear`` and ``sex_upon_outcome`` are
split at single spaces, and the date texts are typed. Rows that cannot be
typed carry the list of reasons and are quarantined instead of loaded. The
typed values and the reasons share their expressions, which Spark evaluates
once per row.
"""

from __future__ import annotations

import logging
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelterstar.functions import null_if_missing, parse_int, split_pieces
from shelterstar.functions.parsing import with_date, with_timestamp
from shelterstar.functions.missing import MISSING_TOKENS
from shelterstar.sources.tables import EXPORT_COLUMNS

log = logging.getLogger(__name__)

NAME_FILL = "Name_less"
SUBTYPE_FILL = "Not_Available"

# Cleaned staging columns, in table order.
CLEAN_COLUMNS: tuple[str, ...] = (
    "animal_id",
    "animal_name",
    "timestmp",
    "monthh",
    "yearr",
    "dob",
    "outcome_type",
    "outcome_subtype",
    "animal_type",
    "breed",
    "color",
    "reprod",
    "gender",
)

# Rejection reasons, one per rule.
REASONS: tuple[str, ...] = ("datetime", "date_of_birth", "monthyear", "sex_upon_outcome")


def require_columns(df: DataFrame, columns) -> None:
    """Fail early, naming the columns a frame lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")


def keep_parsing_below_filters() -> Column:
    """A null array element that marks the reasons column as non-deterministic.

    Filters on the reasons (accepted or rejected rows) would otherwise be
    pushed below the parsing projections, copying every parsing expression
    into the filter: the work is done twice and the generated code can exceed
    the JVM's method size limit. Catalyst does not push a filter through a
    projection with a non-deterministic column, so the filter stays above the
    parsing. ``spark_partition_id()`` is never negative, so this adds nothing.
    """
    return F.when(F.spark_partition_id() < 0, F.lit("never"))


def _typed_frame(raw: DataFrame) -> DataFrame:
    """The raw rows as landed plus typed ``_t_*`` columns and ``reasons``.

    Parsing runs as a few consecutive projections (see ``with_timestamp``), so
    each piece of a date is computed once per row.
    """
    text = {c: null_if_missing(F.col(c)) for c in EXPORT_COLUMNS}
    df = raw.select("*", *[text[c].alias(f"_t_{c}") for c in EXPORT_COLUMNS])
    df = with_timestamp(df, F.col("_t_datetime"), "_t_ts")
    df = with_date(df, F.col("_t_date_of_birth"), "_t_dob")
    df = df.withColumn("_t_my", split_pieces(F.col("_t_monthyear"))).withColumn(
        "_t_sex", split_pieces(F.col("_t_sex_upon_outcome"))
    )
    df = df.withColumn("_t_year", parse_int(F.get(F.col("_t_my"), 1)))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_t_datetime").isNotNull() & F.col("_t_ts").isNull(), F.lit("datetime")),
            F.when(F.col("_t_date_of_birth").isNotNull() & F.col("_t_dob").isNull(), F.lit("date_of_birth")),
            F.when(
                (F.size("_t_my") > 2) | (F.get(F.col("_t_my"), 1).isNotNull() & F.col("_t_year").isNull()),
                F.lit("monthyear"),
            ),
            F.when(F.size("_t_sex") > 2, F.lit("sex_upon_outcome")),
            keep_parsing_below_filters(),
        )
    )
    return df.withColumn("reasons", reasons)


def _typed_columns() -> dict[str, Column]:
    my, sex = F.col("_t_my"), F.col("_t_sex")
    return {
        "animal_id": F.col("_t_animal_id"),
        "animal_name": F.coalesce(F.col("_t_name"), F.lit(NAME_FILL)),
        "timestmp": F.col("_t_ts"),
        "monthh": F.get(my, 0),
        "yearr": F.col("_t_year"),
        "dob": F.col("_t_dob"),
        "outcome_type": F.col("_t_outcome_type"),
        "outcome_subtype": F.coalesce(F.col("_t_outcome_subtype"), F.lit(SUBTYPE_FILL)),
        "animal_type": F.col("_t_animal_type"),
        "breed": F.col("_t_breed"),
        "color": F.col("_t_color"),
        "reprod": F.get(sex, 0),
        "gender": F.get(sex, 1),
        "has_name": F.col("_t_name").isNotNull(),
        "age_upon_outcome": F.col("_t_age_upon_outcome"),
        "reasons": F.col("reasons"),
    }


def validate_outcomes(raw: DataFrame) -> DataFrame:
    """Typed columns, ``has_name``, the age text and ``reasons`` (empty when accepted) per raw row.

    Keeps ``source_file`` when the input has it. No row is dropped here.
    """
    require_columns(raw, EXPORT_COLUMNS)
    extra = [F.col("source_file")] if "source_file" in raw.columns else []
    return _typed_frame(raw).select(*[c.alias(n) for n, c in _typed_columns().items()], *extra)


def accepted(validated: DataFrame) -> DataFrame:
    """Accepted rows in the cleaned staging shape (repeats kept)."""
    return validated.filter(F.size("reasons") == 0).select(*CLEAN_COLUMNS)


def clean_outcomes(raw: DataFrame) -> DataFrame:
    """Accepted raw rows, cleaned and typed; one row per accepted input row."""
    return accepted(validate_outcomes(raw))


def outcome_events(raw: DataFrame) -> DataFrame:
    """Distinct accepted rows: exact repeats of an export line collapse to one event."""
    return clean_outcomes(raw).distinct()


def with_reasons(raw: DataFrame) -> DataFrame:
    """The raw rows as they are, plus their rejection ``reasons`` (empty when accepted)."""
    require_columns(raw, EXPORT_COLUMNS)
    return _typed_frame(raw).select(*raw.columns, "reasons")


@contextmanager
def unsorted_partition_writes(spark: SparkSession):
    """Let writes inside this block keep one open file per partition value instead of sorting the whole rows by it.

    Meant for few values (here two): a sort holds all rows of a task in memory. The session setting is restored when the block ends.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, "4")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_clean_outcomes(raw: DataFrame, out_dir: str) -> dict[str, int]:
    """Validate the rows once and write them under ``out_dir``, split into accepted and rejected.

    One pass writes every row partitioned by ``status``: rejected rows with
    their raw text and reasons, accepted rows with their typed columns;
    ``read_accepted`` and ``read_rejected`` read the two halves (the other
    half is pruned). Returns the accepted and
    rejected counts, observed while writing.
    """
    require_columns(raw, EXPORT_COLUMNS)
    typed = _typed_frame(raw)
    status = F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.lit("rejected"))
    ok = F.size("reasons") == 0
    # rejected rows keep their raw text, accepted rows their typed values; the other half is null
    out = typed.select(
        *[F.when(~ok, F.col(c)).alias(c) if c != "source_file" else F.col(c) for c in raw.columns],
        *[F.when(ok, c).alias(f"clean_{n}") for n, c in _typed_columns().items() if n in CLEAN_COLUMNS],
        "reasons",
        status.alias("status"),
    )
    obs = Observation("clean_outcomes")
    counted = out.observe(
        obs,
        F.sum((F.col("status") == "accepted").cast("long")).alias("accepted"),
        F.sum((F.col("status") == "rejected").cast("long")).alias("rejected"),
    )
    with unsorted_partition_writes(raw.sparkSession):
        counted.write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/rows")
    counts = {k: int(obs.get[k] or 0) for k in ("accepted", "rejected")}
    log.info("clean_outcomes: %(accepted)d accepted, %(rejected)d rejected", counts)
    return counts


def read_accepted(spark, out_dir: str) -> DataFrame:
    """Accepted rows written by ``write_clean_outcomes``, in the cleaned staging shape."""
    rows = spark.read.parquet(f"{out_dir}/rows").where(F.col("status") == "accepted")
    return rows.select(*[F.col(f"clean_{c}").alias(c) for c in CLEAN_COLUMNS])


def read_rejected(spark, out_dir: str) -> DataFrame:
    """Quarantined rows written by ``write_clean_outcomes``: raw text, ``source_file`` and reasons."""
    rows = spark.read.parquet(f"{out_dir}/rows").where(F.col("status") == "rejected")
    return rows.select(*[c for c in rows.columns if not c.startswith("clean_") and c != "status"])


def _sql_null_if_missing(col: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END AS {col}"


# DuckDB common table expressions that type ``outcome_records`` the same way
# as ``validate_outcomes``, written independently with strptime. ``validated``
# has one row per raw row with a ``rejected`` flag; ``clean`` holds the
# accepted rows in the staging shape; ``events`` their distinct rows.
CLEAN_OUTCOMES_CTES = (
    "src AS (SELECT "
    + ", ".join(_sql_null_if_missing(c) for c in EXPORT_COLUMNS)
    + r""", source_file FROM outcome_records),
typed AS (
  SELECT *,
    CASE
      WHEN regexp_matches(datetime, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AP]M$')
        THEN try_strptime(datetime, '%m/%d/%Y %I:%M:%S %p')
      WHEN regexp_matches(datetime, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$')
        THEN try_strptime(datetime, '%m/%d/%Y %H:%M')
      WHEN regexp_matches(datetime, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?$')
        THEN try_strptime(datetime, ['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%dT%H:%M:%S'])
    END AS ts_value,
    CASE
      WHEN regexp_matches(date_of_birth, '^\d{1,2}/\d{1,2}/\d{4}$')
        THEN CAST(try_strptime(date_of_birth, '%m/%d/%Y') AS DATE)
      WHEN regexp_matches(date_of_birth, '^\d{4}-\d{2}-\d{2}(T00:00:00(\.000)?)?$')
        THEN CAST(try_strptime(substr(date_of_birth, 1, 10), '%Y-%m-%d') AS DATE)
    END AS dob_value,
    string_split(monthyear, ' ') AS my,
    string_split(sex_upon_outcome, ' ') AS sx
  FROM src
),
typed2 AS (
  SELECT *,
    CASE WHEN regexp_matches(my[2], '^[+-]?\d{1,10}$') THEN TRY_CAST(my[2] AS INTEGER) END AS yr
  FROM typed
),
validated AS (
  SELECT
    animal_id, coalesce(name, 'Name_less') AS animal_name, ts_value AS timestmp,
    my[1] AS monthh, yr AS yearr, dob_value AS dob, outcome_type,
    coalesce(outcome_subtype, 'Not_Available') AS outcome_subtype, animal_type, breed, color,
    sx[1] AS reprod, sx[2] AS gender, name IS NOT NULL AS has_name, source_file,
    datetime AS raw_datetime, age_upon_outcome,
    coalesce(datetime IS NOT NULL AND ts_value IS NULL, false) AS bad_datetime,
    coalesce(date_of_birth IS NOT NULL AND dob_value IS NULL, false) AS bad_dob,
    coalesce(len(my) > 2 OR (my[2] IS NOT NULL AND yr IS NULL), false) AS bad_monthyear,
    coalesce(len(sx) > 2, false) AS bad_sex
  FROM typed2
),
clean AS (
  SELECT animal_id, animal_name, timestmp, monthh, yearr, dob, outcome_type, outcome_subtype,
         animal_type, breed, color, reprod, gender
  FROM validated
  WHERE NOT (bad_datetime OR bad_dob OR bad_monthyear OR bad_sex)
),
events AS (SELECT DISTINCT * FROM clean)"""
)

CLEAN_OUTCOMES_SQL = "WITH " + CLEAN_OUTCOMES_CTES + "\nSELECT * FROM clean"
