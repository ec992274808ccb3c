"""Data-quality reports over the raw export rows, before any cleaning.

These read ``outcome_records`` as landed (text exactly as in the files) and
count problems per column, file or rule so data owners can fix the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterstar.functions import is_token, null_if_missing
from shelterstar.functions.parsing import with_timestamp
from shelterstar.plans.cleaning import (
    CLEAN_OUTCOMES_CTES,
    keep_parsing_below_filters,
    validate_outcomes,
    with_reasons,
)
from shelterstar.sources.tables import EXPORT_COLUMNS

W = "WITH " + CLEAN_OUTCOMES_CTES

FILE_MONTH = r"outcomes_(\d{4})_(\d{2})\.csv$"


def _file_month_index(source_file: F.Column) -> F.Column:
    year = F.regexp_extract(source_file, FILE_MONTH, 1).try_cast("int")
    month = F.regexp_extract(source_file, FILE_MONTH, 2).try_cast("int")
    return year * 12 + month


def missing_value_profile(raw: DataFrame) -> DataFrame:
    """Per data column: true nulls, missing-value tokens and the missing share of all rows.

    One pass computes every count; the twelve results are then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in EXPORT_COLUMNS:
        aggs.append(F.sum(F.col(c).isNull().cast("long")).alias(f"{c}__null"))
        aggs.append(F.sum(is_token(F.col(c)).cast("long")).alias(f"{c}__token"))
    totals = raw.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.coalesce(F.col(f"{c}__null"), F.lit(0)).alias("null_values"),
                    F.coalesce(F.col(f"{c}__token"), F.lit(0)).alias("token_values"),
                )
                for c in EXPORT_COLUMNS
            ]
        )
    )
    return totals.select("_rows", stacked.alias("s")).select(
        "s.column_name",
        F.col("s.null_values").cast("long").alias("null_values"),
        F.col("s.token_values").cast("long").alias("token_values"),
        ((F.col("s.null_values") + F.col("s.token_values")) / F.col("_rows")).cast("double").alias(
            "missing_share"
        ),
    )


def _sql_missing_profile() -> str:
    from shelterstar.functions.missing import MISSING_TOKENS

    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    parts = [
        f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_values, "
        f"COUNT(*) FILTER (WHERE {c} IN ({tokens})) AS token_values, "
        f"(COUNT(*) FILTER (WHERE {c} IS NULL) + COUNT(*) FILTER (WHERE {c} IN ({tokens}))) / COUNT(*) "
        f"AS missing_share FROM outcome_records"
        for c in EXPORT_COLUMNS
    ]
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_PROFILE_SQL = _sql_missing_profile()


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Raw lines (all twelve data columns, exact text, nulls equal) that occur more than once."""
    return (
        raw.groupBy(*EXPORT_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.min("source_file").alias("first_file"),
        )
        .filter(F.col("copies") > 1)
    )


EXACT_DUPLICATE_ROWS_SQL = (
    "SELECT "
    + ", ".join(EXPORT_COLUMNS)
    + ", COUNT(*) AS copies, COUNT(DISTINCT source_file) AS files, MIN(source_file) AS first_file "
    + "FROM outcome_records GROUP BY ALL HAVING COUNT(*) > 1"
)


def rejected_rows_by_reason(raw: DataFrame) -> DataFrame:
    """Rows rejected by validation per reason, plus 'any'; with the number of files involved."""
    flagged = with_reasons(raw).where(F.size("reasons") > 0)
    per_reason = flagged.select(
        F.explode(F.array_union(F.col("reasons"), F.array(F.lit("any")))).alias("reason"), "source_file"
    )
    return per_reason.groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files")
    )


REJECTED_ROWS_BY_REASON_SQL = (
    W
    + """,
r AS (
  SELECT 'datetime' AS reason, source_file FROM validated WHERE bad_datetime
  UNION ALL SELECT 'date_of_birth', source_file FROM validated WHERE bad_dob
  UNION ALL SELECT 'monthyear', source_file FROM validated WHERE bad_monthyear
  UNION ALL SELECT 'sex_upon_outcome', source_file FROM validated WHERE bad_sex
  UNION ALL SELECT 'any', source_file FROM validated
    WHERE bad_datetime OR bad_dob OR bad_monthyear OR bad_sex
)
SELECT reason, COUNT(*) AS rows, COUNT(DISTINCT source_file) AS files FROM r GROUP BY 1"""
)


def late_rows(raw: DataFrame) -> DataFrame:
    """Rows that sit in an export file later than their outcome month, per file and lag in months."""
    parsed = with_timestamp(
        raw.select("source_file", null_if_missing(F.col("datetime")).alias("_text")), F.col("_text"), "_ts"
    )
    ts = F.col("_ts")
    lag = _file_month_index(F.col("source_file")) - (F.year(ts) * 12 + F.month(ts))
    # keep the lag filter above the parsing projections (see keep_parsing_below_filters)
    lag = F.when(keep_parsing_below_filters().isNull(), lag)
    return (
        parsed.select("source_file", lag.alias("lag_months"))
        .where("lag_months > 0")
        .groupBy("source_file", "lag_months")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("source_file", F.col("lag_months").cast("int"), "rows")
    )


LATE_ROWS_SQL = (
    W
    + r""",
l AS (
  SELECT source_file,
    CAST(regexp_extract(source_file, 'outcomes_(\d{4})_(\d{2})\.csv$', 1) AS INTEGER) * 12
    + CAST(regexp_extract(source_file, 'outcomes_(\d{4})_(\d{2})\.csv$', 2) AS INTEGER)
    - (year(ts_value) * 12 + month(ts_value)) AS lag_months
  FROM typed WHERE ts_value IS NOT NULL
)
SELECT source_file, CAST(lag_months AS INTEGER) AS lag_months, COUNT(*) AS rows
FROM l WHERE lag_months > 0 GROUP BY 1, 2"""
)


def export_file_summary(raw: DataFrame) -> DataFrame:
    """Per export file: rows, accepted and rejected rows, animals, outcome time range and late rows."""
    v = validate_outcomes(raw)
    ok = F.size("reasons") == 0
    late = ok & (F.year("timestmp") * 12 + F.month("timestmp") < _file_month_index(F.col("source_file")))
    return v.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(ok.cast("long")).alias("accepted"),
        F.sum((~ok).cast("long")).alias("rejected"),
        F.count_distinct(F.when(ok, F.col("animal_id"))).alias("animals"),
        F.min(F.when(ok, F.col("timestmp"))).alias("min_time"),
        F.max(F.when(ok, F.col("timestmp"))).alias("max_time"),
        F.sum(F.coalesce(late, F.lit(False)).cast("long")).alias("late_rows"),
    )


EXPORT_FILE_SUMMARY_SQL = (
    W
    + r""",
v AS (
  SELECT *, NOT (bad_datetime OR bad_dob OR bad_monthyear OR bad_sex) AS ok,
    CAST(regexp_extract(source_file, 'outcomes_(\d{4})_(\d{2})\.csv$', 1) AS INTEGER) * 12
    + CAST(regexp_extract(source_file, 'outcomes_(\d{4})_(\d{2})\.csv$', 2) AS INTEGER) AS file_month
  FROM validated
)
SELECT source_file, COUNT(*) AS rows, COUNT(*) FILTER (WHERE ok) AS accepted,
  COUNT(*) FILTER (WHERE NOT ok) AS rejected,
  COUNT(DISTINCT animal_id) FILTER (WHERE ok) AS animals,
  MIN(timestmp) FILTER (WHERE ok) AS min_time, MAX(timestmp) FILTER (WHERE ok) AS max_time,
  COUNT(*) FILTER (WHERE ok AND year(timestmp) * 12 + month(timestmp) < file_month) AS late_rows
FROM v GROUP BY 1"""
)
