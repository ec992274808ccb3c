"""Star B: animal, outcome type and date dimensions plus the outcome fact, from daily snapshots.

Each accepted snapshot row is one event: it gets one ``animaldimension`` row
and one ``outcomesfact`` row, sharing one dense key. ``outcomedimension``
holds the distinct non-null outcome types and ``datedimension`` the distinct
(year, month) of the outcome times. A row is rejected when its animal type or
time is missing, a date does not parse as ISO 8601, or its sex text splits
into more than two pieces.

Everything is built per version (a list of grouping columns such as
``snapshot_date``), so one job can build star B for many snapshot dates at
once, with keys unique across all of them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelterstar.functions import split_pieces
from shelterstar.functions.parsing import with_date, with_timestamp
from shelterstar.operators.keys import with_dense_keys
from shelterstar.plans import checks
from shelterstar.plans.cleaning import keep_parsing_below_filters
from shelterstar.plans.publish import publish_tables
from shelterstar.workspace import shared_dir

log = logging.getLogger(__name__)

NAME_FILL = "Name_less"

# Table names in load order: the three dimensions, then the fact.
STAR_B_TABLES: tuple[str, ...] = ("animaldimension", "outcomedimension", "datedimension", "outcomesfact")

RESOLVED_FACT_COLUMNS: tuple[str, ...] = (
    "outcome_id",
    "animal_key",
    "date_key",
    "outcome_type_key",
    "animal_id",
    "animal_type",
    "datetime",
    "year_recorded",
    "month_recorded",
    "outcome_type",
)


def validate_snapshot_rows(rows: DataFrame) -> DataFrame:
    """Typed snapshot rows with a ``reasons`` array (empty when accepted); no row is dropped."""
    df = with_timestamp(rows, F.col("datetime"), "_ts", forms="iso")
    df = with_date(df, F.col("date_of_birth"), "_dob", forms="iso")
    df = df.withColumn("_sex", split_pieces(F.col("sex_upon_outcome")))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("animal_type").isNull(), F.lit("animal_type")),
            F.when(F.col("datetime").isNull() | F.col("_ts").isNull(), F.lit("datetime")),
            F.when(F.col("date_of_birth").isNotNull() & F.col("_dob").isNull(), F.lit("date_of_birth")),
            F.when(F.size("_sex") > 2, F.lit("sex_upon_outcome")),
            keep_parsing_below_filters(),
        )
    )
    return df.select(
        *rows.columns,
        F.coalesce(F.col("name"), F.lit(NAME_FILL)).alias("_name"),
        "_dob",
        "_ts",
        F.get(F.col("_sex"), 0).alias("_reprod"),
        F.get(F.col("_sex"), 1).alias("_gender"),
        reasons.alias("reasons"),
    )


def build_star_b(validated: DataFrame, version: list[str] | None = None) -> dict[str, DataFrame]:
    """The four star B tables from validated snapshot rows (accepted ones only).

    ``version`` columns (for example ``["snapshot_date"]``) are kept on every
    table, and dimensions are distinct within a version.
    """
    version = list(version or [])
    accepted = validated.where(F.size("reasons") == 0).select(
        *version,
        "feed",
        "animal_id",
        F.col("_name").alias("name"),
        F.col("_dob").alias("dob"),
        F.col("_reprod").alias("reprod"),
        F.col("_gender").alias("gender"),
        "animal_type",
        "breed",
        "color",
        F.col("_ts").alias("datetime"),
        "outcome_type",
        F.year("_ts").cast("smallint").alias("year_recorded"),
        F.month("_ts").cast("smallint").alias("month_recorded"),
        # the remaining raw fields keep copies of different records apart
        "monthyear",
        "age_upon_outcome",
        F.col("datetime").alias("_datetime_text"),
        F.col("date_of_birth").alias("_dob_text"),
    )
    keyed = with_dense_keys(accepted, "_key")
    animal = keyed.select(
        *version,
        F.col("_key").alias("animal_key"),
        "animal_id",
        "name",
        "dob",
        "reprod",
        "gender",
        "animal_type",
        "breed",
        "color",
        "datetime",
    )
    outcome_dim = with_dense_keys(
        accepted.where("outcome_type IS NOT NULL").select(*version, "outcome_type").distinct(),
        "outcome_type_key",
        rows_unique=True,
    ).select(*version, "outcome_type_key", "outcome_type")
    date_dim = with_dense_keys(
        accepted.select(*version, "year_recorded", "month_recorded").distinct(),
        "date_key",
        rows_unique=True,
    ).select(*version, "date_key", "year_recorded", "month_recorded")
    fact = (
        keyed.join(outcome_dim, [*version, "outcome_type"], "left")
        .join(date_dim, [*version, "year_recorded", "month_recorded"])
        .select(
            *version,
            F.col("_key").alias("outcome_id"),
            F.col("_key").alias("animal_key"),
            "date_key",
            "outcome_type_key",
        )
    )
    return {
        "animaldimension": animal,
        "outcomedimension": outcome_dim,
        "datedimension": date_dim,
        "outcomesfact": fact,
    }


def resolved_facts(tables: dict[str, DataFrame], version: list[str] | None = None) -> DataFrame:
    """Fact rows with their keys and the natural values they point to."""
    version = list(version or [])
    fact = tables["outcomesfact"]
    return (
        fact.join(tables["animaldimension"].select(*version, "animal_key", "animal_id", "animal_type", "datetime"), [*version, "animal_key"])
        .join(tables["datedimension"], [*version, "date_key"])
        .join(tables["outcomedimension"], [*version, "outcome_type_key"], "left")
        .select(*version, *RESOLVED_FACT_COLUMNS)
    )


def monthly_outcomes(validated: DataFrame) -> DataFrame:
    """Facts per recorded year, month and outcome type; each accepted row is one fact, so no table is built."""
    year, month = F.year("_ts").cast("smallint"), F.month("_ts").cast("smallint")
    return (
        validated.where(F.size("reasons") == 0)
        .groupBy(year.alias("year_recorded"), month.alias("month_recorded"), "outcome_type")
        .agg(F.count(F.lit(1)).alias("facts"))
    )


def star_b_checks(tables: dict[str, DataFrame]) -> list[checks.Check]:
    """Unique, not-null and foreign-key checks of the star B declaration."""
    a, o, d, f = (tables[t] for t in STAR_B_TABLES)
    return [
        checks.primary_key("animaldimension", a, "animal_key"),
        checks.primary_key("outcomedimension", o, "outcome_type_key"),
        checks.primary_key("datedimension", d, "date_key"),
        checks.primary_key("outcomesfact", f, "outcome_id"),
        checks.not_null("animaldimension", a, ["animal_type"]),
        checks.not_null("outcomedimension", o, ["outcome_type"]),
        checks.not_null("datedimension", d, ["year_recorded", "month_recorded"]),
        checks.foreign_key("outcomesfact", f, "animal_key", "animaldimension", a, "animal_key"),
        checks.foreign_key("outcomesfact", f, "date_key", "datedimension", d, "date_key"),
        checks.foreign_key("outcomesfact", f, "outcome_type_key", "outcomedimension", o, "outcome_type_key"),
    ]


def rejected_snapshot_rows(validated: DataFrame) -> DataFrame:
    """Rejected snapshot rows as landed, with their reasons."""
    return validated.where(F.size("reasons") > 0).select(
        *[c for c in validated.columns if not c.startswith("_")]
    )


def refresh_star_b(spark: SparkSession, rows: DataFrame, root: str) -> dict[str, int]:
    """Rebuild star B from one day's snapshot rows and publish it under ``root``, replacing the previous tables.

    Rejected rows are written next to the new version; the dimensions are
    written before the fact; the unique, not-null and foreign-key checks run
    on the written tables; only then does the new version become current.
    Returns rows written per table and the rejected count.
    """
    shared_dir(spark)
    # every table and the rejects read the validated rows; type them once
    validated = validate_snapshot_rows(rows).checkpoint()
    tables = build_star_b(validated)

    def check(written: dict[str, DataFrame], version_dir: str) -> None:
        summary = checks.run_checks(spark, star_b_checks(written), f"{version_dir}/_offending")
        failed = [r["check"] for r in summary.collect() if not r["passed"]]
        if failed:
            raise ValueError(f"star B checks failed: {failed}")

    obs = Observation("rejected")
    extra = {
        "rejected": rejected_snapshot_rows(validated).observe(obs, F.count(F.lit(1)).alias("rows"))
    }
    counts = publish_tables(spark, root, {**extra, **tables}, check=check)
    counts.pop("rejected", None)
    counts["rejected"] = int(obs.get["rows"])
    log.info("star B refreshed: %s", counts)
    return counts


# DuckDB: accepted rows of one snapshot day, typed the way ``validate_snapshot_rows`` does.
SNAPSHOT_ACCEPTED_CTES = r"""
typed AS (
  SELECT *,
    CASE WHEN regexp_matches(datetime, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
      THEN try_strptime(datetime, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS ts,
    CASE WHEN regexp_matches(date_of_birth, '^\d{4}-\d{2}-\d{2}$')
           THEN CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(date_of_birth, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
           THEN CAST(try_strptime(date_of_birth, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS DATE) END AS dob
  FROM outcome_snapshots WHERE snapshot_date = DATE '2026-12-04'
),
accepted AS (
  SELECT * FROM typed
  WHERE animal_type IS NOT NULL AND ts IS NOT NULL AND (date_of_birth IS NULL OR dob IS NOT NULL)
    AND coalesce(len(string_split(sex_upon_outcome, ' ')), 0) <= 2
)"""

SNAPSHOT_MONTHLY_OUTCOMES_SQL = (
    "WITH "
    + SNAPSHOT_ACCEPTED_CTES
    + """
SELECT CAST(year(ts) AS SMALLINT) AS year_recorded, CAST(month(ts) AS SMALLINT) AS month_recorded, outcome_type,
  COUNT(*) AS facts
FROM accepted GROUP BY ALL"""
)
