"""Star A: staging, animal, outcome and timing dimensions, and the outcome fact.

Table shapes follow the warehouse DDL: ``temp_table`` holds every accepted
row, ``animal_dim_info`` one row per staging row (an outcome event, not an
animal), ``outcome_dim`` the distinct outcome type and subtype pairs,
``timing_dim`` the distinct month text and year pairs, and ``outcome_fact``
one row per match of a staging row to all three dimensions. The fact join
uses plain equality, so a staging row with a null outcome type, month, year,
id, animal type or time gets no fact, and ``k`` staging rows that share an
animal id, type and time match each other's animal rows, giving ``k * k``
facts.

Reports that only count facts do not need those pairs: a staging row with
all join columns present yields exactly ``k`` facts, where ``k`` is the
number of staging rows with its animal id, type and time. ``weighted_facts``
gives the columns that a report needs with that weight, which keeps report work linear in the
input even where event keys repeat heavily.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from shelterstar.operators.keys import with_dense_keys, with_stored_keys
from shelterstar.plans.cleaning import CLEAN_COLUMNS

log = logging.getLogger(__name__)

ANIMAL_COLUMNS: tuple[str, ...] = (
    "animal_id",
    "animal_type",
    "animal_name",
    "dob",
    "breed",
    "color",
    "reprod",
    "gender",
    "timestmp",
)
STAGING_COLUMNS: tuple[str, ...] = ANIMAL_COLUMNS + ("monthh", "yearr", "outcome_type", "outcome_subtype")
EVENT_KEY: tuple[str, ...] = ("animal_id", "animal_type", "timestmp")
FACT_JOIN_COLUMNS: tuple[str, ...] = EVENT_KEY + ("outcome_type", "monthh", "yearr")

# Table names, in load order: dimensions and staging first, the fact last.
STAR_A_TABLES: tuple[str, ...] = (
    "timing_dim",
    "animal_dim_info",
    "outcome_dim",
    "temp_table",
    "outcome_fact",
)


@dataclass
class StarA:
    temp_table: DataFrame
    animal_dim_info: DataFrame
    outcome_dim: DataFrame
    timing_dim: DataFrame
    outcome_fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_A_TABLES}


def build_star_a(clean: DataFrame) -> StarA:
    """All five tables of star A from cleaned rows, with dense keys from 1."""
    staging = with_dense_keys(clean.select(*STAGING_COLUMNS), "temp_key")
    animal = staging.select(F.col("temp_key").alias("animal_dim_key"), *ANIMAL_COLUMNS)
    outcome_dim = with_dense_keys(
        clean.select("outcome_type", "outcome_subtype").distinct(), "outcome_dim_key", rows_unique=True
    )
    timing_dim = with_dense_keys(
        clean.select("monthh", "yearr").distinct(), "time_dim_key", rows_unique=True
    )
    fact = number_facts(fact_pairs(staging, animal, outcome_dim, timing_dim))
    return StarA(staging, animal, outcome_dim, timing_dim, fact)


def fact_pairs(staging: DataFrame, animal: DataFrame, outcome_dim: DataFrame, timing_dim: DataFrame) -> DataFrame:
    """Replace each staging row's natural keys by the three dimension keys.

    The two small dimensions are joined without a hint: Spark broadcasts them
    when their measured size is under the broadcast threshold and falls back
    to a shuffle join otherwise.
    """
    keyed = (
        staging.select("temp_key", *EVENT_KEY, "outcome_type", "outcome_subtype", "monthh", "yearr")
        .join(outcome_dim, ["outcome_type", "outcome_subtype"])
        .join(timing_dim, ["monthh", "yearr"])
        .select("temp_key", *EVENT_KEY, "outcome_dim_key", "time_dim_key")
    )
    return keyed.join(animal.select("animal_dim_key", *EVENT_KEY), list(EVENT_KEY)).select(
        "temp_key", "animal_dim_key", "outcome_dim_key", "time_dim_key"
    )


def number_facts(pairs: DataFrame) -> DataFrame:
    """The fact rows of ``fact_pairs`` with their own dense key. Reads ``pairs`` twice."""
    return with_dense_keys(
        pairs, "outcomesfact_key", order_by=["temp_key", "animal_dim_key"], rows_unique=True
    ).select("outcomesfact_key", "outcome_dim_key", "animal_dim_key", "time_dim_key")


def pairing_key(clean: DataFrame) -> list[str]:
    """Columns on which staging rows meet animal rows; rows that carry their ``source_file`` meet within it."""
    return [*EVENT_KEY, *(["source_file"] if "source_file" in clean.columns else [])]


def _event_groups(clean: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Staging rows with a known event key, counted per event key, ``columns`` and whether they produce facts."""
    wanted = list(dict.fromkeys([*pairing_key(clean), *columns]))
    produces = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in FACT_JOIN_COLUMNS))
    known = clean.where(" AND ".join(f"{c} IS NOT NULL" for c in EVENT_KEY))
    return known.select(*wanted, produces.alias("_produces")).groupBy(*wanted, "_produces").agg(F.count(F.lit(1)).alias("_rows"))


def weighted_facts(clean: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the staging rows that produce facts, with ``k``, the number of facts behind each line.

    Summing ``k`` over any grouping of these lines counts outcome facts exactly as
    the materialised fact table would. The outcome and timing columns come from
    the staging row; the animal row of each of its facts has the same id, type
    and time. The input is read once: rows are counted per event key and
    ``columns`` before they are exchanged, and the event's total comes from a window over those counts.
    Lines that were weighted and stored before, so that several reports share them, are taken as they are.
    """
    if "k" in clean.columns:
        return clean.select(*columns, "k")
    event_rows = F.sum("_rows").over(Window.partitionBy(*pairing_key(clean)))
    counted = _event_groups(clean, columns).withColumn("k", F.col("_rows") * event_rows)
    return counted.where("_produces").select(*columns, "k")


def animals_with_facts(clean: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the animal rows that have at least one outcome fact; rows alike in event and ``columns`` come once or twice."""
    matched = F.bool_or("_produces").over(Window.partitionBy(*pairing_key(clean)))
    return _event_groups(clean, columns).withColumn("_matched", matched).where("_matched").select(*columns)


def _write(df: DataFrame, path: str, mode: str, **metrics) -> int | dict[str, int]:
    """Write ``df`` and return its row count (and any extra ``metrics``), observed while writing."""
    obs = Observation(path.rsplit("/", 1)[-1])
    extra = [expr.alias(name) for name, expr in metrics.items()]
    df.observe(obs, F.count(F.lit(1)).alias("rows"), *extra).write.mode(mode).parquet(path)
    if metrics:
        return {k: int(v or 0) for k, v in obs.get.items()}
    return int(obs.get["rows"])


def load_star_a(spark: SparkSession, clean: DataFrame, root: str, stored: bool = False) -> dict[str, int]:
    """Load cleaned rows into an empty star A published under ``root``; return rows per table.

    Rows are stored before they are numbered, so that keys come from their
    positions; set ``stored`` when ``clean`` reads whole Parquet files already. The tables are written as a new version: staging and the three
    dimensions first, then the fact, built from the written tables so it
    references exactly the stored keys. The primary-key and foreign-key
    checks then run on the written tables, and only if they pass is the
    version committed (see ``publish``). The count of staging rows without a
    fact is reported as ``staging_without_fact``.
    """
    from shelterstar.plans import checks
    from shelterstar.plans.publish import commit, new_version_id

    version = new_version_id()
    out_dir = f"{root}/versions/{version}"
    counts: dict[str, int] = {}
    rows = clean.select(*STAGING_COLUMNS)
    if not stored:
        rows.write.parquet(f"{out_dir}/staged_rows")
        rows = spark.read.parquet(f"{out_dir}/staged_rows")
    staging = with_stored_keys(rows, "temp_key")
    without_fact = F.sum(F.expr(" OR ".join(f"{c} IS NULL" for c in FACT_JOIN_COLUMNS)).cast("long"))
    written = _write(staging, f"{out_dir}/temp_table", "overwrite", staging_without_fact=without_fact)
    counts["temp_table"] = written["rows"]
    staged = spark.read.parquet(f"{out_dir}/temp_table")
    animal = staged.select(F.col("temp_key").alias("animal_dim_key"), *ANIMAL_COLUMNS)
    counts["animal_dim_info"] = _write(animal, f"{out_dir}/animal_dim_info", "overwrite")
    timing_dim = with_dense_keys(
        staged.select("monthh", "yearr").distinct(), "time_dim_key", rows_unique=True
    )
    counts["timing_dim"] = _write(timing_dim, f"{out_dir}/timing_dim", "overwrite")
    outcome_dim = with_dense_keys(
        staged.select("outcome_type", "outcome_subtype").distinct(), "outcome_dim_key", rows_unique=True
    )
    counts["outcome_dim"] = _write(outcome_dim, f"{out_dir}/outcome_dim", "overwrite")
    pairs = fact_pairs(
        staged,
        spark.read.parquet(f"{out_dir}/animal_dim_info"),
        spark.read.parquet(f"{out_dir}/outcome_dim"),
        spark.read.parquet(f"{out_dir}/timing_dim"),
    )
    pairs.select("outcome_dim_key", "animal_dim_key", "time_dim_key").write.parquet(f"{out_dir}/fact_pairs")
    fact = with_stored_keys(spark.read.parquet(f"{out_dir}/fact_pairs"), "outcomesfact_key")
    counts["outcome_fact"] = _write(fact, f"{out_dir}/outcome_fact", "overwrite")
    star = _read_version(spark, out_dir)
    summary = checks.run_checks(spark, star_a_key_checks(star), f"{out_dir}/offending")
    failed = [r["check"] for r in summary.collect() if not r["passed"]]
    if failed:
        raise ValueError(f"star A checks failed, version {version} not published: {failed}")
    commit(spark, root, version)
    counts["staging_without_fact"] = written["staging_without_fact"]
    log.info("star A loaded: %s", counts)
    return counts


def star_a_key_checks(star: StarA) -> list:
    """Primary keys of the five tables and the three foreign keys of the fact."""
    from shelterstar.plans import checks

    return [
        checks.primary_key("temp_table", star.temp_table, "temp_key"),
        checks.primary_key("animal_dim_info", star.animal_dim_info, "animal_dim_key"),
        checks.primary_key("outcome_dim", star.outcome_dim, "outcome_dim_key"),
        checks.primary_key("timing_dim", star.timing_dim, "time_dim_key"),
        checks.primary_key("outcome_fact", star.outcome_fact, "outcomesfact_key"),
        checks.foreign_key(
            "outcome_fact", star.outcome_fact, "outcome_dim_key", "outcome_dim", star.outcome_dim, "outcome_dim_key"
        ),
        checks.foreign_key(
            "outcome_fact", star.outcome_fact, "animal_dim_key", "animal_dim_info", star.animal_dim_info,
            "animal_dim_key",
        ),
        checks.foreign_key(
            "outcome_fact", star.outcome_fact, "time_dim_key", "timing_dim", star.timing_dim, "time_dim_key"
        ),
    ]


def _read_version(spark: SparkSession, out_dir: str) -> StarA:
    return StarA(
        *(
            spark.read.parquet(f"{out_dir}/{name}")
            for name in ("temp_table", "animal_dim_info", "outcome_dim", "timing_dim", "outcome_fact")
        )
    )


def read_star_a(spark: SparkSession, root: str) -> StarA:
    """The committed current version of a star A published by ``load_star_a``."""
    from shelterstar.plans.publish import current_version

    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no star A has been published under {root}")
    return _read_version(spark, f"{root}/versions/{version}")


FACT_RESOLVED_COLUMNS: tuple[str, ...] = (
    "outcomesfact_key",
    "outcome_dim_key",
    "animal_dim_key",
    "time_dim_key",
    "animal_id",
    "animal_type",
    "timestmp",
    "outcome_type",
    "outcome_subtype",
    "monthh",
    "yearr",
)


def resolved_facts(star: StarA) -> DataFrame:
    """Fact rows with their keys and the natural values the keys resolve to."""
    return (
        star.outcome_fact.join(star.animal_dim_info.select("animal_dim_key", *EVENT_KEY), "animal_dim_key")
        .join(star.outcome_dim, "outcome_dim_key")
        .join(star.timing_dim, "time_dim_key")
        .select(*FACT_RESOLVED_COLUMNS)
    )


assert set(STAGING_COLUMNS) == set(CLEAN_COLUMNS)
