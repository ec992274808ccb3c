"""One star from two sources: an outcome that both the exports and the API know counts once.

An event is an animal id, animal type and outcome time. The API is corrected at its source, so an event found
there takes its API rows; only the outcome subtype, which the API lacks, comes from the exports. All other
events take their export rows. Month and year are those of the outcome time, as the API has no month text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelterstar.operators.keys import with_dense_keys, with_stored_keys
from shelterstar.plans import checks
from shelterstar.plans.cleaning import SUBTYPE_FILL, read_accepted, read_rejected, write_clean_outcomes
from shelterstar.plans.publish import commit, current_version, new_version_id
from shelterstar.plans.star_a import ANIMAL_COLUMNS, EVENT_KEY
from shelterstar.plans.star_b import rejected_snapshot_rows, validate_snapshot_rows

FACT_COLUMNS: tuple[str, ...] = (
    "outcomesfact_key", "source", "animal_id", "animal_type", "animal_name", "dob", "breed", "color", "reprod", "gender",
    "timestmp", "outcome_type", "outcome_subtype", "monthh", "yearr",
)


def combine_sources(exports: DataFrame, api: DataFrame) -> DataFrame:
    """The rows of the combined star from cleaned export rows and validated snapshot rows, each distinct row once.

    Rows of both sources are exchanged once, by event. What an event's rows say about each other comes from windows over that
    exchange, and equal rows, which share an event, meet in it too.
    """
    typed = api.where(F.size("reasons") == 0).select(
        "animal_id", "animal_type", "breed", "color", "outcome_type",
        F.col("_name").alias("animal_name"),
        F.col("_dob").alias("dob"),
        F.col("_reprod").alias("reprod"),
        F.col("_gender").alias("gender"),
        F.col("_ts").alias("timestmp"),
        F.lit(None).cast("string").alias("outcome_subtype"),
    )
    columns = [*ANIMAL_COLUMNS, "outcome_type", "outcome_subtype"]
    exported = exports.select(F.lit(False).alias("_api"), *columns)
    rows = exported.unionByName(typed.select(F.lit(True).alias("_api"), *columns)).dropna(subset=list(EVENT_KEY))
    event, outcome = Window.partitionBy(*EVENT_KEY), Window.partitionBy(*EVENT_KEY, "outcome_type")
    # one subtype is known if the smallest and the greatest are the same; API rows have none of their own
    subtype = F.when(F.col("outcome_subtype") != SUBTYPE_FILL, F.col("outcome_subtype"))
    known = rows.withColumn("_served", F.max("_api").over(event)).withColumns(
        {"_low": F.min(subtype).over(outcome), "_high": F.max(subtype).over(outcome)}
    )
    only = F.coalesce(F.when(F.col("_low") == F.col("_high"), F.col("_low")), F.lit(SUBTYPE_FILL))
    kept = known.where(F.col("_api") == F.col("_served")).select(
        "_api", *ANIMAL_COLUMNS, "outcome_type", F.when(F.col("_api"), only).otherwise(F.col("outcome_subtype")).alias("outcome_subtype")
    )
    return kept.distinct().select(
        F.when(F.col("_api"), "api").otherwise("exports").alias("source"), *columns,
        F.monthname(F.to_date("timestmp")).alias("monthh"), F.year("timestmp").alias("yearr"),
    )


def load_combined_star(spark: SparkSession, records: DataFrame, snapshot: DataFrame, root: str) -> DataFrame:
    """Load raw export rows and one day's raw snapshot rows into a star under ``root``; its facts with resolved values.

    Rejected rows of both sources go to ``root/quarantine`` with their source and reasons. The dimensions are written before the
    facts, and the star becomes current only after its keys and references have been checked.
    """
    write_clean_outcomes(records, f"{root}/clean")
    validate_snapshot_rows(snapshot).write.parquet(f"{root}/validated_snapshot")
    validated = spark.read.parquet(f"{root}/validated_snapshot")
    rejected = read_rejected(spark, f"{root}/clean").withColumn("source", F.lit("exports"))
    rejected = rejected.unionByName(rejected_snapshot_rows(validated).withColumn("source", F.lit("api")), allowMissingColumns=True)
    rejected.write.parquet(f"{root}/quarantine")

    version = new_version_id()
    folder = f"{root}/versions/{version}"

    def store(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = store("combined_rows", combine_sources(read_accepted(spark, f"{root}/clean"), validated))
    staged = store("temp_table", with_stored_keys(rows, "temp_key"))
    animal = store("animal_dim_info", staged.select(F.col("temp_key").alias("animal_dim_key"), "source", *ANIMAL_COLUMNS))
    outcome_values, timing_values = ["outcome_type", "outcome_subtype"], ["monthh", "yearr"]
    outcome = store("outcome_dim", with_dense_keys(staged.select(*outcome_values).distinct(), "outcome_dim_key", rows_unique=True))
    timing = store("timing_dim", with_dense_keys(staged.select(*timing_values).distinct(), "time_dim_key", rows_unique=True))
    s = staged.alias("s")
    fact = store(
        "outcome_fact",
        s.join(outcome, [F.col(f"s.{c}").eqNullSafe(outcome[c]) for c in outcome_values])
        .join(timing, [F.col(f"s.{c}") == timing[c] for c in timing_values])
        .select(F.col("temp_key").alias("outcomesfact_key"), F.col("temp_key").alias("animal_dim_key"), "outcome_dim_key", "time_dim_key"),
    )
    dimensions = {"animal_dim_info": (animal, "animal_dim_key"), "outcome_dim": (outcome, "outcome_dim_key"), "timing_dim": (timing, "time_dim_key")}
    tests = [checks.primary_key("outcome_fact", fact, "outcomesfact_key")]
    for name, (table, key) in dimensions.items():
        tests += [checks.primary_key(name, table, key), checks.foreign_key("outcome_fact", fact, key, name, table, key)]
    failed = [r["check"] for r in checks.run_checks(spark, tests, f"{folder}/offending").collect() if not r["passed"]]
    if failed:
        raise ValueError(f"combined star checks failed, version {version} not published: {failed}")
    commit(spark, root, version)
    return combined_facts(spark, root)


def combined_facts(spark: SparkSession, root: str) -> DataFrame:
    """The facts of the current combined star under ``root`` with the values that their keys resolve to."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no combined star has been published under {root}")
    read = lambda table: spark.read.parquet(f"{root}/versions/{version}/{table}")
    facts = read("outcome_fact").join(read("animal_dim_info"), "animal_dim_key")
    return facts.join(read("outcome_dim"), "outcome_dim_key").join(read("timing_dim"), "time_dim_key").select(*FACT_COLUMNS)
