"""Jobs around star B: the daily refresh, a backfill of every snapshot date, and an incremental merge.

All three are restartable. The daily refresh overwrites only its day's
snapshot partition and publishes a new star B version atomically; the
backfill records each finished date and skips it on the next run; the merge
keeps one committed state per merged date and resumes after the last one.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterstar.functions import run_date_in_zone
from shelterstar.operators.keys import with_dense_keys
from shelterstar.plans import api_pages as api
from shelterstar.plans import checks
from shelterstar.plans.publish import commit, committed_versions, new_version_id, read_current
from shelterstar.plans.star_b import (
    STAR_B_TABLES,
    refresh_star_b,
    resolved_facts,
    star_b_checks,
    validate_snapshot_rows,
)

log = logging.getLogger(__name__)


def with_retry(step: str, fn: Callable[[], object], retries: int = 1, wait_seconds: float = 5.0):
    """Run one step, retrying it ``retries`` times after a failure."""
    for attempt in range(retries + 1):
        try:
            return fn()
        except Exception:
            if attempt == retries:
                raise
            log.warning("step %s failed, retrying in %.0f s", step, wait_seconds, exc_info=True)
            time.sleep(wait_seconds)
    return None


def daily_refresh(
    spark: SparkSession,
    pages: DataFrame,
    root: str,
    run_date: date,
    publish: Callable[[dict[str, DataFrame]], object] | None = None,
) -> tuple[DataFrame, dict[str, object]]:
    """Extract the day's pages to its snapshot partition, rebuild star B from it, and publish.

    Steps run in order, each retried once: extract (snapshot CSV partition and
    quarantine), then star B (rejects, dimensions, fact, checks, atomic
    switch), then ``publish`` (for example ``sources.jdbc.publish_jdbc``) with
    the new tables. Returns the resolved fact rows and per-step counts.
    """
    report: dict[str, object] = {}
    snapshots, quarantine, star = f"{root}/snapshots", f"{root}/quarantine", f"{root}/star_b"

    def extract():
        records = api.extract_snapshot(spark, pages, snapshots, quarantine, snapshot_date=run_date)
        return {f"{r['feed']}": int(r["records"]) for r in records.collect()}

    report["extract"] = with_retry("extract", extract)
    rows = api.read_snapshot_csv(spark, snapshots, [run_date])
    report["star_b"] = with_retry("star_b", lambda: refresh_star_b(spark, rows, star))
    tables = {t: read_current(spark, star, t) for t in STAR_B_TABLES}
    if publish is not None:
        report["publish"] = with_retry("publish", lambda: publish(tables))
    log.info("daily refresh %s: %s", run_date, report)
    return resolved_facts(tables), report


def live_refresh(
    spark: SparkSession,
    urls: dict[str, str],
    root: str,
    limit: int = 50_000,
    headers: dict[str, str] | None = None,
    zone: str = "America/Denver",
) -> tuple[DataFrame, dict[str, object]]:
    """Request all records of the feeds in ``urls``, keep them as today's snapshot and rebuild star B from it.

    Each step is retried once. A page that still fails, or is no JSON array,
    fails the run before anything is replaced. Today is the date in ``zone``;
    a rerun replaces only that day's snapshot. Returns the resolved fact rows,
    and the records per feed and rows per table.
    """
    snapshots, star = f"{root}/snapshots", f"{root}/star_b"
    day = spark.range(1).select(run_date_in_zone(zone).cast("date")).first()[0]

    def fetch():
        rows, records = api.fetch_all_records(spark, urls, f"{root}/fetched/{new_version_id()}", limit, headers)
        api.write_snapshot_csv(rows.withColumn("snapshot_date", F.lit(day)), snapshots, [day])
        return records

    report = {"records": with_retry("fetch", fetch)}
    rows = api.read_snapshot_csv(spark, snapshots, [day])
    report["star_b"] = with_retry("star_b", lambda: refresh_star_b(spark, rows, star))
    log.info("live refresh %s: %s", day, report)
    return resolved_facts({t: read_current(spark, star, t) for t in STAR_B_TABLES}), report


# -- backfill ----------------------------------------------------------------------------------

BACKFILL_REPORT = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("rejected", T.LongType(), False),
    ]
)


def completed_dates(spark: SparkSession, root: str) -> list[str]:
    """Snapshot dates whose star B version is complete (one marker file each)."""
    return committed_versions(spark, root)


def snapshot_backfill(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Build one star B version per snapshot date not yet done, oldest first; report every date's versions.

    Each date is refreshed, checked and published by itself under ``<root>/dates/<date>``. Its row counts are stored next,
    and its marker comes last, so a run that stops loses at most the date it was working on. Rows without a snapshot date are left out.
    """
    done = set(completed_dates(spark, root))
    dates = [r[0] for r in snapshots.where("snapshot_date IS NOT NULL").select("snapshot_date").distinct().collect()]
    for day in sorted(d for d in dates if d.isoformat() not in done):
        rows = snapshots.where(F.col("snapshot_date") == F.lit(day))
        counts = refresh_star_b(spark, rows, f"{root}/dates/{day.isoformat()}")
        report = [(day, table, counts[table], counts["rejected"]) for table in STAR_B_TABLES]
        spark.createDataFrame(report, BACKFILL_REPORT).coalesce(1).write.mode("overwrite").parquet(f"{root}/report/{day.isoformat()}")
        commit(spark, root, day.isoformat())
        log.info("backfill built %s: %s", day, counts)
    return backfill_report(spark, root)


def backfill_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (snapshot date, table) of the finished versions, with that date's rejected rows."""
    done = completed_dates(spark, root)
    if not done:
        return spark.createDataFrame([], BACKFILL_REPORT)
    return spark.read.schema(BACKFILL_REPORT).parquet(*[f"{root}/report/{day}" for day in done])


# -- incremental merge ----------------------------------------------------------------------------

MERGE_KEY: tuple[str, ...] = ("feed", "animal_id", "_datetime_text")
MERGE_VALUES: tuple[str, ...] = (
    "name",
    "dob",
    "reprod",
    "gender",
    "animal_type",
    "breed",
    "color",
    "datetime",
    "outcome_type",
    "year_recorded",
    "month_recorded",
    "monthyear",
    "age_upon_outcome",
    "_dob_text",
)
STATE_COLUMNS: tuple[str, ...] = ("_key",) + MERGE_KEY + MERGE_VALUES + ("first_loaded",)


def _accepted_rows(snapshots: DataFrame) -> DataFrame:
    """Accepted snapshot rows in the shape star B is built from (see ``build_star_b``)."""
    v = validate_snapshot_rows(snapshots).where(F.size("reasons") == 0)
    return v.select(
        "snapshot_date",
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
        "monthyear",
        "age_upon_outcome",
        F.col("datetime").alias("_datetime_text"),
        F.col("date_of_birth").alias("_dob_text"),
    )


def merge_state_tables(state: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four star B tables of a merge state."""
    animal = state.select(
        F.col("_key").alias("animal_key"), "animal_id", "name", "dob", "reprod", "gender", "animal_type", "breed",
        "color", "datetime",
    )
    fact = (
        state.join(dims["outcomedimension"], "outcome_type", "left")
        .join(dims["datedimension"], ["year_recorded", "month_recorded"])
        .select(F.col("_key").alias("outcome_id"), F.col("_key").alias("animal_key"), "date_key", "outcome_type_key")
    )
    return {
        "animaldimension": animal,
        "outcomedimension": dims["outcomedimension"],
        "datedimension": dims["datedimension"],
        "outcomesfact": fact,
    }


def _grow_dimension(spark, old: DataFrame | None, values: DataFrame, key: str, cols: list[str]) -> DataFrame:
    if old is None:
        return with_dense_keys(values.distinct(), key, rows_unique=True).select(key, *cols)
    start = int(old.agg(F.max(key)).first()[0] or 0) + 1
    new = values.distinct().join(old.select(*cols), cols, "left_anti")
    return old.unionByName(with_dense_keys(new, key, start=start, rows_unique=True).select(key, *cols))


def merge_day(spark: SparkSession, state: DataFrame | None, day_rows: DataFrame, day: date) -> DataFrame:
    """The merge state after applying one day's accepted rows to ``state``.

    Per record key (feed, animal_id, datetime text) the distinct rows of both
    sides are compared. Equal ones keep their surrogate keys; a key with one
    distinct row on either side that differs is updated in place; for any other
    difference all its rows are replaced. Copies of a row are numbered and
    matched one to one, so only extra copies are added or removed.
    """
    new = day_rows.select(*MERGE_KEY, *MERGE_VALUES)
    if state is None:
        keyed = with_dense_keys(new, "_key")
        return keyed.withColumn("first_loaded", F.lit(day)).select(*STATE_COLUMNS)
    row = [*MERGE_KEY, *MERGE_VALUES]
    unknown = {"_key": F.lit(None).cast("long"), "first_loaded": F.lit(None).cast("date"), "_new": F.lit(True)}
    both = state.select(*STATE_COLUMNS, F.lit(False).alias("_new")).unionByName(new.withColumns(unknown))
    # dealt out by record once; every window below stays within a record
    copies, alike, record = Window.partitionBy(*row, "_new").orderBy("_key"), Window.partitionBy(*row), Window.partitionBy(*MERGE_KEY)
    numbered = (
        both.repartition(*MERGE_KEY)
        .withColumn("_copy", F.row_number().over(copies))
        .withColumn("_one_sided", F.min("_new").over(alike) == F.max("_new").over(alike))
    )
    first = F.col("_copy") == 1

    def distinct_rows(condition: Column) -> Column:
        return F.count(F.when(first & condition, 1)).over(record)

    compared = numbered.withColumns(
        {"_differ": distinct_rows(F.col("_one_sided")), "_o": distinct_rows(~F.col("_new")), "_n": distinct_rows(F.col("_new"))}
    )
    same, update = F.col("_differ") == 0, (F.col("_o") == 1) & (F.col("_n") == 1)
    # rows that keep their key meet their earlier copy: by all values if the record is the same, else by record
    meets = Window.partitionBy(*MERGE_KEY, "_values", "_copy")
    matched = (
        compared.withColumn("_values", F.when(same, F.struct(*MERGE_VALUES)))
        .withColumns({c: F.when(same | update, F.max(c).over(meets)) for c in ("_key", "first_loaded")})
        .where("_new")
        .select("_key", *row, "first_loaded")
    )
    start = int(state.agg(F.max("_key")).first()[0] or 0) + 1
    # reading the same columns as for the kept rows lets Spark reuse their exchange
    inserted = matched.where("_key IS NULL AND first_loaded IS NULL").select(*row)
    inserts = with_dense_keys(inserted, "_key", start=start).withColumn("first_loaded", F.lit(day))
    return matched.where("_key IS NOT NULL").select(*STATE_COLUMNS).unionByName(inserts.select(*STATE_COLUMNS))


def incremental_star_merge(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Merge each snapshot date, in order, into star B; resume after the last merged date.

    Each merged date's state, dimensions and checks are written as one new
    version and committed at once; the commit marker records the date. Dates
    at or before the last committed one are skipped, so reapplying them
    changes nothing. Returns the fact rows with resolved values and the date
    each row was first loaded.
    """
    merged = committed_versions(spark, root)
    state = dims = None
    if merged:
        last = merged[-1]
        state = spark.read.parquet(f"{root}/versions/{last}/state")
        dims = {t: spark.read.parquet(f"{root}/versions/{last}/{t}") for t in ("outcomedimension", "datedimension")}
    accepted = _accepted_rows(snapshots)
    all_dates = sorted(r[0] for r in snapshots.select("snapshot_date").distinct().collect())
    for day in all_dates:
        if merged and day.isoformat() <= merged[-1]:
            continue
        day_rows = accepted.where(F.col("snapshot_date") == F.lit(day))
        new_state = merge_day(spark, state, day_rows, day)
        version_dir = f"{root}/versions/{day.isoformat()}"
        new_state.write.mode("overwrite").parquet(f"{version_dir}/state")
        state = spark.read.parquet(f"{version_dir}/state")
        outcome_dim = _grow_dimension(
            spark, None if dims is None else dims["outcomedimension"],
            state.where("outcome_type IS NOT NULL").select("outcome_type"), "outcome_type_key", ["outcome_type"],
        )
        date_dim = _grow_dimension(
            spark, None if dims is None else dims["datedimension"],
            state.select("year_recorded", "month_recorded"), "date_key", ["year_recorded", "month_recorded"],
        )
        outcome_dim.write.mode("overwrite").parquet(f"{version_dir}/outcomedimension")
        date_dim.write.mode("overwrite").parquet(f"{version_dir}/datedimension")
        dims = {t: spark.read.parquet(f"{version_dir}/{t}") for t in ("outcomedimension", "datedimension")}
        tables = merge_state_tables(state, dims)
        summary = checks.run_checks(spark, star_b_checks(tables), f"{version_dir}/offending")
        failed = [r["check"] for r in summary.collect() if not r["passed"]]
        if failed:
            raise ValueError(f"merge of {day} fails checks: {failed}")
        commit(spark, root, day.isoformat())
        log.info("merged snapshot %s", day)
    if state is None:
        return spark.createDataFrame([], "outcome_id bigint")
    tables = merge_state_tables(state, dims)
    facts = resolved_facts(tables)
    first_loaded = state.select(F.col("_key").alias("outcome_id"), "first_loaded")
    return facts.join(first_loaded, "outcome_id").select(
        "outcome_id", "animal_key", "animal_id", "animal_type", "datetime", "year_recorded", "month_recorded",
        "outcome_type", "first_loaded",
    )

