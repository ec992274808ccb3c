"""Loading star A: a full load into an empty star, integrity checks, and an incremental load.

The incremental load appends export files to an existing star, in ascending
name order. A file's facts match only its own animal rows, so a reloaded or
late file never multiplies facts of earlier files, and only unseen outcome
and timing values are added to the two small dimensions. Several files share
the Spark jobs that write them, but each file is committed on its own: it becomes
visible, in all tables at once, when its entry appears in the load log.
Entries are numbered and never overwritten. Of two loads at a time only one
gets the next number; the other starts again from the new state, so no file
is loaded twice and no key is given twice. An entry also holds the highest keys given
so far, so the star itself is not searched for them. A run that stops loses the files not yet in the log, which the next run loads
again.

A corrected export file is sent again as a later delivery. Its entry replaces
the file's earlier one: readers take a file's rows from its latest delivery
in the log, so they see the old rows or the new ones. Keys of replaced
rows are not used again. A file that arrives in parts has one entry per part.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterstar.operators.keys import with_dense_keys, with_stored_keys
from shelterstar.plans import checks
from shelterstar.plans.cleaning import (
    CLEAN_OUTCOMES_CTES,
    read_accepted,
    write_clean_outcomes,
)
from shelterstar.plans.publish import CommitConflict, append_to_log, hadoop_path, new_version_id
from shelterstar.plans.star_a import (
    ANIMAL_COLUMNS,
    EVENT_KEY,
    STAGING_COLUMNS,
    StarA,
    load_star_a,
    read_star_a,
    resolved_facts,
)
from shelterstar.plans.warehouse_reports import STAR_A_FACT_CTES
from shelterstar.sources.csv_exports import read_export_csv

log = logging.getLogger(__name__)

LOAD_REPORT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("rows", T.LongType(), False)]
)


def warehouse_load(spark: SparkSession, clean: DataFrame, root: str, stored: bool = False) -> DataFrame:
    """Load cleaned rows (see ``load_star_a``) into an empty star A published under ``root``; the fact rows, resolved.

    Rows written per table and staging rows without a fact are logged by
    ``load_star_a``; ``load_report`` gives them as a table.
    """
    load_star_a(spark, clean, root, stored)
    return resolved_facts(read_star_a(spark, root))


def load_export_folder(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load the headed export CSV files under ``folder`` into an empty star A under ``root/star``; the resolved facts.

    All files are one load. Rejected rows stay under ``root/clean`` with their
    file and reasons. A file that lacks a column fails the load before any
    table is published.
    """
    write_clean_outcomes(read_export_csv(spark, folder), f"{root}/clean")
    return warehouse_load(spark, read_accepted(spark, f"{root}/clean"), f"{root}/star", stored=True)


def load_report(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """Rows written per table (and staging rows without a fact) as a small table."""
    return spark.createDataFrame(sorted(counts.items()), LOAD_REPORT_SCHEMA)


# DuckDB: rows per table after a load (the counts ``load_star_a`` reports).
LOAD_ROW_COUNTS_SQL = (
    "WITH "
    + STAR_A_FACT_CTES
    + """
SELECT * FROM (
  SELECT 'animal_dim_info' AS table_name, COUNT(*) AS rows FROM clean
  UNION ALL SELECT 'outcome_dim', COUNT(*) FROM (SELECT DISTINCT outcome_type, outcome_subtype FROM clean)
  UNION ALL SELECT 'outcome_fact', COUNT(*) FROM fact
  UNION ALL SELECT 'temp_table', COUNT(*) FROM clean
  UNION ALL SELECT 'timing_dim', COUNT(*) FROM (SELECT DISTINCT monthh, yearr FROM clean)
)"""
)


def star_a_checks(star: StarA) -> list[checks.Check]:
    """The nine checks of star A: five primary keys, three foreign keys, one natural key."""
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
        checks.repeated_natural_key("animal_dim_info", star.animal_dim_info, list(EVENT_KEY)),
    ]


def star_integrity_checks(spark: SparkSession, root: str) -> DataFrame:
    """Run the nine star A checks on the star published under ``root``; offending rows go to ``root/offending``."""
    star = read_star_a(spark, root)
    return checks.run_checks(spark, star_a_checks(star), f"{root}/offending")


STAR_INTEGRITY_CHECKS_SQL = (
    "WITH "
    + CLEAN_OUTCOMES_CTES
    + """,
g AS (
  SELECT COUNT(*) AS n FROM clean
  WHERE animal_id IS NOT NULL AND animal_type IS NOT NULL AND timestmp IS NOT NULL
  GROUP BY animal_id, animal_type, timestmp HAVING COUNT(*) > 1
),
nk AS (SELECT CAST(coalesce(SUM(n), 0) AS BIGINT) AS v FROM g)
SELECT * FROM (VALUES
  ('temp_table primary key', 0, true),
  ('animal_dim_info primary key', 0, true),
  ('outcome_dim primary key', 0, true),
  ('timing_dim primary key', 0, true),
  ('outcome_fact primary key', 0, true),
  ('outcome_fact.outcome_dim_key references outcome_dim', 0, true),
  ('outcome_fact.animal_dim_key references animal_dim_info', 0, true),
  ('outcome_fact.time_dim_key references timing_dim', 0, true)
) AS t("check", violations, passed)
UNION ALL SELECT 'animal_dim_info natural key', v, v = 0 FROM nk"""
)


# -- incremental load ----------------------------------------------------------------------

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("batch", T.StringType(), False),
        T.StructField("staging_rows", T.LongType(), False),
        T.StructField("rejected_rows", T.LongType(), False),
        T.StructField("fact_rows", T.LongType(), False),
        T.StructField("delivery", T.IntegerType(), False),
        T.StructField("replaced_rows", T.LongType(), False),
        T.StructField("part", T.LongType(), False),
    ]
)
INCREMENTAL_TABLES: tuple[str, ...] = ("temp_table", "animal_dim_info", "outcome_dim", "timing_dim", "outcome_fact")
# Export files that share the jobs writing them. A batch costs dozens of jobs however little it holds, so it takes many files.
FILES_PER_BATCH = 4096
KEY_OF = {
    "temp_table": "temp_key",
    "animal_dim_info": "animal_dim_key",
    "outcome_dim": "outcome_dim_key",
    "timing_dim": "time_dim_key",
    "outcome_fact": "outcomesfact_key",
}


LOG_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [T.StructField(key, T.LongType()) for key in sorted(set(KEY_OF.values()))])


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return fs.exists(p)


def _read_log(spark: SparkSession, root: str) -> DataFrame:
    if not _exists(spark, f"{root}/log"):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).json(f"{root}/log")


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every committed delivery of a file, with its batch, its rows and the staging rows that it replaced."""
    return _read_log(spark, root).select(*LEDGER_SCHEMA.names)


def latest_deliveries(ledger: DataFrame) -> DataFrame:
    """The ledger row of the latest delivery of each file, or of each part of it."""
    latest = Window.partitionBy("source_file", "part").orderBy(F.desc("delivery"))
    return ledger.withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r")


def read_committed(spark: SparkSession, root: str, table: str, ledger: DataFrame | None = None) -> DataFrame | None:
    """A table of an incrementally loaded star, restricted to committed files.

    Rows of replaced deliveries are left out, but their dimension values stay.
    Tables read with the same ``ledger`` belong to the same state of the star.
    """
    path = f"{root}/tables/{table}"
    if not _exists(spark, path):
        return None
    ledger = read_ledger(spark, root) if ledger is None else ledger
    dimension = table in ("outcome_dim", "timing_dim")
    known = ledger if dimension else latest_deliveries(ledger)
    committed = F.broadcast(known.select("batch", "source_file").distinct())  # one row per export file
    rows = spark.read.parquet(path).join(committed, ["batch", "source_file"], "left_semi")
    return rows.drop("batch", "source_file") if dimension else rows.drop("batch")


def read_appended_star(spark: SparkSession, root: str) -> StarA:
    """The tables of an incrementally loaded star in one state; staging and animal rows carry their ``source_file``.

    Store what is computed from one state before reading the next one: within one plan Spark takes two reads of a folder for
    the same, even if files were added between them.
    """
    ledger = _read_log(spark, root).select(*LEDGER_SCHEMA.names)
    state = spark.createDataFrame(ledger.collect(), LEDGER_SCHEMA)  # one row per export file
    tables = {t: read_committed(spark, root, t, state) for t in INCREMENTAL_TABLES}
    if None in tables.values():
        raise FileNotFoundError(f"no export file has been loaded under {root}")
    return StarA(**tables)


def incremental_load(
    spark: SparkSession, raw: DataFrame, root: str, files_per_batch: int | None = None, delivery: int = 1, part: int = 0
) -> DataFrame:
    """Append the export files of ``raw`` not yet in the ledger to the star A under ``root``.

    Pending files are taken in ascending name order and committed one by one;
    ``files_per_batch`` of them (default: all) are written by the same jobs. Files sent again, corrected, are loaded with the next
    ``delivery`` number and replace their earlier rows; a delivery already
    loaded, or older than the one loaded, is skipped. Files that arrive in parts are
    told apart by ``part``. Returns the ledger rows written by this run.
    """
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    batches = []
    while True:
        done = read_ledger(spark, root).where((F.col("delivery") >= delivery) & (F.col("part") == part))
        loaded = {r[0] for r in done.select("source_file").collect()}
        files = [n for n in names if n not in loaded][:files_per_batch]
        if not files:
            return read_ledger(spark, root).where(F.col("batch").isin(batches))
        batches.append(new_version_id())
        try:
            _load_batch(spark, raw.where(F.col("source_file").isin(files)), root, batches[-1], delivery, part)
        except CommitConflict:
            log.warning("another load has committed files to %s; going on from there", root)


def _check_references(spark: SparkSession, fact: DataFrame, dimensions: dict[str, DataFrame], offending: str) -> None:
    """Raise unless every key of ``fact`` is in its dimension."""
    keys = [checks.foreign_key("outcome_fact", fact, KEY_OF[t], t, df, KEY_OF[t]) for t, df in dimensions.items()]
    failed = [r["check"] for r in checks.run_checks(spark, keys, offending).collect() if not r["passed"]]
    if failed:
        raise ValueError(f"star A checks failed, batch not committed: {failed}")


def _load_batch(spark: SparkSession, rows: DataFrame, root: str, batch: str, delivery: int, part: int) -> None:
    """Write the rows of some export files to all tables, then commit the files one by one."""
    entries = _read_log(spark, root).collect()  # one row per export file
    top = {key: max((e[key] for e in entries), default=0) for key in set(KEY_OF.values())}
    ledger = spark.createDataFrame([tuple(e)[: len(LEDGER_SCHEMA)] for e in entries], LEDGER_SCHEMA)
    write_clean_outcomes(rows, f"{root}/batches/{batch}")
    cleaned = spark.read.parquet(f"{root}/batches/{batch}/rows")
    accepted = cleaned.where("status = 'accepted'").select("source_file", *[F.col(f"clean_{c}").alias(c) for c in STAGING_COLUMNS])

    def append(table: str, df: DataFrame) -> DataFrame:
        rows = df.withColumn("batch", F.lit(batch))
        rows.write.mode("append").partitionBy("batch").parquet(f"{root}/tables/{table}")
        return spark.read.schema(rows.schema).parquet(f"{root}/tables/{table}").where(F.col("batch") == batch).drop("batch")

    staged = append("temp_table", with_stored_keys(accepted, "temp_key", top["temp_key"] + 1))
    animal = append("animal_dim_info", staged.select("source_file", F.col("temp_key").alias("animal_dim_key"), *ANIMAL_COLUMNS))
    whole = {}
    for table, cols in (("outcome_dim", ["outcome_type", "outcome_subtype"]), ("timing_dim", ["monthh", "yearr"])):
        known, key = read_committed(spark, root, table, ledger), KEY_OF[table]
        values = staged.groupBy(*cols).agg(F.min("source_file").alias("source_file"))
        if known is not None:
            values = values.join(known.select(*cols).alias("k"), [values[c].eqNullSafe(F.col(f"k.{c}")) for c in cols], "left_anti")
        new = append(table, with_dense_keys(values, key, start=top[key] + 1, rows_unique=True))
        top[key] += new.count()
        whole[table] = new.drop("source_file") if known is None else known.unionByName(new.drop("source_file"))

    pairs = (
        staged.select("source_file", *EVENT_KEY, "outcome_type", "outcome_subtype", "monthh", "yearr")
        .join(whole["outcome_dim"], ["outcome_type", "outcome_subtype"])
        .join(whole["timing_dim"], ["monthh", "yearr"])
        .join(animal.select("animal_dim_key", "source_file", *EVENT_KEY), ["source_file", *EVENT_KEY])
        .select("outcome_dim_key", "animal_dim_key", "time_dim_key", "source_file")
    )
    pairs.write.parquet(f"{root}/batches/{batch}/fact_pairs")
    stored_pairs = spark.read.parquet(f"{root}/batches/{batch}/fact_pairs")
    fact = append("outcome_fact", with_stored_keys(stored_pairs, "outcomesfact_key", top["outcomesfact_key"] + 1))
    _check_references(spark, fact, whole | {"animal_dim_info": animal}, f"{root}/offending/{batch}")

    counted = cleaned.groupBy("source_file").pivot("status", ["accepted", "rejected"]).count().fillna(0)
    facts = fact.groupBy("source_file").agg(F.count(F.lit(1)).alias("facts"))
    files = counted.join(facts, "source_file", "left").fillna(0).orderBy("source_file").collect()
    top["temp_key"] = top["animal_dim_key"] = top["temp_key"] + sum(f["accepted"] for f in files)
    top["outcomesfact_key"] += sum(f["facts"] for f in files)
    latest: dict[str, tuple[int, int]] = {}
    for e in entries:
        if e["part"] == part:
            latest[e["source_file"]] = max(latest.get(e["source_file"], (0, 0)), (e["delivery"], e["staging_rows"]))
    for number, f in enumerate(files, start=len(entries) + 1):
        replaced = latest.get(f["source_file"], (0, 0))[1]
        values = (f["source_file"], batch, f["accepted"], f["rejected"], f["facts"], delivery, replaced, part)
        append_to_log(spark, f"{root}/log", number, json.dumps(dict(zip(LEDGER_SCHEMA.names, values)) | top))
    log.info("incremental load: committed %d files of batch %s", len(files), batch)


INCREMENTAL_FACT_COLUMNS: tuple[str, ...] = (
    "outcomesfact_key",
    "source_file",
    "animal_id",
    "animal_type",
    "timestmp",
    "outcome_type",
    "outcome_subtype",
    "monthh",
    "yearr",
)


def incremental_facts(spark: SparkSession, root: str) -> DataFrame:
    """Committed facts of an incrementally loaded star A, resolved, with the file of their batch."""
    ledger = spark.createDataFrame(read_ledger(spark, root).collect(), LEDGER_SCHEMA)  # one row per export file
    fact = read_committed(spark, root, "outcome_fact", ledger)
    if fact is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in INCREMENTAL_FACT_COLUMNS))
    animal = read_committed(spark, root, "animal_dim_info", ledger).select("animal_dim_key", *EVENT_KEY)
    return (
        fact.join(animal, "animal_dim_key")
        .join(read_committed(spark, root, "outcome_dim", ledger), "outcome_dim_key")
        .join(read_committed(spark, root, "timing_dim", ledger), "time_dim_key")
        .select(*INCREMENTAL_FACT_COLUMNS)
    )


def delivered_facts(spark: SparkSession, root: str) -> DataFrame:
    """``incremental_facts`` with the number of the delivery that each file's rows come from."""
    deliveries = latest_deliveries(read_ledger(spark, root)).select("source_file", "delivery").distinct()
    key, file, *values = INCREMENTAL_FACT_COLUMNS
    return incremental_facts(spark, root).join(deliveries, "source_file").select(key, file, "delivery", *values)


# DuckDB: the ledger after loading every export file, where a file's facts pair only its own rows.
INCREMENTAL_LOAD_LEDGER_SQL = (
    "WITH "
    + CLEAN_OUTCOMES_CTES
    + """,
v AS (SELECT *, NOT (bad_datetime OR bad_dob OR bad_monthyear OR bad_sex) AS ok FROM validated),
per AS (
  SELECT source_file, COUNT(*) FILTER (WHERE ok) AS staging_rows, COUNT(*) FILTER (WHERE NOT ok) AS rejected_rows
  FROM v GROUP BY 1
),
k AS (
  SELECT source_file, animal_id, animal_type, timestmp, COUNT(*) AS k FROM v
  WHERE ok AND animal_id IS NOT NULL AND animal_type IS NOT NULL AND timestmp IS NOT NULL GROUP BY ALL
),
f AS (
  SELECT s.source_file, SUM(k.k) AS fact_rows FROM v s JOIN k USING (source_file, animal_id, animal_type, timestmp)
  WHERE s.ok AND s.outcome_type IS NOT NULL AND s.monthh IS NOT NULL AND s.yearr IS NOT NULL GROUP BY 1
)
SELECT p.source_file, p.staging_rows, p.rejected_rows, CAST(coalesce(f.fact_rows, 0) AS BIGINT) AS fact_rows
FROM per p LEFT JOIN f USING (source_file)"""
)
