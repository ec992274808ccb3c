"""An archive of the daily snapshots that stores unchanged records once.

Most records reappear in every snapshot. The archive holds one row per run: a record, the number of its copies, and the first and last of its feed's
consecutive snapshot days with that number. Adding a day reads only the runs that are still open, extends those that
the day confirms and closes the others; closed runs are never read or written again until a day is restored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterstar.plans.publish import commit, committed_versions
from shelterstar.sources.tables import RECORD_FIELDS

RECORD: tuple[str, ...] = ("feed", *RECORD_FIELDS)
RUN_SCHEMA = ", ".join(f"{c} string" for c in RECORD) + ", copies long, first_date date, last_date date"


def archive_day(spark: SparkSession, snapshot: DataFrame, root: str, day: date) -> None:
    """Add the snapshot rows of ``day`` to the archive under ``root``.

    Days are added in ascending order; a day that is not later than the last one archived is skipped, so adding a day again changes nothing.
    The day's runs become visible when it is committed, after all of them are written.
    """
    archived = committed_versions(spark, root)
    if archived and day.isoformat() <= archived[-1]:
        return
    today = snapshot.groupBy(*RECORD).agg(F.count(F.lit(1)).alias("copies"))
    today.select("feed").distinct().write.mode("overwrite").parquet(f"{root}/feeds/day={day.isoformat()}")
    feeds = spark.read.schema("feed string").parquet(f"{root}/feeds/day={day.isoformat()}")
    new = today.select(*RECORD, "copies", F.lit(day).alias("first_date"), F.lit(day).alias("last_date"))
    runs = _runs(spark, root, archived[-1:], still_open=True).unionByName(new).groupBy(*RECORD, "copies")
    runs = runs.agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    # a feed without a snapshot today keeps its open runs
    seen = runs.join(feeds.withColumn("_today", F.lit(True)), "feed", "left")
    still_open = (F.col("last_date") == F.lit(day)) | F.col("_today").isNull()
    seen.withColumn("open", still_open).drop("_today").write.mode("overwrite").partitionBy("open").parquet(f"{root}/runs/day={day.isoformat()}")
    commit(spark, root, day.isoformat())


def _runs(spark: SparkSession, root: str, days: list[str], still_open: bool) -> DataFrame:
    if not days:
        return spark.createDataFrame([], RUN_SCHEMA)
    runs = spark.read.schema(f"{RUN_SCHEMA}, day string, open boolean").parquet(f"{root}/runs")
    return runs.where(F.col("day").isin(days) & (F.col("open") == still_open)).drop("day", "open")


def archived_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every run of the archive: the closed ones, and those that the latest day left open."""
    days = committed_versions(spark, root)
    return _runs(spark, root, days, still_open=False).unionByName(_runs(spark, root, days[-1:], still_open=True))


def restore_day(spark: SparkSession, root: str, day: date) -> DataFrame:
    """The snapshot of an archived day, repeated lines included."""
    if day.isoformat() not in committed_versions(spark, root):
        raise ValueError(f"{day} is not in the archive")
    feeds = spark.read.schema("feed string").parquet(f"{root}/feeds/day={day.isoformat()}")
    covering = archived_runs(spark, root).where(F.lit(day).between(F.col("first_date"), F.col("last_date")))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
    return covering.join(feeds, "feed", "left_semi").select(*RECORD, copies.alias("_copy")).drop("_copy")
