"""Datasets of which each day is replaced as a whole.

Every write goes to a new folder ``<root>/versions/version=<id>/snapshot_date=<day>/``, and a day
turns to it when the empty file ``<root>/commits/<day>_<id>`` appears. Readers look up the latest committed version of
each day, so they see all of a day's old rows or all of its new ones, and a day whose latest version holds no rows is empty. Replaced versions stay
for readers that are still on them.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterstar.plans.publish import commit, committed_versions, hadoop_path, new_version_id


def write_days(rows: DataFrame, root: str, days: Iterable[date], file_format: str = "parquet", **options) -> None:
    """Replace each of ``days`` by its rows, which may be none; ``rows`` holds no other days."""
    spark, version = rows.sparkSession, new_version_id()
    folder = f"{root}/versions/version={version}"
    rows.write.format(file_format).options(**options).partitionBy("snapshot_date").save(folder)
    for day in days:
        commit(spark, root, f"{day.isoformat()}_{version}")


def day_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """The committed version of every day ever written, by ISO date."""
    return dict(name.split("_", 1) for name in committed_versions(spark, root))


def read_days(
    spark: SparkSession, root: str, schema: T.StructType, file_format: str = "parquet", days: Iterable[date] | None = None, **options
) -> DataFrame:
    """The current rows of ``days`` (default: every day); ``schema`` ends with ``snapshot_date``."""
    chosen = None if days is None else {d.isoformat() for d in days}
    wanted = {f"version={v}/snapshot_date={d}" for d, v in day_versions(spark, root).items() if chosen is None or d in chosen}
    fs, pattern = hadoop_path(spark, f"{root}/versions/*/snapshot_date=*")
    found = [s.getPath() for s in fs.globStatus(pattern) or []]
    paths = [str(p) for p in found if f"{p.getParent().getName()}/{p.getName()}" in wanted]
    if not paths:
        return spark.createDataFrame([], schema)
    read = spark.read.schema(schema).format(file_format).options(**options).option("basePath", f"{root}/versions")
    return read.load(paths).select(*[F.col(f"`{c}`") for c in schema.names])
