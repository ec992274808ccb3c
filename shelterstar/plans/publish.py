"""Publishing a set of Parquet tables so readers see the old set or the new one, never a mix.

Every publish writes a complete new version under ``<root>/versions/<id>/``,
checks it, and only then commits it by creating one empty marker file
``<root>/commits/<id>``. Creating a file is atomic on HDFS and object stores,
and version ids sort by time, so readers take the greatest committed id. A
run that fails before the commit leaves no visible change. Old versions stay
in place for readers that are still on them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path``, and ``path`` as that file system names it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version_id() -> str:
    """A version id that sorts by creation time."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version ids under ``root``, oldest first."""
    fs, p = hadoop_path(spark, f"{root}/commits")
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The committed current version of ``table`` under ``root``."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return spark.read.parquet(f"{root}/versions/{version}/{table}")


def commit(spark: SparkSession, root: str, version: str) -> None:
    fs, p = hadoop_path(spark, f"{root}/commits/{version}")
    fs.create(p, False).close()


class CommitConflict(Exception):
    """Another writer has taken the log number that this one wanted."""


def append_to_log(spark: SparkSession, folder: str, number: int, line: str) -> None:
    """Create the log entry ``number`` holding ``line``, or raise ``CommitConflict`` if it exists.

    The entry is written under another name first and appears complete or not at all.
    """
    fs, draft = hadoop_path(spark, f"{folder}/_{uuid.uuid4().hex}")
    _, entry = hadoop_path(spark, f"{folder}/{number:012d}")
    out = fs.create(draft, False)
    out.write(bytearray(f"{line}\n".encode()))
    out.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(entry), no_overwrite)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" in str(error.java_exception):
            raise CommitConflict(f"{folder}: entry {number} exists") from None
        raise


def publish_tables(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    check: Callable[[dict[str, DataFrame], str], None] | None = None,
    version: str | None = None,
) -> dict[str, int]:
    """Write ``tables`` in the given order as a new version, run ``check`` on them, then commit.

    ``check`` receives the written tables (read back from Parquet) and the
    version folder, and raises to abort. Returns rows written per table,
    observed during the writes.
    """
    version = version or new_version_id()
    version_dir = f"{root}/versions/{version}"
    counts: dict[str, int] = {}
    written: dict[str, DataFrame] = {}
    for name, df in tables.items():
        obs = Observation(f"{name}-{version}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{version_dir}/{name}")
        counts[name] = int(obs.get["rows"])
        written[name] = spark.read.parquet(f"{version_dir}/{name}")
    if check is not None:
        check(written, version_dir)
    commit(spark, root, version)
    return counts
