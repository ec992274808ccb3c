"""Where jobs write intermediate and published tables.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system path visible to every executor), never under a
machine-local temporary folder. When a session does not name one, the
folder ``_checkpoints`` under the session's warehouse directory (the
cluster's table storage) is used and set as the checkpoint folder. Each run
takes a fresh sub-folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (set from the warehouse directory when unset)."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = f"{warehouse.rstrip('/')}/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/shelterstar/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
