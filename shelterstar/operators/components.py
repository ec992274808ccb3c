"""Connected components of a bipartite graph of items and shared attribute keys.

Items that share a key are linked; components are taken transitively. Each
round sends every key the smallest label of its items and every item the
smallest label of its keys, so no key ever emits the pairs of its items.
Labels are item ids, so a pointer-jumping step (an item takes the label of
its label) shortens long chains between rounds. Every round's labels are
checkpointed to the shared checkpoint folder, which keeps the plan short
and lets a lost executor recompute one round only. A round ends the loop
when no label changed (one count per round comes back to the driver).
"""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterstar.workspace import shared_dir

log = logging.getLogger(__name__)


def connected_components(edges: DataFrame, item: str, key_cols: list[str]) -> DataFrame:
    """``(item, label)`` for every item in ``edges``; ``label`` is the smallest item of its component.

    ``edges`` has one row per (item, key) link; keys are the ``key_cols``.
    """
    shared_dir(edges.sparkSession)
    links = edges.select(F.col(item).alias("_item"), *key_cols).distinct().checkpoint()
    labels = links.select("_item").distinct().withColumn("_label", F.col("_item")).checkpoint()
    for round_no in itertools.count(1):
        key_label = links.join(labels, "_item").groupBy(*key_cols).agg(F.min("_label").alias("_klabel"))
        pulled = links.join(key_label, key_cols).groupBy("_item").agg(F.min("_klabel").alias("_new"))
        jumped = pulled.alias("a").join(
            pulled.select(F.col("_item").alias("_via"), F.col("_new").alias("_far")).alias("b"),
            F.col("a._new") == F.col("b._via"),
            "left",
        )
        new = jumped.select(
            F.col("a._item").alias("_item"), F.least(F.col("a._new"), F.coalesce(F.col("b._far"), F.col("a._new"))).alias("_label")
        ).checkpoint()
        changed = new.join(labels.withColumnRenamed("_label", "_old"), "_item").where("_label <> _old").count()
        labels = new
        log.info("components round %d: %d labels changed", round_no, changed)
        if changed == 0:
            return labels.select(F.col("_item").alias(item), F.col("_label").alias("label"))
