"""K-means in whole numbers, with Orchard's search for the nearest centroid.

Every centroid has a list of all centroids in order of their distance from it. The search for a vector starts
at some centroid and reads its list: a centroid that is closer to the vector than the current one takes over with its own list, and
centroids met before are skipped. It ends at the first list entry that is strictly further than twice the current
distance away, since no later centroid can be as close as the current one. Equal distances go to the smaller number.

Components are multiplied by ``SCALE`` and rounded down, so distances, sums and centroids are exact and do not depend on
how the vectors are spread over tasks. Each round sends one sum per task and cluster; at most ``clusters`` times
``components`` totals reach the driver.

Defined results: vectors that are null, of another length, or hold null or non-finite components have no row;
scaled components beyond ``LIMIT`` count as ``LIMIT``, so that distances fit 64 bits; repeated rows are assigned once each;
a vector with a null id is assigned but starts no centroid; with fewer vectors than clusters, each starts one; an empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterstar.llm.batches import map_rows
from shelterstar.workspace import shared_dir

CLUSTERS = 40
ROUNDS = 5
COMPONENTS = 64
SCALE = 256
LIMIT = 1 << 27
# Components that the first guess of a vector's centroid looks at.
GUESS = 8


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, components: int) -> DataFrame:
    """``(id, vec)``: the scaled vectors of the right length without null or non-finite components."""

    def scale(piece: pa.RecordBatch) -> dict[str, list]:
        ids, column = piece.column(0), piece.column(1)
        fits = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == components)
        values = column.take(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, components)
        finite = np.isfinite(values).all(axis=1)
        scaled = np.clip(np.floor(values[finite] * SCALE), -LIMIT, LIMIT).astype(np.int32)
        return {"id": ids.take(pa.array(fits[finite])), "vec": _lists(scaled)}

    chosen = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vec"))
    return map_rows(chosen, "id long, vec array<int>", scale, rows=4_096)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))


def _matrix(column: pa.Array, components: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, components)


class OrchardSearch:
    """Nearest centroids of many vectors at a time; each vector follows its own lists."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.apart = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
        self.lists = np.argsort(self.apart, axis=1, kind="stable")

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of every vector's nearest centroid."""
        part, known = vectors[:, :GUESS].astype(np.float64), self.centroids[:, :GUESS].astype(np.float64)
        best = np.argmin((known**2).sum(axis=1) - 2 * part @ known.T, axis=1)
        distance = self._distance(vectors, best)
        visited = np.zeros((len(vectors), len(self.centroids)), dtype=bool)
        visited[np.arange(len(vectors)), best] = True
        searching, place = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
        while len(searching):
            current = best[searching]
            met = self.lists[current, place[searching]]
            # squared distances: twice as far is four times as much
            going = self.apart[current, met] <= 4 * distance[searching]
            searching, met = searching[going], met[going]
            place[searching] += 1
            fresh = ~visited[searching, met]
            at, met = searching[fresh], met[fresh]
            visited[at, met] = True
            found = self._distance(vectors[at], met)
            closer = (found < distance[at]) | ((found == distance[at]) & (met < best[at]))
            at, met = at[closer], met[closer]
            best[at], distance[at], place[at] = met, found[closer], 0
            searching = searching[place[searching] < len(self.centroids)]
        return best, distance

    def _distance(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        apart = vectors - self.centroids[numbers]
        return np.einsum("ij,ij->i", apart, apart)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of the hashes."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.where("id is not null").select(rank.alias("rank"), "vec").orderBy("rank", "vec").limit(clusters).collect()
    return np.array([r.vec for r in rows], dtype=np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each becomes the mean of its vectors, rounded down, if it has any."""
    components = centroids.shape[1]

    def add(piece: pa.RecordBatch) -> dict[str, list]:
        values = _matrix(piece.column(1), components)
        cluster, _ = OrchardSearch(centroids).nearest(values)
        used, member = np.unique(cluster, return_inverse=True)
        sums = np.zeros((len(used), components), dtype=np.int64)
        np.add.at(sums, member, values)
        return {"cluster": used, "n": np.bincount(member, minlength=len(used)), "total": _lists(sums)}

    sums = map_rows(vectors, "cluster int, n long, total array<long>", add, rows=16_384)
    parts = sums.select("cluster", "n", F.posexplode("total").alias("component", "value"))
    totals = parts.groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    centroids = centroids.copy()
    for row in totals.collect():
        centroids[row.cluster, row.component] = int(row.value) // row.n
    return centroids


def cluster_vectors(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    components: int = COMPONENTS,
    seed: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """``(id, cluster, distance)`` per usable vector, and the final centroids."""
    spark = rows.sparkSession
    shared_dir(spark)
    vectors = whole_vectors(rows, id_col, vector_col, components).checkpoint()
    centroids = first_centroids(vectors, clusters, seed)
    schema = "id long, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], schema), centroids
    for _ in range(rounds):
        centroids = moved(vectors, centroids)

    def assign(piece: pa.RecordBatch) -> dict[str, list]:
        cluster, distance = OrchardSearch(centroids).nearest(_matrix(piece.column(1), components))
        return {"id": piece.column(0), "cluster": cluster, "distance": distance}

    return map_rows(vectors, schema, assign, rows=16_384), centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Adds the distance summed over the vector's cluster and over all, and the SHA-256 of its centroid's components."""
    shared_dir(assigned.sparkSession)
    assigned = assigned.checkpoint()
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.try_sum("distance").alias("total")).collect()}
    whole = None if None in sums.values() or sum(sums.values()) >= 1 << 63 else sum(sums.values())
    stats = [(n, total, whole, hashlib.sha256(",".join(map(str, centroids[n].tolist())).encode()).hexdigest()) for n, total in sums.items()]
    table = assigned.sparkSession.createDataFrame(stats, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster")  # one row per cluster
