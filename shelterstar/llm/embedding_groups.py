"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Spherical k-means, fitted on at most ``SAMPLE`` vectors, gives every vector a home cell. Two vectors of
different cells can still be close, so a vector also visits each other cell whose border is within the linking angle: with
centres c and d of unit length, a vector x at home in c can only be linked to one at home in d if ``x . (c - d)`` is at most
``|c - d|`` times the sine of that angle. No link is lost to the cells.

Cells of over ``BLOCK`` vectors are cut into blocks, and every pair of blocks is a task that computes its cosines as one
matrix product in double precision. A task reports for each vector its number of links and one representative that it reached, never the
pairs, and components are then taken over all vectors.

Defined results: vectors that are null, empty, zero or hold null or non-finite components, and vectors without a
group, link with nothing; vectors are compared only with vectors of equal length; a repeated id counts as one vector (its rows must be equal) and gives
one row; a null id gives a row without links and component; an empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterstar.llm.batches import map_rows
from shelterstar.llm.sets import roots, unite
from shelterstar.operators.components import connected_components
from shelterstar.workspace import shared_dir

SIMILARITY = 0.93
SAMPLE = 20_000
# Vectors per cell that the number of cells aims at, and the most cells.
CELL = 16_000
MOST_CELLS = 1_024
BLOCK = 4_096
ROWS = 512
LINKS = "id long, links long, root long"


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Centres of unit length; ``vectors`` are unit vectors."""
    centres = vectors[np.random.default_rng(seed).choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        home = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from lists of equal length."""
    values = np.stack([np.asarray(v.values, dtype=np.float64) for v in column])
    scaled = values / np.abs(values).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, group_col: str) -> DataFrame:
    """``(id, grp, n, vec)`` of the distinct vectors that can be linked; ``n`` is the vector's length."""
    vec = F.col(vector_col)
    finite = F.forall(vec, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = rows.where(F.col(id_col).isNotNull() & F.col(group_col).isNotNull() & (F.size(vec) > 0))
    rows = rows.where(finite & F.exists(vec, lambda x: x != 0))
    chosen = rows.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).cast("string").alias("grp"), F.size(vec).alias("n"), vec.alias("vec"))
    return chosen.dropDuplicates(["id"])


def fit_cells(vectors: DataFrame, total: int) -> dict[int, np.ndarray]:
    """Centres by vector length, from a bounded sample chosen by a hash of the id."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("n", "vec").toArrow()
    lengths, cells = sample.column(0).to_numpy(), max(1, min(MOST_CELLS, math.ceil(total / CELL)))
    column = sample.column(1).combine_chunks()
    return {int(n): spherical_kmeans(_matrix(column.filter(pa.array(lengths == n))), cells) for n in np.unique(lengths)}


def cells_of(unit: np.ndarray, centres: np.ndarray, similarity: float) -> list[np.ndarray]:
    """For each vector its home cell, then the cells with a higher number that it visits."""
    near = unit @ centres.T
    home = np.argmax(near, axis=1)
    apart = np.sqrt(np.maximum(0.0, 2 - 2 * (centres @ centres.T)))
    margin = near[np.arange(len(unit)), home][:, None] - near
    visits = (margin <= math.sqrt(1 - similarity**2) * apart[home] + 1e-9) & (np.arange(len(centres)) > home[:, None])
    return [np.r_[h, np.flatnonzero(v)] for h, v in zip(home, visits)]


def link_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label", similarity: float = SIMILARITY
) -> DataFrame:
    """``(id, n_links, component_id)`` per distinct id of ``rows``."""
    shared_dir(rows.sparkSession)
    vectors = usable_vectors(rows, id_col, vector_col, group_col).checkpoint()
    centres = fit_cells(vectors, vectors.count())
    kind = vectors.schema["vec"].dataType.simpleString()

    def place(piece: pa.RecordBatch) -> dict[str, list]:
        lengths, cells = piece.column(2).to_numpy(), [None] * piece.num_rows
        for n in np.unique(lengths):
            at = np.flatnonzero(lengths == n)
            known = centres.get(int(n), np.eye(1, int(n)))
            for i, found in zip(at, cells_of(_matrix(piece.column(3).take(pa.array(at))), known, similarity)):
                cells[i] = found
        return dict(zip(("id", "grp", "n", "vec"), piece.columns)) | {"cells": cells}

    placed = map_rows(vectors, f"id long, grp string, n int, vec {kind}, cells array<int>", place, rows=4_096)
    placed = placed.select("id", "grp", "n", "vec", F.posexplode("cells").alias("visit", "cell"))
    sizes = placed.groupBy("grp", "n", "cell").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK)).cast("int").alias("blocks"))
    blocks = (
        placed.join(sizes, ["grp", "n", "cell"])
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"a": F.least("block", "other"), "b": F.greatest("block", "other"), "home": F.col("visit") == 0})
    )

    def link(table: pa.Table) -> pa.Table:
        return _linked(table, similarity)

    partial = blocks.select("grp", "n", "cell", "a", "b", "id", "home", "block", "vec").groupBy("grp", "n", "cell", "a", "b").applyInArrow(link, LINKS)
    partial = partial.checkpoint()
    counts = partial.groupBy("id").agg(F.sum("links").alias("n_links"))
    labels = connected_components(partial, "id", ["root"])
    ids = rows.select(F.col(id_col).cast("long").alias("id")).distinct()
    found = ids.join(counts, "id", "left").join(labels, "id", "left")
    return found.select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("label", "id").alias("component_id"))


def _linked(table: pa.Table, similarity: float) -> pa.Table:
    """Links of each vector within one pair of blocks, and the smallest id that they reach."""
    table = table.combine_chunks().sort_by("id")
    ids, home, block = (table.column(c).to_numpy() for c in ("id", "home", "block"))
    unit = _matrix(table.column("vec").combine_chunks())
    links, parent, across = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids)), block.min() != block.max()
    if table.column("a")[0].as_py() == table.column("b")[0].as_py() or across:
        for start in range(0, len(ids), ROWS):
            rows = slice(start, start + ROWS)
            close = unit[rows] @ unit[start:].T >= similarity
            close &= home[rows, None] | home[None, start:]
            close &= np.arange(start, start + len(close))[:, None] < np.arange(start, len(ids))[None, :]
            if across:
                close &= block[rows, None] != block[None, start:]
            links[rows] += close.sum(axis=1)
            links[start:] += close.sum(axis=0)
            left, right = np.nonzero(close)
            unite(parent, left + start, right + start)
    linked = links > 0
    return pa.table({"id": ids[linked], "links": links[linked], "root": ids[roots(parent, np.flatnonzero(linked))]})
