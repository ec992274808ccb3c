"""Exact duplicates by an extendible-hash index in the shared folder.

1. *Entries.* Every task replaces runs of white space by one space and keeps one entry per distinct text of its rows: a 64-bit key (a hash of the text), the
   smallest id, the number of rows and the text. Entries are written once to the shared folder, so a lost executor costs no
   more than its own share.
2. *Directory.* The leading bits of the key choose a slot of the directory, and slots lead to buckets. It starts with one bucket; one that
   holds over ``BUCKET_BYTES`` is split by the next bit, which doubles the directory where its bits do not suffice yet.
3. *Owners.* One task owns the keys of a bucket. Entries of equal keys form a chain and are compared byte by byte, so two
   texts with one key stay apart.

A text that stands in very many tasks overfills its slot however far that is split. Such a slot gets overflow
pages: its entries are dealt over about as many pages as each page gets entries, every page is
chained by a task of its own, and what remains of the pages is chained once more.

Defined results: null counts as empty; texts of any length are compared whole; of equal texts the smallest id stays, null counting as the largest; rows of
equal ids stay or go together; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterstar.llm.batches import arrow_schema, pieces, record_batch
from shelterstar.workspace import run_dir

BUCKET_BYTES = 16 << 20
# Rows whose texts a task compares at a time before it writes their entries.
ROWS = 4_096
# Numbers that one task may give to its entries; the task's number stands above them.
ENTRIES_PER_TASK = 1 << 36
STAGED = "id long, text string, key long, entry long, first long, size long"
OWNED = "bucket long, key long, entry long, head long, first long, size long, text string"


def one_space(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")


def chain(keys: list[int], texts: list[str]) -> np.ndarray:
    """For each entry the position of the first one with the same text."""
    chains: dict[int, list[int]] = {}
    heads = np.empty(len(keys), dtype=np.int64)
    for i, key in enumerate(keys):
        known = chains.setdefault(key, [])
        heads[i] = next((h for h in known if texts[h] == texts[i]), i)
        if heads[i] == i:
            known.append(i)
    return heads


def _smallest(heads: np.ndarray, first: pa.Array) -> pa.Array:
    """For each entry the smallest id of its group, null if it has none."""
    last = np.iinfo(np.int64).max
    low, known = np.full(len(heads), last), np.zeros(len(heads), dtype=bool)
    np.minimum.at(low, heads, first.fill_null(last).to_numpy(zero_copy_only=False))
    known[heads[first.is_valid().to_numpy(zero_copy_only=False)]] = True
    return pa.array(low[heads], mask=~known[heads])


def write_entries(docs: DataFrame, folder: str, id_col: str, text_col: str, key: Column, carry: dict[str, Column]) -> DataFrame:
    """One stored row per document; the first row of each entry holds its text, smallest id and number of rows."""
    schema = arrow_schema(STAGED)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() * ENTRIES_PER_TASK
        for piece in pieces(batches, ROWS):
            ids, texts, keys = piece.columns
            heads = chain(keys.to_pylist(), texts.to_pylist())
            leads = heads == np.arange(len(heads))
            size = np.bincount(heads, minlength=len(heads))
            first = pa.compute.if_else(pa.array(leads), _smallest(heads, ids), pa.scalar(None, pa.int64()))
            yield record_batch(
                {"id": ids, "text": texts, "key": keys, "entry": number + heads, "first": first, "size": pa.array(size, mask=~leads)}, schema
            )
            number += len(heads)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), one_space(F.col(text_col)).alias("text"))
    staged = rows.withColumn("key", key.cast("long")).mapInArrow(collapse, STAGED)
    carried = [column.alias(f"carry_{name}") for name, column in carry.items()]
    lead = F.when(F.col("size").isNotNull(), F.col("text")).alias("text")
    staged.select("id", "key", "entry", "first", "size", F.octet_length("text").alias("n_bytes"), lead, *carried).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


class Directory:
    """Buckets of an extendible-hash index, grown from the number of bytes and entries in each of ``2 ** bits`` slots."""

    def __init__(self, n_bytes: np.ndarray, entries: np.ndarray, capacity: int):
        bits = len(n_bytes).bit_length() - 1
        below = np.r_[0, np.cumsum(n_bytes)]
        self.depth, self.bucket = 0, np.zeros(1, dtype=np.int64)
        full = np.zeros(1, dtype=np.int64)  # first slots, in the finest numbering, of the buckets still to be judged
        leaves = []
        for depth in range(bits + 1):
            width = 1 << (bits - depth)
            over = below[full + width] - below[full] > capacity
            leaves.append(full[~over] if depth < bits else full)
            if depth == bits or not over.any():
                break
            full = np.concatenate([full[over], full[over] + width // 2])
            self.depth = depth + 1
        starts = np.sort(np.concatenate(leaves))
        slots = np.arange(1 << self.depth) << (bits - self.depth)
        self.bucket = np.searchsorted(starts, slots, "right") - 1
        ends = np.r_[starts[1:], 1 << bits]
        overfull = below[ends] - below[starts] > capacity
        count = np.r_[0, np.cumsum(entries)]
        pages = np.where(overfull, np.ceil(np.sqrt(count[ends] - count[starts])), 1).astype(np.int64)
        self.pages = pages[self.bucket]


def grow_directory(entries: DataFrame, capacity: int) -> Directory:
    """The directory for the stored entries; one row per slot comes back, a few for each bucket's worth of text."""
    total = entries.agg(F.sum("n_bytes")).first()[0] or 0
    bits = max(1, math.ceil(math.log2(max(1, total / capacity))) + 3)
    slots = entries.groupBy(_slot(bits).alias("slot")).agg(F.sum("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n")).toArrow()
    n_bytes, count = np.zeros(1 << bits, dtype=np.int64), np.zeros(1 << bits, dtype=np.int64)
    at = slots.column("slot").to_numpy()
    n_bytes[at], count[at] = slots.column("n_bytes").to_numpy(), slots.column("n").to_numpy()
    return Directory(n_bytes, count, capacity)


def _slot(bits: int) -> Column:
    return F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")


def _own(table: pa.Table) -> pa.Table:
    """Chain the entries of one bucket or page; heads of paged buckets keep their text for the next chain."""
    table = table.combine_chunks()
    keys, texts = table.column("key").to_pylist(), table.column("text").to_pylist()
    heads = chain(keys, texts)
    size = np.zeros(len(heads), dtype=np.int64)
    np.add.at(size, heads, table.column("size").to_numpy())
    entry = table.column("entry").to_numpy()
    paged = table.column("pages").to_numpy() > 1
    text = pa.array([t if p and h == i else None for i, (t, p, h) in enumerate(zip(texts, paged, heads.tolist()))], pa.string())
    first = _smallest(heads, table.column("first").combine_chunks())
    columns = {"bucket": table.column("bucket"), "key": table.column("key"), "entry": entry, "head": entry[heads], "first": first, "size": size[heads], "text": text}
    return pa.table(columns)


def equal_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    key: Column | None = None,
    carry: dict[str, Column] | None = None,
) -> DataFrame:
    """``(id, keep_id, group_size)`` per row, and the columns of ``carry``.

    ``key`` hashes the column ``text`` to 64 bits; ``carry`` names expressions over the normalised ``text``.
    """
    spark, carry = docs.sparkSession, carry or {}
    folder = run_dir(spark, "text_index")
    staged = write_entries(docs, f"{folder}/entries", id_col, text_col, F.xxhash64("text") if key is None else key, carry)
    entries = staged.where("size is not null")
    directory = grow_directory(entries, BUCKET_BYTES)
    slots = pa.table({"slot": np.arange(len(directory.bucket)), "bucket": directory.bucket, "pages": directory.pages})
    placed = entries.withColumn("slot", _slot(directory.depth)).join(spark.createDataFrame(slots), "slot")
    placed = placed.withColumn("page", F.pmod(F.xxhash64("entry"), F.col("pages")))
    needed = ["bucket", "pages", "key", "entry", "first", "size", "text"]
    placed.select(*needed, "page").groupBy("bucket", "page").applyInArrow(_own, OWNED).write.parquet(f"{folder}/owned")
    owned = spark.read.parquet(f"{folder}/owned")
    left = owned.where("text is not null").withColumn("pages", F.lit(1).cast("long"))
    merged = left.select(*needed).groupBy("bucket").applyInArrow(_own, OWNED)
    merged = merged.select(F.col("entry").alias("head"), F.col("first").alias("low"), F.col("size").alias("all"))
    answers = owned.select("entry", "head", "first", "size").join(merged, "head", "left")
    paged = F.col("all").isNotNull()
    answers = answers.select(
        "entry", F.when(paged, F.col("low")).otherwise(F.col("first")).alias("keep_id"), F.coalesce("all", "size").alias("group_size")
    )
    carried = [F.col(f"carry_{name}").alias(name) for name in carry]
    return staged.drop("first", "size", "text").join(answers, "entry").select("id", "keep_id", "group_size", *carried)
