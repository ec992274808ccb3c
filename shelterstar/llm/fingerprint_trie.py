"""Near-duplicate documents by 64-bit SimHash fingerprints and a binary trie self-join.

A fingerprint sets each bit that is set in over half of the hashes of the
text's word shingles. Two fingerprints are linked when they differ in at most
``budget`` bits.

The join walks a binary trie of the fingerprints: it starts from a trie node
paired with itself, goes down both sides together, adds one error whenever
the two sides take different branches, and drops a pair of nodes as soon as
its errors exceed the budget. To spread the walk over the cluster, the 64 bits
are cut into ``budget + 1`` blocks. Two linked fingerprints agree on at least
one whole block, so the fingerprints are rotated to bring each block to the
front in turn and every subtree below a block value is joined on its own. No
linked pair is lost. A task reports each fingerprint with one representative of the
fingerprints it reached, never the pairs themselves, and components are then
taken over the whole corpus.

Equal fingerprints are collapsed before the join, so thousands of copies cost
one trie leaf. Subtrees of over ``SUBTREE`` fingerprints are cut into parts and
every pair of parts is joined as a task of its own.

Defined results: null and blank texts have no shingles and the fingerprint
zero, which is linked like any other; a text shorter than a shingle is one
shingle; repeated shingles count each time; a null id takes part in no group and its component is
null; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterstar.llm.batches import map_rows
from shelterstar.llm.sets import roots, unite
from shelterstar.operators.components import connected_components
from shelterstar.workspace import shared_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Fingerprints of one subtree that one task joins; larger subtrees are cut into parts.
SUBTREE = 100_000
# Node pairs (and compared fingerprint pairs) held in memory at a time.
FRONTIER = 1 << 20
# Node pairs with at most this many fingerprint pairs below them are compared directly.
LEAF_PAIRS = 256


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of ``text`` over shingles of ``words`` words, lower-casing A-Z."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = (ends - [len(t) + 1 for t in tokens]).tolist()
    stops = (ends - 1).tolist()[min(words, len(tokens)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)), dtype="<u8", count=len(stops))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fp)`` per row of ``docs``; ``fp`` holds the 64 bits as a signed long."""

    def describe(piece: pa.RecordBatch) -> dict[str, list]:
        values = np.array([simhash(t, words) for t in piece.column(1).to_pylist()], dtype=np.uint64)
        return {"id": piece.column(0), "fp": values.view(np.int64)}

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_rows(rows, "id long, fp long", describe)


def near_duplicate_groups(prints: DataFrame, budget: int = MAX_DISTANCE) -> DataFrame:
    """``(id, fp, component_id)`` for every row of ``prints`` (``id``, ``fp``).

    ``component_id`` is the smallest id reachable over links of at most ``budget`` bits.
    ``prints`` is read several times, so pass stored fingerprints.
    """
    shared_dir(prints.sparkSession)
    leaves = prints.where("id is not null").groupBy("fp").agg(F.min("id").alias("node")).checkpoint()
    labels = connected_components(trie_links(leaves, budget), "node", ["root"])
    groups = leaves.join(labels, "node").select("fp", F.col("label").alias("component_id"))
    found = prints.join(groups, "fp", "left")
    return found.select("id", "fp", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def trie_links(leaves: DataFrame, budget: int = MAX_DISTANCE) -> DataFrame:
    """``(node, root)`` links between distinct fingerprints ``leaves`` (``fp``, ``node``); each node also links to itself.

    The links join exactly those nodes that chains of at most ``budget`` differing bits connect.
    """
    blocks = budget + 1
    width = min(16, 64 // blocks)
    rotations = F.array(
        *(
            F.struct(
                F.lit(i).alias("block"),
                (F.shiftleft("fp", i * width).bitwiseOR(F.shiftrightunsigned("fp", 64 - i * width)) if i else F.col("fp")).alias("bits"),
            )
            for i in range(blocks)
        )
    )
    turned = leaves.select("node", F.explode(rotations).alias("r")).select("node", "r.block", "r.bits")
    turned = turned.withColumn("subtree", F.shiftrightunsigned("bits", 64 - width))
    # at most blocks * 2**width rows: bounded by the fingerprint's size, not by the corpus
    parts = turned.groupBy("block", "subtree").agg(F.ceil(F.count(F.lit(1)) / F.lit(SUBTREE)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    tasks = (
        turned.join(F.broadcast(parts), ["block", "subtree"])
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            F.struct("block", "subtree", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b")).alias("task"),
            "bits",
            "node",
        )
    )
    # one number per task: 22 bits of block and subtree, then 20 bits for each part
    number = F.shiftleft(F.shiftleft(F.col("task.block").cast("long"), width) + F.col("task.subtree"), 40)
    number = number + F.shiftleft(F.col("task.a").cast("long"), 20) + F.col("task.b")
    dealt = tasks.select(number.alias("task"), "bits", "node").repartition("task").sortWithinPartitions("task")

    def links(task: np.ndarray, bits: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        root = _join_subtrees(task, bits.view(np.uint64), node, width, budget)
        return pa.RecordBatch.from_pydict({"node": node[root != node], "root": root[root != node]})

    def join(batches):
        # rows come sorted by task: join whole tasks as soon as SUBTREE more rows have arrived, and hold only the unfinished one
        held, rows, limit = [], 0, SUBTREE
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= limit:
                table = pa.Table.from_batches(held)
                columns = [table.column(i).to_numpy() for i in range(3)]
                whole = int(np.searchsorted(columns[0], columns[0][-1]))
                if whole:
                    yield links(*(c[:whole] for c in columns))
                held = table.slice(whole).combine_chunks().to_batches()
                rows -= whole
                limit = rows + SUBTREE
        if rows:
            yield links(*(pa.Table.from_batches(held).column(i).to_numpy() for i in range(3)))

    found = dealt.mapInArrow(join, "node long, root long")
    return found.union(leaves.select("node", F.col("node").alias("root")))


def _join_subtrees(task: np.ndarray, bits: np.ndarray, node: np.ndarray, depth: int, budget: int) -> np.ndarray:
    """For each row the smallest node that it reaches within its task."""
    order = np.lexsort((bits, task))
    task, bits = task[order], bits[order]
    starts = np.flatnonzero(np.r_[True, task[1:] != task[:-1]])
    stops = np.r_[starts[1:], len(task)]
    # rows sorted by node rank, so that the smallest row rank of a set stands for its smallest node
    rank = np.argsort(np.argsort(node[order], kind="stable"), kind="stable")
    parent = np.arange(len(task))
    for a, b in _linked_pairs(bits, starts, stops, depth, budget):
        unite(parent, rank[a], rank[b])
    by_rank = np.sort(node, kind="stable")
    root = np.empty_like(node)
    root[order] = by_rank[roots(parent, rank)]
    return root


def _linked_pairs(bits: np.ndarray, starts: np.ndarray, stops: np.ndarray, depth: int, budget: int):
    """Row pairs at most ``budget`` bits apart, by walking pairs of trie nodes (ranges of the sorted rows) together."""
    ones: dict[int, np.ndarray] = {}

    def first_one(lo: np.ndarray, hi: np.ndarray, at: int) -> np.ndarray:
        if at not in ones:
            ones[at] = np.r_[0, np.cumsum((bits >> np.uint64(63 - at)) & np.uint64(1), dtype=np.int32)].astype(np.int32)
        return hi - (ones[at][hi] - ones[at][lo])

    many = stops - starts > 1
    stack = [(depth, starts[many], stops[many], starts[many], stops[many], np.zeros(many.sum(), dtype=np.int8))]
    while stack:
        depth, a0, a1, b0, b1, errors = stack.pop()
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            stack.append((depth, *(x[:half] for x in (a0, a1, b0, b1, errors))))
            stack.append((depth, *(x[half:] for x in (a0, a1, b0, b1, errors))))
            continue
        size = (a1 - a0) * (b1 - b0)
        small = (size <= LEAF_PAIRS) | (depth >= 64)
        yield from _compare(bits, a0[small], a1[small], b0[small], b1[small], budget)
        a0, a1, b0, b1, errors = (x[~small] for x in (a0, a1, b0, b1, errors))
        if not len(a0):
            continue
        am, bm, same = first_one(a0, a1, depth), first_one(b0, b1, depth), a0 == b0
        grown = [
            (a0, am, b0, bm, errors, np.ones(len(a0), bool)),
            (am, a1, bm, b1, errors, np.ones(len(a0), bool)),
            (a0, am, bm, b1, errors + 1, errors < budget),
            (am, a1, b0, bm, errors + 1, (errors < budget) & ~same),
        ]
        kept = [[x[g[5] & (g[1] > g[0]) & (g[3] > g[2])] for x in g[:5]] for g in grown]
        stack.append((depth + 1, *(np.concatenate([k[i] for k in kept]).astype(kept[0][i].dtype) for i in range(5))))


def _compare(bits, a0, a1, b0, b1, budget):
    """All row pairs of each small pair of ranges that are at most ``budget`` bits apart."""
    size = (a1 - a0) * (b1 - b0)
    total = np.cumsum(size)
    at = 0
    while at < len(size):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + FRONTIER)))
        n = size[at:to]
        pair = np.repeat(np.arange(at, to), n)
        k = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
        wide = (b1 - b0)[pair]
        a, b = a0[pair] + k // wide, b0[pair] + k % wide
        close = (a != b) & (np.bitwise_count(bits[a] ^ bits[b]) <= budget)
        if close.any():
            yield a[close], b[close]
        at = to


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, budget: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near-duplicate group; rows without an id stay."""
    shared_dir(docs.sparkSession)
    groups = near_duplicate_groups(fingerprints(docs, id_col, text_col, words).checkpoint(), budget)
    copies = groups.where("id <> component_id").select(F.col("id").alias("_copy_id")).distinct()
    return docs.join(copies, F.col(id_col) == F.col("_copy_id"), "left_anti")
