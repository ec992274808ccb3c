"""Alignment of two tokenizers over the same texts.

Both token sequences of a text spell the same bytes, so each is a rising list of byte offsets at which its tokens end. The shorter
list is looked up in the longer one by galloping: from the place of an earlier offset, steps double until they pass the wanted one, and a
binary search settles the rest. Offsets in both lists cut the tokens into groups; the ranks found for two neighbouring
offsets give the range of tokens that overlap the token between them, so every overlapping pair is listed without comparing others.

How many documents hold a pair of ids linked is counted over the whole corpus. Documents are aligned in batches, written once to the
shared folder; a batch asks only once for each of its distinct pairs and its documents then look them up.

Defined results: null and empty texts, and texts whose tokens do not spell them exactly, have no tokens and an empty group text;
texts of any length are aligned whole; repeated rows count as documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterstar.llm.batches import arrow_schema, bound_batches, pieces, record_batch, release_memory
from shelterstar.llm.forced_boundary_bpe import BYTE_LEVEL_PATTERN, byte_alphabet, read_vocabulary
from shelterstar.workspace import run_dir

# Texts of a batch, in characters; a longer text is a batch of its own.
BATCH_CHARS = 1 << 20
# Offsets between two whose places are found first.
STRIDE = 16
BATCHES_PER_TASK = 1 << 36
ALIGNED = "id long, batch long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, pairs array<long>, holding array<long>"
SPACE_MARK = "▁"
NOTHING = np.empty(0, dtype=np.uint32)


class TokenPair:
    """Encodes texts with a byte-level vocabulary and with a piece vocabulary that marks spaces."""

    def __init__(self, byte_level: str, pieces_model: bytes):
        import sentencepiece
        import tiktoken

        spec, alphabet = json.loads(byte_level), byte_alphabet()
        special = {t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in t): i for t, i in spec["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces_model)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.a_bytes = {i: t for t, i in ranks.items()}
        self.b_bytes = [self._spell(n) for n in names]
        self.a_size = np.zeros(max(self.a_bytes) + 1, dtype=np.int64)
        self.a_size[list(self.a_bytes)] = [len(t) for t in self.a_bytes.values()]
        self.b_size = np.array([len(t) for t in self.b_bytes], dtype=np.int64)

    def _spell(self, piece: str) -> bytes:
        code = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
        return bytes([int(code[1], 16)]) if code else piece.replace(SPACE_MARK, " ").encode()

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text in both vocabularies, after an added space; none if they do not spell it."""
        if text:
            a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
            raw = (" " + text).encode("utf-8", "surrogatepass")
            if b"".join([self.a_bytes[i] for i in a]) == raw == b"".join([self.b_bytes[i] for i in b]):
                return np.array(a, dtype=np.uint32), np.array(b, dtype=np.uint32)
        return NOTHING, NOTHING


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each offset of ``short`` the rank of the first one in ``long`` that is not smaller; ``long`` ends no earlier."""
    if len(short) > STRIDE:
        low = np.repeat(gallop(short[::STRIDE], long), STRIDE)[: len(short)]
    else:
        low = np.zeros(len(short), dtype=np.int64)
    high, behind, step = low.copy(), np.flatnonzero(long[low] < short), 1
    while len(behind):
        low[behind] = high[behind] + 1
        high[behind] = np.minimum(high[behind] + step, len(long) - 1)
        behind, step = behind[long[high[behind]] < short[behind]], 2 * step
    between = np.flatnonzero(low < high)
    while len(between):
        middle = (low[between] + high[between]) // 2
        smaller = long[middle] < short[between]
        low[between[smaller]] = middle[smaller] + 1
        high[between[~smaller]] = middle[~smaller]
        between = between[low[between] < high[between]]
    return low


def overlaps(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(x, y, short_ends, long_ends)``: overlapping tokens of both lists, and for each token whether a group ends with it."""
    if not len(short):
        return (np.empty(0, dtype=np.int64),) * 2 + (np.empty(0, dtype=bool),) * 2
    to = gallop(short, long)
    common = long[to] == short
    start = np.r_[0, to[:-1] + common[:-1]]
    many = to - start + 1
    x = np.repeat(np.arange(len(short)), many)
    y = np.arange(len(x)) - np.repeat(np.cumsum(many) - many, many) + start[x]
    long_ends = np.zeros(len(long), dtype=bool)
    long_ends[to[common]] = True
    return x, y, common, long_ends


def group_text(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Ids of each group as ``a1,a2|b1;``, one group after the other, and the size of each group's text."""
    group = np.r_[2 * (np.cumsum(a_ends) - a_ends), 2 * (np.cumsum(b_ends) - b_ends) + 1]
    order = np.argsort(group, kind="stable")
    ids = np.r_[a, b][order]
    digits = len(str(int(ids.max(initial=0))))
    text, shown = np.empty((len(ids), digits + 1), dtype=np.uint8), np.ones((len(ids), digits + 1), dtype=bool)
    for place in range(digits):
        power = np.uint32(10 ** (digits - 1 - place))
        text[:, place] = ids // power % np.uint32(10) + np.uint32(ord("0"))
        shown[:, place] = (ids >= power) | (power == 1)
    text[:, -1] = np.r_[np.where(a_ends, ord("|"), ord(",")), np.where(b_ends, ord(";"), ord(","))][order]
    return text[shown].tobytes(), np.bincount(group[order] // 2, weights=shown.sum(axis=1)).astype(np.int64)


def align_batch(encoded: list[tuple[np.ndarray, np.ndarray]], a_size: np.ndarray, b_size: np.ndarray) -> dict[str, list]:
    """Tokens, groups and links of a batch of texts; links are positions in the rising list of the batch's distinct pairs."""
    n_a, n_b = (np.array([len(e[side]) for e in encoded], dtype=np.int64) for side in (0, 1))
    a, b = (np.concatenate([e[side] for e in encoded]) for side in (0, 1))
    a_at, b_at = np.cumsum(a_size[a]), np.cumsum(b_size[b])
    if len(a) <= len(b):
        x, y, a_ends, b_ends = overlaps(a_at, b_at)
    else:
        y, x, b_ends, a_ends = overlaps(b_at, a_at)
    doc = np.repeat(np.arange(len(encoded)), n_a)
    pairs, link = np.unique(a[x].astype(np.int64) << 32 | b[y], return_inverse=True)
    link_doc = doc[x]
    holding = np.bincount(np.unique(link_doc * max(1, len(pairs)) + link) % max(1, len(pairs)), minlength=len(pairs))
    n_links = np.bincount(link_doc, minlength=len(encoded))
    n_groups = np.bincount(doc[a_ends], minlength=len(encoded))
    text, sizes = group_text(a, b, a_ends, b_ends)
    ends = np.r_[0, np.cumsum(sizes)][np.cumsum(np.r_[0, n_groups])].tolist()
    packed, cuts = link.astype("<u4").tobytes(), np.r_[0, 4 * np.cumsum(n_links)].tolist()
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
        "groups": [text[s : max(s, e - 1)].decode() for s, e in zip(ends, ends[1:])],
        "links": [packed[s:e] for s, e in zip(cuts, cuts[1:])],
        "pairs": pairs, "holding": holding,
    }


def write_alignment(docs: DataFrame, folder: str, byte_level: str, pieces_model: str, id_col: str, text_col: str, carry: dict[str, Column]) -> DataFrame:
    """One stored row per document, and one per batch with its distinct pairs and the number of documents holding each."""
    spark, schema = docs.sparkSession, arrow_schema(ALIGNED)
    bound_batches(spark)
    with open(pieces_model, "rb") as f:
        shared = spark.sparkContext.broadcast((read_vocabulary(byte_level), f.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenPair(*shared.value)
        number, ids, encoded, chars = TaskContext.get().partitionId() * BATCHES_PER_TASK, [], [], 0
        for piece in pieces(batches, 64):
            for doc_id, text in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist()):
                if chars and chars + len(text or "") > BATCH_CHARS:
                    yield batch_rows(ids, encoded, number)
                    number, ids, encoded, chars = number + 1, [], [], 0
                ids.append(doc_id)
                encoded.append(tokens.encode(text))
                chars += len(text or "")
        if ids:
            yield batch_rows(ids, encoded, number)
        release_memory()

    def batch_rows(ids: list, encoded: list, number: int) -> pa.RecordBatch:
        found, n = align_batch(encoded, *sizes.value), len(ids)
        for name in ("pairs", "holding"):
            found[name] = [None] * n + [found[name]]
        for name in ("n_a", "n_b", "n_groups", "n_links", "groups", "links"):
            found[name] = [*found[name], None]
        return record_batch(found | {"id": [*ids, None], "batch": [number] * (n + 1)}, schema)

    one = TokenPair(*shared.value)
    sizes = spark.sparkContext.broadcast((one.a_size, one.b_size))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(align, ALIGNED)
    carried = [column.alias(name) for name, column in carry.items()]
    rows.select("id", "batch", "n_a", "n_b", "n_groups", "n_links", "links", "pairs", "holding", *carried).write.parquet(folder)
    return spark.read.parquet(folder)


def pair_counts(stored: DataFrame) -> DataFrame:
    """``(asked_by, pair, n_docs, best)``: for the distinct pairs of each batch, the documents of the corpus that hold them linked."""
    asked = stored.where("pairs is not null").select("batch", F.explode(F.arrays_zip("pairs", "holding")).alias("p"))
    asked = asked.select("batch", F.col("p.pairs").alias("pair"), F.col("p.holding").alias("n"))
    totals = asked.groupBy("pair").agg(F.sum("n").alias("n_docs")).withColumn("a", F.shiftright("pair", 32))
    highest = totals.groupBy("a").agg(F.max("n_docs").alias("highest"))
    scored = totals.join(highest, "a").select("pair", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best"))
    return asked.select(F.col("batch").alias("asked_by"), "pair").join(scored, "pair")


def align_documents(
    docs: DataFrame, byte_level: str, pieces_model: str, id_col: str = "doc_id", text_col: str = "text", carry: dict[str, Column] | None = None
) -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, n_best, count_sum)`` per row, and the columns of ``carry``.

    ``carry`` names expressions over ``groups``, the text of the row's groups: ``a1,a2|b1;a3|b2,b3``. By default that text itself is returned.
    """
    carry = {"groups": F.col("groups")} if carry is None else carry
    stored = write_alignment(docs, f"{run_dir(docs.sparkSession, 'token_alignment')}/batches", byte_level, pieces_model, id_col, text_col, carry)
    rows = stored.where("pairs is null").select("batch", "id", "n_a", "n_b", "n_groups", "n_links", *carry, "links")
    out = rows.drop("batch", "links").withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}).schema
    names = out.names

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("pair")
        n_docs, best = counts.column("n_docs").to_numpy(), counts.column("best").to_numpy().astype(np.int64)
        link = np.frombuffer(b"".join(table.column("links").to_pylist()), dtype="<u4")
        cuts = np.r_[0, np.cumsum(table.column("n_links").to_numpy())]
        summed = {name: np.diff(np.r_[0, np.cumsum(values[link])][cuts]) for name, values in (("n_best", best), ("count_sum", n_docs))}
        return pa.table({name: summed.get(name, table.column(name) if name in table.column_names else None) for name in names})

    return rows.groupBy("batch").cogroup(pair_counts(stored).groupBy("asked_by")).applyInArrow(score, out)
