"""Document fingerprints from prefix polynomial hashes.

``PrefixHashes`` keeps, for every prefix of a text, the polynomial hash of its
code points modulo the primes 2**31 - 1 (two bases). The hash of any span is a difference of
two prefix hashes, so the equality of two spans costs a constant number of
operations, and the longest common extension of two positions is found by
binary search over span lengths.

A fingerprint is the hash of the whole text followed by the smallest hashes of its
spans of ``SPAN`` code points. Equal texts have equal fingerprints, and the
share of spans that two texts have in common is estimated from their fingerprints
alone.

Defined results: null and empty texts have no spans and equal fingerprints;
texts shorter than a span are one span; rows of equal ids are ordered by text;
rows with a null id are not part of the order, and their next document is empty; an empty table gives an empty
result.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterstar.llm.batches import arrow_schema, pieces, record_batch

PRIME = np.uint64((1 << 31) - 1)
BASES = (1_000_003, 998_244_351)
SPAN = 12
SKETCH = 48
EDITS = "id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, same_prefix long"


def _reduce(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, for values below 2**62."""
    x = (x & PRIME) + (x >> np.uint64(31))
    x = (x & PRIME) + (x >> np.uint64(31))
    return np.where(x >= PRIME, x - PRIME, x)


class _Powers:
    """Powers of a base (and of its inverse) modulo the prime, grown by doubling."""

    def __init__(self, base: int):
        self.base, self.table = base, np.array([1], dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.table) < n:
            step = np.uint64(pow(self.base, len(self.table), int(PRIME)))
            self.table = np.concatenate([self.table, _reduce(self.table * step)])
        return self.table[:n]


_powers = [(_Powers(b), _Powers(pow(b, -1, int(PRIME)))) for b in BASES]


class PrefixHashes:
    """Prefix hashes of one text."""

    def __init__(self, text: str):
        self.codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
        self.sums = []
        for up, _ in _powers:
            terms = _reduce(self.codes * up.upto(len(self.codes)))
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), _reduce(np.cumsum(terms, dtype=np.uint64))]))

    def __len__(self) -> int:
        return len(self.codes)

    def span(self, start: int, length: int) -> tuple[int, int]:
        """Hash of ``length`` code points from ``start``."""
        found = []
        for sums, (_, down) in zip(self.sums, _powers):
            value = (int(sums[start + length]) - int(sums[start])) % int(PRIME)
            found.append(value * int(down.upto(start + 1)[start]) % int(PRIME))
        return found[0], found[1]

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest common run that starts at both positions."""
        most = min(len(self) - start, len(other) - other_start)
        lengths = range(1, most + 1)
        return bisect_left(lengths, True, key=lambda n: self.span(start, n) != other.span(other_start, n))

    def fingerprint(self) -> str:
        """16 hex digits for the whole text, then 8 for each of its smallest span hashes, in rising order."""
        whole = self.span(0, len(self))
        n = min(SPAN, len(self))
        if not n:
            return f"{0:016x}"
        sums, down = self.sums[0], _powers[0][1].upto(len(self) + 1)
        spans = _reduce((sums[n:] + PRIME - sums[:-n]) % PRIME * down[: len(self) - n + 1])
        mixed = (spans * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        smallest = mixed
        if len(mixed) > 4 * SKETCH:
            smallest = np.partition(mixed, 4 * SKETCH)[: 4 * SKETCH]
        smallest = np.unique(smallest)
        if len(smallest) < SKETCH < len(mixed):
            smallest = np.unique(mixed)
        return f"{whole[0]:08x}{whole[1]:08x}" + smallest[:SKETCH].astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated share of spans in common (0 to 1), from two fingerprints."""
    if a == b:
        return 1.0
    left, right = ({f[i : i + 8] for i in range(16, len(f), 8)} for f in (a, b))
    smallest = sorted(left | right)[:SKETCH]
    if not smallest:
        return 0.0
    both = sum(1 for h in smallest if h in left and h in right) / len(smallest)
    return 2 * both / (1 + both)


def with_next_half(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", parts: int | None = None) -> DataFrame:
    """Fingerprints of every text, of its edit with the next document, and how alike they are.

    Documents are taken in ascending id order; the first follows the last. They are dealt to ``parts``
    id ranges (four times the session's shuffle partitions when not given), and the first document of each range is also sent
    to the range before it, so one shuffle of the texts brings all neighbours together.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = rows.where("id is not null").select("id")
    cuts = ids.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    cuts = sorted(set(cuts))
    bounds = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<long>")
    part = F.size(F.filter(bounds, lambda c: c < F.col("id")))
    firsts = sorted(ids.groupBy(part.alias("part")).agg(F.min("id").alias("first")).collect())
    before = {row["first"]: firsts[i - 1]["part"] for i, row in enumerate(firsts)}
    dealt = rows.withColumn("part", F.when(F.col("id").isNull(), F.pmod(F.xxhash64("text"), F.lit(parts)).cast("int")).otherwise(part))
    target = F.element_at(F.create_map(*(F.lit(x) for pair in before.items() for x in pair)), F.col("id")) if before else F.lit(None).cast("int")
    places = F.array(F.struct(F.col("part"), F.lit(False).alias("tail")), F.struct(target.alias("part"), F.lit(True).alias("tail")))
    dealt = dealt.withColumn("place", F.explode(F.filter(places, lambda p: p["part"].isNotNull())))
    ordered = (
        dealt.select("place.part", "place.tail", "id", "text")
        .repartition(parts, "part")
        .sortWithinPartitions("part", "tail", F.asc_nulls_first("id"), "text")
    )
    schema = arrow_schema(EDITS)

    def compare(batches):
        waiting = None
        for piece in pieces(batches):
            done: list[tuple] = []
            for part, tail, doc_id, text in zip(*(c.to_pylist() for c in piece.columns)):
                text = text or ""
                if tail and (waiting is None or waiting[0] != part):
                    continue
                hashes = PrefixHashes(text)
                mark = hashes.fingerprint()
                if doc_id is None:
                    done.append(_edited(None, text, hashes, mark, "", PrefixHashes("").fingerprint()))
                    continue
                if waiting is not None:
                    done.append(_edited(*waiting[1:], text, mark))
                waiting = None if tail else (part, doc_id, text, hashes, mark)
            yield record_batch(dict(zip(schema.names, zip(*done) if done else [()] * len(schema))), schema)

    return ordered.mapInArrow(compare, EDITS)


def _edited(doc_id, text, hashes, mark, following, following_mark) -> tuple:
    edited = with_next_half(text, following)
    other = PrefixHashes(edited)
    edited_mark = other.fingerprint()
    same = hashes.common_extension(0, other, 0)
    return doc_id, len(text), edited, mark, edited_mark, likeness(mark, edited_mark), likeness(mark, following_mark), same
