"""Exact removal of repeated text by merging Burrows-Wheeler transforms of shards.

Every byte is removed that lies in a string of ``length`` bytes which also starts in a document with a smaller id.

1. *Which text can repeat.* Each window of ``length`` bytes is named by the smallest hash of its short grams, so equal windows have equal
   names. Consecutive windows with one name form a run. Names that only one batch of documents holds once cannot repeat and
   go no further.
2. *What repeats.* The text of each remaining run goes to a task chosen by its name, where equal runs are first collapsed to the smallest id.
   The rest is cut into shards. Each shard's suffixes are sorted to the window length, which gives its
   Burrows-Wheeler transform, and the transforms are merged by iterative interleave refinement: each pass
   reads the preceding symbols in the current interleave order and deals the shards' entries out anew by symbol. After pass ``t``
   entries that share their first ``t`` symbols stand together, so the common prefixes and repeated intervals come out of the merge
   and the suffixes are not sorted again. A symbol is ``STEP`` bytes.
3. *What goes.* The smallest id of each interval returns to the batches, which remove the covered bytes.

All three steps read the same shuffled texts, which Spark writes once.

Defined results: null and empty texts have no bytes; texts shorter than ``length`` stay; rows of equal ids never
remove each other's text; a null id counts as the largest; texts of any length are read whole; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterstar.llm.batches import arrow_schema, release_memory

LENGTH = 50
GRAM = 16
STEP = 10
# Bytes of text in a batch of documents, windows in a run, and bytes that are merged at a time.
BATCH_BYTES = 3 << 20
RUN_WINDOWS = 200
MERGE_BYTES = 1 << 19
CHUNK = 1 << 16
LAST_ID = np.iinfo(np.int64).max
FACTOR, MIX = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9
KEPT = "id long, rest {rest}, n_bytes long, spans array<struct<start long, stop long>>, kept binary"


def gram_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of the ``size`` bytes (at least 1) from each position."""
    grams, known, factor = text.astype(np.uint64) + np.uint64(1), 1, FACTOR
    while known < size:
        more = min(known, size - known)
        # a gram of known + more bytes is its first known bytes and its last known bytes, which may overlap
        grams = grams[:-more] * np.uint64(factor) + (grams[more:] ^ np.uint64(MIX))
        grams ^= grams >> np.uint64(31)
        known, factor = known + more, factor * 0x2545F4914F6CDD1D & (1 << 64) - 1 | 1
    return grams


def window_names(text: np.ndarray, length: int) -> np.ndarray:
    """The smallest gram hash inside each window of ``length`` bytes."""
    names, gram = np.empty(max(0, len(text) - length + 1), dtype=np.uint64), min(GRAM, length)
    width = length - gram + 1
    for at in range(0, len(names), CHUNK):
        low, known = gram_hashes(text[at : at + CHUNK + length - 1], gram), 1
        while known < width:
            more = min(known, width - known)
            low, known = np.minimum(low[:-more], low[more:]), known + more
        names[at : at + CHUNK] = low
    return names


class Batch:
    """Documents of one batch with their runs of equally named windows."""

    def __init__(self, table: pa.Table, length: int):
        release_memory()
        ids, texts = table.column("id").to_pylist(), table.column("text").to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, texts[i] or ""))
        raw = [(texts[i] or "").encode("utf-8", "surrogatepass") for i in order]
        self.rest, self.length = table.select(["id", "rest"]).take(order), length
        self.rank = np.array([LAST_ID if ids[i] is None else ids[i] for i in order], dtype=np.int64)
        self.text = b"".join(raw)
        self.bytes = np.frombuffer(self.text, dtype=np.uint8)
        self.ends = np.cumsum([len(r) for r in raw], dtype=np.int64)
        names = window_names(self.bytes, length)
        new = np.ones(len(names), dtype=bool)
        new[1:] = names[1:] != names[:-1]
        edges = np.r_[self.ends, self.ends - length + 1]
        new[edges[(edges >= 0) & (edges < len(names))]] = True
        start = np.flatnonzero(new)
        doc = np.searchsorted(self.ends, start, "right")
        stop = np.r_[start[1:], len(names)]
        inside = start + length <= self.ends[np.minimum(doc, len(self.ends) - 1)]
        start, stop, doc = start[inside], stop[inside], doc[inside]
        parts = (stop - start + RUN_WINDOWS - 1) // RUN_WINDOWS
        run = np.repeat(np.arange(len(start)), parts)
        self.start = start[run] + RUN_WINDOWS * _within(parts)
        self.stop, self.doc = np.minimum(self.start + RUN_WINDOWS, stop[run]), doc[run]
        self.name = names[self.start] * np.uint64(FACTOR)

    def names(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct names in rising order, and how many runs have each."""
        return np.unique(self.name, return_counts=True)

    def keep_repeated(self, elsewhere: np.ndarray) -> None:
        """Drop the runs whose name occurs once here and not elsewhere; ``elsewhere`` is a flag per distinct name."""
        names, counts = self.names()
        kept = (elsewhere | (counts > 1))[np.searchsorted(names, self.name)]
        self.start, self.stop, self.doc, self.name = (x[kept] for x in (self.start, self.stop, self.doc, self.name))

    def distinct_runs(self) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """Distinct texts of the runs in order of their names; their names; their smallest ids; each run's position among them."""
        texts, number = _distinct([self.text[a:b] for a, b in zip(self.start.tolist(), (self.stop + self.length - 1).tolist())])
        name, first = np.zeros(len(texts), dtype=np.uint64), np.full(len(texts), LAST_ID)
        name[number] = self.name
        np.minimum.at(first, number, self.rank[self.doc])
        order = np.argsort(name, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return [texts[i] for i in order.tolist()], name[order], first[order], place[number]


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... inside each of consecutive groups of the given sizes."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _distinct(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    known: dict[bytes, int] = {}
    number = np.fromiter((known.setdefault(t, len(known)) for t in texts), dtype=np.int64, count=len(texts))
    return list(known), number


def _slots(names: np.ndarray, slots: int) -> np.ndarray:
    """The task of each name; rises with the name."""
    return ((names >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)


def _dense(values: np.ndarray) -> np.ndarray:
    """Ranks of the values; a merge has far fewer than 2 ** 32 positions."""
    return np.unique(values, return_inverse=True)[1].astype(np.uint32)


class Transform:
    """Burrows-Wheeler transform of a shard over symbols of ``STEP`` bytes, its suffixes sorted to ``length`` bytes."""

    def __init__(self, codes: np.ndarray, length: int, step: int):
        rank, known = codes, step
        while known < length:
            more = min(known, length - known)
            rank, known = _dense(rank * np.uint64(int(rank.max()) + 1) + np.roll(rank, -more)), known + more
        self.order = np.argsort(rank, kind="stable").astype(np.uint32)
        self.symbols = np.roll(codes, step)[self.order]


def merge_transforms(shards: list[Transform], passes: int) -> tuple[np.ndarray, np.ndarray]:
    """``(shard, interval)`` of every entry of the merged transform; entries of an interval share ``passes`` symbols."""
    source = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(s.order) for s in shards])
    interval, symbols = np.zeros(len(source), dtype=np.int32), np.empty(len(source), dtype=np.uint32)
    for _ in range(passes):
        for number, shard in enumerate(shards):
            symbols[source == number] = shard.symbols
        dealt = np.argsort(symbols.astype(np.uint16), kind="stable")
        dealt = dealt[np.argsort((symbols >> np.uint32(16)).astype(np.uint16)[dealt], kind="stable")].astype(np.uint32)
        source, before, symbol = source[dealt], interval[dealt], symbols[dealt]
        interval = np.r_[0, np.cumsum((symbol[1:] != symbol[:-1]) | (before[1:] != before[:-1]), dtype=np.int32)].astype(np.int32)
    return source, interval


def smallest_ids(texts: list[bytes], first: np.ndarray, length: int, shards: int = 2) -> np.ndarray:
    """For every window of ``texts``, one after the other, the smallest id of a text that holds it."""
    sizes = np.array([len(t) for t in texts])
    step = STEP if length % STEP == 0 else 1
    cuts = [len(texts) * i // shards for i in range(shards + 1)]
    raws = [np.frombuffer(b"".join(texts[a:b]), dtype=np.uint8) for a, b in zip(cuts, cuts[1:]) if b > a]
    codes = _dense(np.concatenate([gram_hashes(np.r_[r, np.resize(r, step - 1)], step) for r in raws]))
    parts = np.split(codes, np.cumsum([len(r) for r in raws])[:-1])
    transforms = [Transform(part, length, step) for part in parts]
    source, interval = merge_transforms(transforms, length // step)
    place = np.empty(len(source), dtype=np.int32)
    for number, (shard, offset) in enumerate(zip(transforms, np.cumsum([0, *map(len, parts)]))):
        place[source == number] = shard.order + offset
    at = np.empty(len(source), dtype=np.int32)
    at[place] = interval
    windows = sizes - length + 1
    start = np.repeat(np.cumsum(sizes) - sizes, windows) + _within(windows)
    smallest = np.full(int(interval[-1]) + 1, LAST_ID)
    np.minimum.at(smallest, at[start], np.repeat(first, windows))
    return smallest[at[start]]


def _marks(table: pa.Table, length: int) -> pa.Table:
    """Smallest ids of the windows of every batch's runs, as stretches of equal id."""
    release_memory()
    columns = {c: table.column(c).to_pylist() for c in ("names", "sizes", "firsts", "text")}
    sizes = [np.frombuffer(s, dtype=np.uint8).astype(np.int64) + length - 1 for s in columns["sizes"]]
    texts = []
    for text, size in zip(columns["text"], sizes):
        ends = np.cumsum(size)
        texts += [text[a:b] for a, b in zip((ends - size).tolist(), ends.tolist())]
    texts, number = _distinct(texts)
    names, first = np.zeros(len(texts), dtype=np.uint64), np.full(len(texts), LAST_ID)
    names[number] = np.frombuffer(b"".join(columns["names"]), dtype="<u8")
    np.minimum.at(first, number, np.frombuffer(b"".join(columns["firsts"]), dtype="<i8"))
    order = np.argsort(names, kind="stable")
    names, windows = names[order], np.array([len(t) for t in texts])[order] - length + 1
    groups = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
    several = np.repeat(np.diff(np.r_[groups, len(names)]) > 1, np.diff(np.r_[groups, len(names)]))
    found = np.repeat(first[order], windows)  # a run with a name of its own can equal no other
    begin = np.cumsum(windows) - windows
    chosen = np.flatnonzero(several)
    filled = np.cumsum(windows[chosen] + length - 1)
    at = 0
    while at < len(chosen):
        to = int(np.searchsorted(filled, (filled[at - 1] if at else 0) + MERGE_BYTES, "right"))
        to = int(np.searchsorted(names[chosen], names[chosen[min(max(to, at + 1), len(chosen)) - 1]], "right"))
        some = chosen[at:to]
        spots = np.repeat(begin[some], windows[some]) + _within(windows[some])
        found[spots] = smallest_ids([texts[i] for i in order[some].tolist()], first[order[some]], length)
        at = to
    new = np.r_[True, found[1:] != found[:-1]]
    new[begin] = True
    stretch = np.flatnonzero(new)
    stretch_size, stretch_id = np.diff(np.r_[stretch, len(found)]), found[stretch]
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    low = np.searchsorted(stretch, begin)
    count = np.diff(np.r_[low, len(stretch)])
    counts, lengths, ids, done = [], [], [], 0
    for size in sizes:
        mine = place[number[done : done + len(size)]]
        done += len(size)
        take = np.repeat(low[mine], count[mine]) + _within(count[mine])
        counts.append(count[mine].astype(np.uint8).tobytes())
        lengths.append(stretch_size[take].astype(np.uint8).tobytes())
        ids.append(stretch_id[take].astype("<i8").tobytes())
    nothing = pa.nulls(len(sizes), pa.binary())
    binary = {c: pa.array(v, pa.binary()) for c, v in (("counts", counts), ("sizes", lengths), ("ids", ids))}
    return pa.table({"batch": table.column("batch"), "slot": table.column("slot"), "flags": nothing, **binary})


def _removed(batch: Batch, rows: list[dict], schema: pa.Schema) -> pa.Table:
    """The kept bytes and removed spans of every document, from the stretches of its runs."""
    *_, place = batch.distinct_runs()
    joined = lambda name, kind: np.frombuffer(b"".join(r[name] for r in rows), dtype=kind).astype(np.int64)
    counts, sizes, ids = joined("counts", np.uint8), joined("sizes", np.uint8), joined("ids", "<i8")
    low = np.cumsum(counts) - counts
    offset = np.cumsum(sizes) - sizes
    take = np.repeat(low[place], counts[place]) + _within(counts[place])
    run = np.repeat(np.arange(len(place)), counts[place])
    start = batch.start[run] + offset[take] - offset[low[place]][run]
    earlier = ids[take] < batch.rank[batch.doc[run]]
    change = np.zeros(len(batch.bytes) + 1, dtype=np.int32)
    np.add.at(change, start[earlier], 1)
    np.add.at(change, (start + sizes[take])[earlier] + batch.length - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    return _documents(batch, gone, schema)


def _documents(batch: Batch, gone: np.ndarray, schema: pa.Schema) -> pa.Table:
    begins = np.r_[0, batch.ends[:-1]].astype(np.int64) if len(batch.ends) else batch.ends
    edge = np.diff(np.r_[False, gone, False].astype(np.int8))
    starts, stops = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    inner = batch.ends[(batch.ends > 0) & (batch.ends < len(gone))]
    split = np.unique(inner[gone[inner] & gone[inner - 1]]) if len(inner) else inner
    starts, stops = np.sort(np.r_[starts, split]), np.sort(np.r_[stops, split])
    kept, left = batch.bytes[~gone].tobytes(), np.r_[0, np.cumsum(~gone)]
    rows = []
    for a, b, i, j in zip(begins.tolist(), batch.ends.tolist(), np.searchsorted(starts, begins), np.searchsorted(starts, batch.ends)):
        spans = [{"start": int(s) - a, "stop": int(e) - a} for s, e in zip(starts[i:j], stops[i:j])]
        rows.append((b - a, spans, kept[left[a] : left[b]]))
    found = dict(zip(("n_bytes", "spans", "kept"), zip(*rows))) | dict(zip(("id", "rest"), batch.rest.columns))
    return pa.table([found[f.name] if f.name in ("id", "rest") else pa.array(found[f.name], type=f.type) for f in schema], schema=schema)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``(id, rest, n_bytes, spans, kept)`` per row: removed byte spans of the text, and its remaining bytes.

    ``rest`` holds the row's other columns.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    batches = max(1, -(-total // BATCH_BYTES))
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), rest.alias("rest"))
    spread = F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text")))
    rows = rows.select(F.pmod(spread, F.lit(batches)).cast("int").alias("batch"), "id", "text", "rest")
    texts = rows.groupBy("batch")

    def name(key: tuple, table: pa.Table) -> pa.Table:
        names, _ = Batch(table, length).names()
        slot = _slots(names, batches)
        used, at = np.unique(slot, return_index=True)
        return pa.table(
            {
                "batch": pa.array([key[0].as_py()] * len(used), pa.int32()),
                "slot": pa.array(used, pa.int32()),
                "names": pa.array([part.astype("<u8").tobytes() for part in np.split(names, at[1:])][: len(used)], pa.binary()),
            }
        )

    def flag(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(b, dtype="<u8") for b in table.column("names").to_pylist()]
        names, number, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        flags = np.split(counts[number] > 1, np.cumsum([len(p) for p in parts])[:-1])
        nothing = pa.nulls(len(parts), pa.binary())
        packed = pa.array([np.packbits(f).tobytes() for f in flags], pa.binary())
        return pa.table({"batch": table.column("batch"), "slot": table.column("slot"), "flags": packed, "counts": nothing, "sizes": nothing, "ids": nothing})

    def repeated(table: pa.Table, rows: list[dict]) -> Batch:
        batch = Batch(table, length)
        names, _ = batch.names()
        sizes = np.unique(_slots(names, batches), return_counts=True)[1]
        flags = [np.unpackbits(np.frombuffer(r["flags"], dtype=np.uint8), count=n) for r, n in zip(rows, sizes)]
        batch.keep_repeated(np.concatenate([np.empty(0, np.uint8), *flags]).astype(bool))
        return batch

    def send(key: tuple, table: pa.Table, flags: pa.Table) -> pa.Table:
        batch = repeated(table, flags.sort_by("slot").to_pylist())
        runs, names, first, _ = batch.distinct_runs()
        used, at = np.unique(_slots(names, batches), return_index=True)
        cuts = [*at.tolist(), len(runs)]
        out = {c: [] for c in ("names", "sizes", "firsts", "text")}
        for a, b in zip(cuts, cuts[1:]):
            out["names"].append(names[a:b].astype("<u8").tobytes())
            out["sizes"].append(np.array([len(r) - length + 1 for r in runs[a:b]], dtype=np.uint8).tobytes())
            out["firsts"].append(first[a:b].astype("<i8").tobytes())
            out["text"].append(b"".join(runs[a:b]))
        binary = {c: pa.array(v, pa.binary()) for c, v in out.items()}
        return pa.table({"batch": pa.array([key[0].as_py()] * len(used), pa.int32()), "slot": pa.array(used, pa.int32()), **binary})

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        rows = answers.sort_by("slot").to_pylist()
        batch = repeated(table, [r for r in rows if r["flags"] is not None])
        return _removed(batch, [r for r in rows if r["flags"] is None], schema)

    kept = KEPT.format(rest=rows.schema["rest"].dataType.simpleString())
    schema = arrow_schema(kept)
    answer = "batch int, slot int, flags binary, counts binary, sizes binary, ids binary"
    named = texts.applyInArrow(name, "batch int, slot int, names binary")
    flagged = named.groupBy("slot").applyInArrow(flag, answer)
    runs = texts.cogroup(flagged.groupBy("batch")).applyInArrow(send, "batch int, slot int, names binary, sizes binary, firsts binary, text binary")
    marked = runs.groupBy("slot").applyInArrow(lambda table: _marks(table, length), answer)
    return texts.cogroup(flagged.unionByName(marked).groupBy("batch")).applyInArrow(remove, kept)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with the repeated text removed; characters of which a part was removed go as a whole."""
    decode = F.udf(lambda raw: raw.decode("utf-8", "ignore"), "string", useArrow=True)
    found = remove_repeats(docs, id_col, text_col, length).select("rest", decode("kept").alias("kept"))
    return found.select(*(F.col("kept").alias(c) if c == text_col else F.col(f"rest.`{c}`") for c in docs.columns))
