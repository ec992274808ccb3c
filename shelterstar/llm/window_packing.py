"""Packing tokenised documents into training sequences by the sum-of-squares rule.

Every document's ids are followed by an end mark. Whole windows are cut from
its front; the rest of the document is placed as one piece by the online
sum-of-squares rule: among the fill levels of the partly filled windows (and an
empty one), take the level for which the sum over all levels of (number of
windows at that level) squared becomes smallest. The counts live in a level
array, so placing a piece costs one pass over the array, however many documents
came before.

Windows that are still partly filled when they take up ``OPEN_BYTES``, or when a task's
documents end, are emptied into one another by cutting their pieces. What is left after the last full window stays open,
and at the end it is laid out as sequences whose lengths are powers of two, which need no padding.

Each task packs its own documents, so nothing is shuffled, and a task that is
run again packs the same documents the same way.

Defined results: null and empty texts are a single end mark; documents of any
length are cut over several sequences; repeated rows are packed once each; a
null id stays null; an empty table gives no pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterstar.llm.batches import arrow_schema, pieces, record_batch, release_memory
from shelterstar.llm.forced_boundary_bpe import encoder, read_vocabulary

WINDOW = 1024
END_ID = 0
PIECES = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# Sequence numbers that one task may use; the task's number stands above them.
SEQUENCES_PER_TASK = 1 << 36
# Memory that a task's partly filled windows may take, and what each piece takes beside its ids.
OPEN_BYTES = 16 << 20
PIECE_BYTES = 300


class WindowPacker:
    """Places pieces into windows; ``out`` receives ``(id, start, ids, doc_tokens, sequence, offset)``."""

    def __init__(self, size: int, first_sequence: int, open_bytes: int = OPEN_BYTES):
        self.size, self.next, self.open_bytes = size, first_sequence, open_bytes
        self.held = 0
        self.levels = np.zeros(size + 1, dtype=np.int64)
        self.open: dict[int, list[list]] = defaultdict(list)
        self.out: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self._emit([(doc_id, start, ids[start : start + self.size], len(ids))])
        if whole < len(ids):
            self._place((doc_id, whole, ids[whole:].copy(), len(ids)))
            if self.held > self.open_bytes:
                self._merge_open(lambda tokens: self.size)

    def _place(self, piece: tuple) -> None:
        n, counts = len(piece[2]), self.levels
        # change of the sum of squares when a window moves from level h to level h + n
        change = 2 * counts[n:] + 1
        change[-1] = 0
        change[1:] += 1 - 2 * counts[1 : self.size - n + 1]
        change[1:][counts[1 : self.size - n + 1] == 0] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        window = self.open[level].pop() if level else []
        window.append(piece)
        self.held += piece[2].nbytes + PIECE_BYTES
        if level:
            counts[level] -= 1
        if level + n == self.size:
            self.held -= sum(p[2].nbytes + PIECE_BYTES for p in window)
            self._emit(window)
        else:
            counts[level + n] += 1
            self.open[level + n].append(window)

    def _emit(self, window: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in window:
            self.out.append((doc_id, start, ids, total, self.next, offset))
            offset += len(ids)
        self.next += 1

    def finish(self) -> None:
        """Empty the partly filled windows into full ones and a last few whose lengths are powers of two."""
        self._merge_open(self._length)

    def _merge_open(self, length: Callable[[int], int]) -> None:
        """Lay the pieces of all open windows end to end, cut to sequences of ``length(tokens left)``; an unfilled last one stays open."""
        left = [piece for level in sorted(self.open) for window in self.open[level] for piece in window]
        self.open.clear()
        self.levels[:] = 0
        tokens = sum(len(piece[2]) for piece in left)
        window, room = [], length(tokens)
        for doc_id, start, ids, total in left:
            while len(ids):
                part = ids[:room]
                window.append((doc_id, start, part, total))
                start, ids, room, tokens = start + len(part), ids[len(part) :], room - len(part), tokens - len(part)
                if not room:
                    self._emit(window)
                    window, room = [], length(tokens)
        self.held = sum(p[2].nbytes + PIECE_BYTES for p in window)
        if window:
            self.open[self.size - room].append(window)
            self.levels[self.size - room] = 1

    def _length(self, tokens: int) -> int:
        return self.size if tokens >= self.size else 1 << (tokens.bit_length() - 1) if tokens else 0


def pack_documents(
    docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """One row per piece: ``(id, start, length, ids, doc_tokens, sequence_id, offset)``; ids are little-endian and take 4 bytes each."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    schema = arrow_schema(PIECES)
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(shared.value)
        packer = WindowPacker(size, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        for piece in pieces(batches):
            for doc_id, ids in zip(piece.column(0).to_pylist(), bpe.encode_batch(piece.column(1).to_pylist())):
                packer.add(doc_id, np.frombuffer(ids + end, dtype="<u4"))
            yield _rows(packer, schema)
        bpe.known.clear()
        packer.finish()
        yield _rows(packer, schema)
        release_memory()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pack, PIECES)


def _rows(packer: WindowPacker, schema: pa.Schema) -> pa.RecordBatch:
    doc_ids, starts, ids, totals, sequences, offsets = zip(*packer.out) if packer.out else [()] * 6
    packer.out = []
    columns = {"id": doc_ids, "start": starts, "length": [len(i) for i in ids], "ids": [i.tobytes() for i in ids], "doc_tokens": totals, "sequence_id": sequences, "offset": offsets}
    return record_batch(columns, schema)

