"""BPE encoding and decoding by forced boundaries.

A BPE token never spans two bytes that stand side by side in no vocabulary
token, so a text can be cut there for certain: the fragments are encoded on
their own and their ids are concatenated. ``inner_pairs`` reads the pairs from the vocabulary. Spaces are such cuts in both supported kinds
of vocabulary: those whose tokens hold no white space at all, and byte-level
ones in which a space only ever starts a token. Words repeat, so each fragment is
encoded once and its ids are remembered, up to ``REMEMBERED`` fragments per
Python worker.

Where a text has white space that the table does not certify as a cut (runs
of white space, rare control characters), the whole text is encoded in one piece.

Defined results: null and empty texts have no ids and decode to an empty
text; texts of any length are encoded whole; repeated rows each get their
own result; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterstar.llm.batches import map_rows

REMEMBERED = 250_000
LONGEST_REMEMBERED = 64
# The word pattern that byte-level vocabularies of this family split texts with before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str) -> str:
    """The JSON text of a tokenizer file; it is sent to the executors with the task."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, mapped back to the byte."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def inner_pairs(tokens: list[str], word_end: str | None) -> set[tuple[str, str]]:
    """All ``(x, y)`` for which ``y`` follows ``x`` inside some vocabulary token.

    Bytes that form a whole character in the token are named by it; other bytes above 127 stand for themselves
    as lone surrogates.
    """
    alphabet, pairs = byte_alphabet(), set()
    for token in tokens:
        text = token.removesuffix(word_end) if word_end else token
        raw = bytes(alphabet[c] for c in text if c in alphabet).decode("utf-8", "surrogateescape")
        pairs.update(zip(raw, raw[1:]))
    return pairs


class ForcedBoundaryEncoder:
    """Encodes texts fragment by fragment; equal to encoding each text whole with the same vocabulary."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        spec = json.loads(vocabulary)
        self.word_end = spec["model"].get("end_of_word_suffix")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
        pairs = inner_pairs(list(tokens), self.word_end)
        before_space = {x for x, y in pairs if y == " "}
        self.known: dict[str, bytes] = {}
        self.ranked = None
        if self.word_end and not any(x.isspace() or y.isspace() for x, y in pairs):
            self.cut, self.uncertain = str.split, re.compile(r"[\x1c-\x1f]")
        elif all(x.isspace() for x in before_space):
            self.cut, self.uncertain = _before_spaces, re.compile(r"[\s\x1c-\x1f] ")
            self.ranked = _ranked_merges(spec, tokens, special)
        else:
            self.cut, self.uncertain = (lambda text: [text] if text else []), re.compile(r"(?!)")

    @cached_property
    def library(self):
        """The library's tokenizer, which texts are decoded with and, without ranked merges, encoded."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(self.vocabulary)
        library.no_truncation()
        library.no_padding()
        return library

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        cuts = [[t] if self.uncertain.search(t) else self.cut(t) for t in (t or "" for t in texts)]
        known, new = self.known, {}
        unseen = {f for fragments in cuts for f in fragments if f not in known}
        for fragment, ids in zip(unseen, self._encode(list(unseen))):
            (known if len(fragment) <= LONGEST_REMEMBERED else new)[fragment] = ids
        if not new:
            return [b"".join([known[f] for f in fragments]) for fragments in cuts]
        return [b"".join([known[f] if f in known else new[f] for f in fragments]) for fragments in cuts]

    def _encode(self, fragments: list[str]) -> list[bytes]:
        if self.ranked is not None:
            plain, special = self.ranked.encode_ordinary, self.ranked.special_tokens_set
            ids = (self.ranked.encode(f, allowed_special="all") if any(s in f for s in special) else plain(f) for f in fragments)
            return [array("I", i).tobytes() for i in ids]
        found = self.library.encode_batch_fast(fragments, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def decode_batch(self, ids: list[np.ndarray]) -> list[str]:
        return self.library.decode_batch([i.tolist() for i in ids], skip_special_tokens=False)


def _before_spaces(text: str) -> list[str]:
    """The text cut before every space."""
    first, *rest = text.split(" ")
    return ([first] if first else []) + [" " + word for word in rest]


def _ranked_merges(spec: dict, tokens: dict[str, int], special: dict[str, int]):
    """The same vocabulary for the faster rank-based encoder, if its ids rise in merge order; else ``None``."""
    pre = spec.get("pre_tokenizer") or {}
    merges = [tokens["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if spec.get("normalizer") or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or merges != sorted(merges):
        return None
    import tiktoken

    alphabet = byte_alphabet()
    ranks = {bytes(alphabet[c] for c in t): i for t, i in tokens.items()}
    return tiktoken.Encoding("vocabulary", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)


_encoders: dict[int, ForcedBoundaryEncoder] = {}


def encoder(vocabulary: str) -> ForcedBoundaryEncoder:
    """The worker's encoder for this vocabulary, kept between tasks."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = ForcedBoundaryEncoder(vocabulary)
    return _encoders[key]


def encode_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids, decoded)`` per row: the text's token ids and the text that they decode to."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def encode(piece: pa.RecordBatch) -> dict[str, list]:
        bpe = encoder(shared.value)
        ids = [np.frombuffer(b, dtype="<i4") for b in bpe.encode_batch(piece.column(1).to_pylist())]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.concatenate([np.empty(0, dtype="<i4"), *ids])
        return {"id": piece.column(0), "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), "decoded": bpe.decode_batch(ids)}

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_rows(rows, "id long, ids array<int>, decoded string", encode)
