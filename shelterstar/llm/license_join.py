"""License notices in documents: phrases, and an exact set-similarity join with notice templates.

A text block (a line, or a paragraph of several lines) matches a template when it contains at least ``threshold``
of the template's distinct words. The join finds every such pair. Words are
ordered by how many lines of the whole corpus contain them, rarest first, and

* a match must share a word within the template's prefix (prefix filter),
* the block must have enough distinct words (length filter),
* the words that remain behind the shared one must suffice (positional filter);

only pairs that pass are verified by their full overlap. The templates are a
fixed small table, so they travel with the task and no text is shuffled.

Defined results: null and empty texts have no words and no labels; repeated
rows each get their own result; texts of any length are read whole; an empty
table gives an empty result.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterstar.llm.batches import map_rows

THRESHOLD = 0.85
# Phrases whose words must stand consecutively, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Wordings of common license notices, and their labels.
TEMPLATES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "bsd-notice": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by-nc-notice": "Licensed under CC BY-NC",
    "cc-by-sa-notice": "This work is licensed under a Creative Commons Attribution-ShareAlike International License",
    "gpl-notice": "This work is licensed under the GNU General Public License, version",
    "gpl-program-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "mit-notice": "Released under the MIT License",
    "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License",
}
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
FOUND = "id long, n_words long, places array<struct<label string, word long>>, matches array<struct<label string, containment double, line long>>"


def words(text: str | None) -> list[bytes]:
    """The text's words in UTF-8: runs of digits, letters a-z (A-Z lower-cased) and non-ASCII characters."""
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def word_frequencies(docs: DataFrame, vocabulary: set[bytes], text_col: str = "text") -> dict[bytes, int]:
    """For each word of the bounded ``vocabulary`` the number of lines in all texts that contain it."""

    def count(piece: pa.RecordBatch) -> dict[str, list]:
        seen: dict[bytes, int] = {}
        for text in piece.column(0).to_pylist():
            if vocabulary.isdisjoint(words(text)):
                continue
            for line in text.split("\n"):
                for word in vocabulary.intersection(words(line)):
                    seen[word] = seen.get(word, 0) + 1
        return {"word": list(seen), "n": list(seen.values())}

    found = map_rows(docs.select(text_col), "word binary, n long", count).groupBy("word").agg(F.sum("n").alias("n"))
    return dict.fromkeys(vocabulary, 0) | {bytes(r["word"]): r["n"] for r in found.collect()}


class TemplateIndex:
    """Template prefixes by word, for the filters of the similarity join."""

    def __init__(self, templates: dict[str, str], frequencies: dict[bytes, int], threshold: float = THRESHOLD):
        self.order = {w: i for i, w in enumerate(sorted(frequencies, key=lambda w: (frequencies[w], w)))}
        self.sets, self.prefixes = {}, {}
        for label, text in templates.items():
            ranked = sorted(set(words(text)), key=self.order.__getitem__)
            least = math.ceil(threshold * len(ranked) - 1e-9)
            self.sets[label] = (frozenset(ranked), least)
            for at, word in enumerate(ranked[: len(ranked) - least + 1]):
                self.prefixes.setdefault(word, []).append((label, at, len(ranked)))

    def match(self, block: set[bytes]) -> dict[str, float]:
        """Containment of every template that ``block`` holds to the threshold."""
        shared = sorted((w for w in block if w in self.order), key=self.order.__getitem__)
        found: dict[str, float | None] = {}
        for i, word in enumerate(shared):
            for label, at, size in self.prefixes.get(word, ()):
                known, least = self.sets[label]
                if label in found or len(block) < least or 1 + min(size - at - 1, len(shared) - i - 1) < least:
                    continue
                overlap = len(known & block)
                found[label] = overlap / size if overlap >= least else None
        return {label: c for label, c in found.items() if c is not None}


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """``(id, n_words, places, matches)`` per row.

    ``places`` lists where each phrase starts (words from 0); ``matches`` the matching blocks with the template's
    label, its containment and the block's first line (from 0).
    """
    vocabulary = {w for t in templates.values() for w in words(t)}
    index = TemplateIndex(templates, word_frequencies(docs, vocabulary, text_col), threshold)
    runs = [(words(p), label) for p, label in phrases.items()]

    def scan(piece: pa.RecordBatch) -> dict[str, list]:
        counts, places, matches = [], [], []
        for text in piece.column(1).to_pylist():
            all_words = words(text)
            known = set(all_words)
            counts.append(len(all_words))
            places.append([{"label": label, "word": at} for run, label in runs if known.issuperset(run) for at in _starts(all_words, run)])
            matches.append(_blocks(text, index) if not known.isdisjoint(index.prefixes) else [])
        return {"id": piece.column(0), "n_words": counts, "places": places, "matches": matches}

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_rows(rows, FOUND, scan)


def _starts(all_words: list[bytes], run: list[bytes]) -> list[int]:
    found, at = [], -1
    while True:
        try:
            at = all_words.index(run[0], at + 1)
        except ValueError:
            return found
        if all_words[at : at + len(run)] == run:
            found.append(at)


def _blocks(text: str, index: TemplateIndex) -> list[dict]:
    """Matches of every line, and of every paragraph of several lines."""
    found, paragraph, first = [], set(), 0
    lines = text.split("\n")
    for n, line in enumerate([*lines, ""]):
        block = set(words(line))
        if block:
            found += [{"label": label, "containment": c, "line": n} for label, c in index.match(block).items()]
            paragraph |= block
        else:
            if n - first > 1 and not paragraph.isdisjoint(index.prefixes):
                inside = {m["label"] for m in found if m["line"] >= first}
                found += [{"label": x, "containment": c, "line": first} for x, c in index.match(paragraph).items() if x not in inside]
            paragraph, first = set(), n + 1
    return found
