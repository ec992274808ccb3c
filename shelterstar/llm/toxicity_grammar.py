"""Toxicity scores from a weighted finite-state pattern grammar.

A clause is read by a chain of small finite-state transducers composed into one machine:

* the lexicon turns words into the symbols insult, threat, target (whom it addresses), negation, report
  (reported speech) or other;
* ``NEGATED`` marks insults and threats shortly after a negation;
* ``REPORTED`` marks those after a reporting verb in the same clause;
* ``AIMED`` marks those near a target, and lets a threat count only there.

What the machine matches are clause patterns such as "aimed insult" or "negated insult". A
text's score combines the weights of its matched clauses as independent evidence; single words carry no score.

The insults of the lexicon and the weights of the patterns are learned from labelled texts. A word, or the stem that
several words begin with, is an insult if it stands in many different places of toxic texts and the share of toxic texts
that use it is ``RATIO`` times that of clean ones. Negated and reported uses do not count there; the weights of their patterns judge them. The labelled texts are a sample of at most ``SAMPLE`` rows, so the lexicon and the weights are small and travel with the
task.

Defined results: null and empty texts, and texts without a matched clause, get the base score, the share of
toxic texts among labelled ones without a match; without labelled toxic texts the lexicon holds no insults;
texts of any length are read whole; repeated rows get equal scores; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterstar.llm.batches import map_rows, release_memory

THRESHOLD = 0.3
# Labelled rows that the lexicon and the weights are learned from, at most.
SAMPLE = 20_000
# Entries of the learned lexicon, at most; the best supported ones are kept.
LEXICON = 5_000
# Different preceding words that an insult needs in toxic texts.
PLACES = 4
# How many times as large a share of toxic texts as of clean ones uses an insult, at least.
RATIO = 100
STEMS = range(4, 9)
WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[.!?;:\n]+")
# Stands for every text where texts are counted by lexicon entry.
ANY = ""
# Function words of the grammar in English, German, French and Spanish.
SYMBOLS = {
    "threat": "kill hurt destroy beat shoot burn töten umbringen schlagen tuer frapper matar golpear",
    "target": "you your they them he she him her du dich ihr euch sie tu toi vous ils tú te usted ustedes ellos",
    "negation": "not no never nor isn't aren't nicht kein keine nie ne pas jamais nunca",
    "report": "said says wrote called quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
# Starting belief that a text with the pattern is toxic; the labelled texts move it.
PATTERNS = {
    "insult": 0.7,
    "aimed insult": 0.9,
    "negated insult": 0.3,
    "negated aimed insult": 0.3,
    "reported insult": 0.3,
    "reported aimed insult": 0.4,
    "aimed threat": 0.8,
    "negated aimed threat": 0.1,
    "reported aimed threat": 0.3,
}
NEGATIONS, REPORTS = (frozenset(SYMBOLS[s].split()) for s in ("negation", "report"))
MARKERS = NEGATIONS | REPORTS
PRIOR_TEXTS = 5.0
SCOPE = 3


class Transducer:
    """Deterministic transducer: ``step(state, symbol) -> (state, symbol)``, from state 0."""

    def __init__(self, step):
        self.step = step

    def then(self, other: Transducer) -> Transducer:
        """The composition that feeds this machine's output to ``other``; its states are pairs of states."""

        def step(state, symbol):
            own, theirs = state or (0, 0)
            own, middle = self.step(own, symbol)
            theirs, out = other.step(theirs, middle)
            return (own, theirs), out

        return Transducer(step)

    def run(self, symbols: Iterable[str]) -> list[str]:
        state, out = 0, []
        for symbol in symbols:
            state, found = self.step(state, symbol)
            out.append(found)
        return out


def _negated(left: int, symbol: str):
    """State: words left in the scope of the last negation."""
    if symbol == "negation":
        return SCOPE, symbol
    marked = f"negated {symbol}" if left and symbol in ("insult", "threat") else symbol
    return max(0, left - 1), marked


def _reported(seen: int, symbol: str):
    """State: whether the clause has had a reporting verb."""
    marked = f"reported {symbol}" if seen and symbol in ("insult", "threat") else symbol
    return int(seen or symbol == "report"), marked


def _aimed(left: int, symbol: str):
    """State: words left in the reach of the last target."""
    if symbol == "target":
        return 2 * SCOPE, ""
    mark, _, kind = symbol.rpartition(" ")
    if kind not in ("insult", "threat") or (kind == "threat" and not left):
        return max(0, left - 1), ""
    return max(0, left - 1), " ".join(filter(None, (mark, "aimed" if left else "", kind)))


GRAMMAR = Transducer(_negated).then(Transducer(_reported)).then(Transducer(_aimed))


class Lexicon:
    """Words to symbols; insults are whole words or stems."""

    def __init__(self, insults: Iterable[str]):
        self.insults = frozenset(insults)
        self.fixed = {w: s for s, group in SYMBOLS.items() for w in group.split()}
        self.starts = frozenset(w.rstrip("$")[: STEMS.start] for w in [*self.insults, *SYMBOLS["threat"].split()])

    def symbol(self, word: str) -> str:
        if f"{word}$" in self.insults or any(word[:n] in self.insults for n in STEMS if n <= len(word)):
            return "insult"
        return self.fixed.get(word, "other")

    def patterns(self, text: str | None) -> Counter:
        """Clause patterns that the grammar matches in ``text``."""
        found: Counter = Counter()
        lowered = (text or "").lower()
        if self.starts.isdisjoint([w[: STEMS.start] for w in WORD.findall(lowered)]):
            return found
        for clause in CLAUSE.split(lowered):
            symbols = [self.symbol(w) for w in WORD.findall(clause)]
            if "insult" in symbols or "threat" in symbols:
                found.update(p for p in GRAMMAR.run(symbols) if p)
        return found


def entries(text: str) -> set[tuple[str, str]]:
    """Possible lexicon entries (a stem, or a whole word marked ``$``) of ``text``, each with the word before it."""
    found, before = set(), ""
    for word in WORD.findall(text.lower()):
        if len(word) >= 3:
            found.add((f"{word}$", before))
            found.update((word[:n], before) for n in STEMS if n <= len(word))
        before = word
    return found


def used_words(text: str) -> set[str]:
    """Words that ``text`` uses at least once without negating or reporting them."""
    found: set[str] = set()
    for clause in CLAUSE.split(text.lower()):
        words = WORD.findall(clause)
        if MARKERS.isdisjoint(words):
            found.update(words)
            continue
        left = 0
        for word in words:
            if not left:
                found.add(word)
            left = SCOPE if word in NEGATIONS else max(0, left - 1)
            if word in REPORTS:
                break
    return found


class ToxicityModel:
    """Learned insults, pattern weights and base score."""

    def __init__(self, insults: Iterable[str], weights: dict[str, float], base: float):
        self.lexicon, self.weights, self.base = Lexicon(insults), weights, base

    def score(self, text: str | None) -> float:
        clean = 1.0 - self.base
        for pattern, n in self.lexicon.patterns(text).items():
            clean *= (1.0 - self.weights[pattern]) ** n
        return 1.0 - clean


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> DataFrame:
    """``(text, toxic)`` of at most ``limit`` labelled documents (``doc_id``, ``toxic``), chosen by a hash of the id."""
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", "text").where("text is not null")
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def fit(sample: DataFrame) -> ToxicityModel:
    """Learn the lexicon and the weights from ``sample`` (``text``, ``toxic``), which is read three times."""
    toxic = sample.where(F.col("toxic") == 1).select("text")
    labelled = sample.select("text", F.col("toxic").cast("int"))

    def toxic_places(piece: pa.RecordBatch) -> dict[str, list]:
        found = {e for t in piece.column(0).to_pylist() for e in entries(t)}
        return {"entry": [e for e, _ in found], "before": [b for _, b in found]}

    places = map_rows(toxic, "entry string, before string", toxic_places, rows=32).distinct().groupBy("entry").agg(F.count(F.lit(1)).alias("places"))
    candidates = dict.fromkeys(r["entry"] for r in _best(places.where(F.col("places") >= PLACES), 20 * LEXICON))

    def texts_with(piece: pa.RecordBatch) -> dict[str, list]:
        seen: Counter = Counter()
        for text, flag in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist()):
            found = {e for w in used_words(text) for e in (f"{w}$", *(w[:n] for n in STEMS if n <= len(w))) if e in candidates}
            seen.update((e, flag) for e in (ANY, *found))
        return {"entry": [e for e, _ in seen], "toxic": [t for _, t in seen], "n": list(seen.values())}

    counts = map_rows(labelled, "entry string, toxic int, n long", texts_with).groupBy("entry", "toxic").agg(F.sum("n").alias("n"))
    texts = {(r["entry"], r["toxic"]): r["n"] for r in counts.collect()}  # at most two rows per candidate
    n = lambda entry, flag: texts.get((entry, flag), 0)
    kept = [e for e in candidates if n(e, 1) and RATIO * n(e, 0) * n(ANY, 1) <= n(e, 1) * n(ANY, 0)]
    stems = {e for e in kept if not e.endswith("$")}
    insults = [e for e in kept if not any(e.rstrip("$")[:n] in stems for n in STEMS if n < len(e.rstrip("$")) + e.endswith("$"))][:LEXICON]
    return _weighted(sample, insults)


def _best(counts: DataFrame, limit: int) -> list:
    return counts.orderBy(F.desc("places"), "entry").limit(limit).collect()


def _weighted(sample: DataFrame, insults: list[str]) -> ToxicityModel:
    """Pattern weights: the share of toxic texts among those that hold the pattern, from the starting belief."""
    lexicon = Lexicon(insults)

    def match(piece: pa.RecordBatch) -> dict[str, list]:
        seen: Counter = Counter()
        for text, toxic in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist()):
            seen.update((p, toxic) for p in (set(lexicon.patterns(text)) or {""}))
        return {"pattern": [p for p, _ in seen], "toxic": [t for _, t in seen], "n": list(seen.values())}

    found = map_rows(sample.select("text", F.col("toxic").cast("int")), "pattern string, toxic int, n long", match)
    texts = {(r["pattern"], r["toxic"]): r["n"] for r in found.groupBy("pattern", "toxic").agg(F.sum("n").alias("n")).collect()}
    share = lambda p, prior: (texts.get((p, 1), 0) + prior * PRIOR_TEXTS) / (texts.get((p, 1), 0) + texts.get((p, 0), 0) + PRIOR_TEXTS)
    return ToxicityModel(insults, {p: share(p, prior) for p, prior in PATTERNS.items()}, min(share("", 0.02), THRESHOLD / 2))


def score_texts(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` per row."""

    def score(piece: pa.RecordBatch) -> dict[str, list]:
        return {"id": piece.column(0), "score": [model.score(t) for t in piece.column(1).to_pylist()]}

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_rows(rows, "id long, score double", score)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    at = docs.columns.index(text_col)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array([model.score(t) < threshold for t in batch.column(at).to_pylist()], type=pa.bool_()))
        release_memory()

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids that learning never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
