"""Toxicity scores from a learned lexicon, misspellings and the words around each hit.

The lexicon holds whole words and word stems that labelled toxic texts have and
others lack. Its trie runs against a Levenshtein automaton, so a long word with
one wrong letter still counts. A hit inside quotation marks or after a verb of
saying weighs less than one aimed at somebody.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled rows used for fitting, at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
STEM_LENGTHS = range(4, 11)
# A term must be in so many toxic training texts, whatever their number: a share
# of them all would leave out the terms of less common languages.
LEAST_TEXTS = 5
# Nor may chance easily give a term only toxic texts: that takes more of them where many texts are toxic.
MOST_CHANCE = 1e-4
LEAST_PRECISION = 0.9  # share of toxic texts among those with the term
FUZZY_LENGTH = 6  # letters of a word that may have one wrong
CACHED_WORDS = 200_000  # words, and moves of the automaton, that a task remembers

_WORD = re.compile(r"[^\W_]+")
_QUOTES = re.compile("[\"“”„«»]")
_SAYING = re.compile(r"\b(?:said|says|called|wrote|quot\w*|word|term|sagte|nannte|schrieb|wort|dit|mot|dijo|llam\w+|palabra)\b")
_AIMED = re.compile(r"\b(?:you|your|youre|du|dein\w*|ihr|tu|toi|vous|tú|eres|usted)\b|!")
_WINDOW = 60  # characters on each side of a hit


class Model(NamedTuple):
    """``terms`` are whole words, ``stems`` beginnings of words; ``weights`` belong to the features of a text."""

    terms: tuple[str, ...]
    stems: tuple[str, ...]
    weights: tuple[float, ...]


class LexiconAutomaton(dict):
    """0 for a word without a hit, 1 for one in the lexicon, 2 for a misspelling; remembered for each word.

    A state is the set of trie nodes that a word's letters so far can lead to,
    each with the errors made on the way. States and their transitions are
    made when a word first needs them.
    """

    def __init__(self, terms: tuple[str, ...], stems: tuple[str, ...]):
        self.children: list[dict[str, int]] = [{}]
        self.kind = [""]
        self.forgiving = [False]
        for word, kind in [*((t, "word") for t in terms), *((s, "stem") for s in stems)]:
            node = 0
            for letter in word:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({}), self.kind.append(""), self.forgiving.append(False)
                node = self.children[node][letter]
                self.forgiving[node] |= kind == "word" and len(word) >= FUZZY_LENGTH
            self.kind[node] = self.kind[node] or kind
        self.forgiving[0] = any(self.forgiving)
        self.moves: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._closed({(0, 0)})

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """With the nodes reached by leaving out one letter of the lexicon."""
        skipped = {(child, 1) for node, errors in state if not errors for child in self.children[node].values() if self.forgiving[child]}
        return frozenset(state | skipped)

    def _moved(self, state: frozenset, letter: str) -> frozenset:
        reached = set()
        for node, errors in state:
            if self.kind[node] == "stem" and not errors:
                reached.add((node, 0))
            if letter in self.children[node]:
                child = self.children[node][letter]
                if not errors or self.forgiving[child]:
                    reached.add((child, errors))
            if not errors and self.forgiving[node]:
                reached.add((node, 1))
                reached.update((child, 1) for child in self.children[node].values() if self.forgiving[child])
        return self._closed(reached)

    def __missing__(self, word: str) -> int:
        state = self.start
        for letter in word:
            after = self.moves.get((state, letter))
            if after is None:
                after = self.moves[state, letter] = self._moved(state, letter)
            state = after
            if not state:
                break
        ends = [errors for node, errors in state if self.kind[node] == "stem" and not errors or self.kind[node] == "word"]
        found = 0 if not ends else 1 + min(ends) if len(word) >= FUZZY_LENGTH - 1 or not min(ends) else 0
        if len(self) > CACHED_WORDS:
            self.clear()
        if len(self.moves) > CACHED_WORDS:
            self.moves.clear()
        self[word] = found
        return found


def _weight(text: str, start: int, stop: int) -> float:
    """How much a hit counts, by what stands around it."""
    before, after = text[max(0, start - _WINDOW) : start], text[stop : stop + _WINDOW]
    weight = 1.0
    if len(_QUOTES.findall(before)) % 2 and _QUOTES.search(after):
        weight *= 0.4
    if _SAYING.search(before):
        weight *= 0.6
    return min(1.0, weight * 1.5) if _AIMED.search(before) or _AIMED.search(after) else weight


def features(text: str | None, automaton: LexiconAutomaton) -> tuple[float, float]:
    """Weighted hits, and hits for each hundred words, as logarithms. A misspelled word is half a hit."""
    text = (text or "").lower()
    words = _WORD.findall(text)
    kinds = bytes(map(automaton.__getitem__, words))
    if not kinds.strip(b"\0"):
        return 0.0, 0.0
    hits = 0.0
    for match, kind in zip(_WORD.finditer(text), kinds):
        if kind:
            hits += _weight(text, match.start(), match.end()) / kind
    return math.log1p(hits), math.log1p(100 * hits / len(words))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(_WORD.findall((text or "").lower()))
            found = {(w, False) for w in words if len(w) > 2}
            found.update((w[:n], True) for w in words for n in STEM_LENGTHS if len(w) > n)
            counts[toxic].update(found)
        # Only terms of toxic texts can enter the lexicon, but other batches may have those.
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([t for t, _ in terms], pa.string()),
                pa.array([s for _, s in terms], pa.bool_()),
                pa.array([counts[1][t] for t in terms], pa.int64()),
                pa.array([counts[0][t] for t in terms], pa.int64()),
            ],
            names=["term", "stem", "toxic", "clean"],
        )


def _featured(terms: tuple[str, ...], stems: tuple[str, ...]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(terms, stems)
        for batch in batches:
            found = [features(text.as_py(), automaton) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], names=["features", "toxic"])

    return rows


def fitted_weights(rows: np.ndarray, labels: np.ndarray, ridge: float = 0.1, rounds: int = 30) -> tuple[float, ...]:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    weights = np.zeros(rows.shape[1])
    penalty = np.diag([ridge] * (rows.shape[1] - 1) + [1e-3])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - labels) + penalty @ weights
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + penalty
        weights -= np.linalg.solve(bend, slope)
    return tuple(map(float, weights))


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Model:
    """Learn lexicon and weights from ``labels(doc_id, toxic)`` on the texts of ``docs``.

    At most ``training_rows`` labelled rows are used, so what comes to the driver
    is bounded by them: their features, and the terms that enough of them share. Rows with a
    null label or id are left out. Without labels of both kinds every text
    scores alike.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
    )
    # Bounded by training_rows.
    training = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic").cache()
    toxic_share = training.agg(F.avg("toxic")).first()[0] or 0.0
    least = max(LEAST_TEXTS, math.log(MOST_CHANCE) / math.log(toxic_share)) if 0 < toxic_share < 1 else math.inf
    counts = training.mapInArrow(_term_counts, "term string, stem boolean, toxic long, clean long").groupBy("term", "stem")
    terms = (
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= least) & (F.col("toxic") >= LEAST_PRECISION * (F.col("toxic") + F.col("clean"))))
        .collect()
    )
    stems = {t["term"] for t in terms if t["stem"]}
    stems = {s for s in stems if not any(s[:n] in stems for n in STEM_LENGTHS if n < len(s))}
    words = {t["term"] for t in terms if not t["stem"]}
    # A word whose stem is no more telling than itself goes in as the word, which also catches its misspellings.
    by_term = {(t["term"], t["stem"]): t["toxic"] for t in terms}
    stems -= {w[:n] for w in words for n in STEM_LENGTHS if len(w) > n and by_term.get((w[:n], True), 0) <= by_term[w, False]}
    words = {w for w in words if not any(w[:n] in stems for n in STEM_LENGTHS if n < len(w))}
    lexicon = tuple(sorted(words)), tuple(sorted(stems))
    rows = training.mapInArrow(_featured(*lexicon), "features array<double>, toxic int").toPandas()
    training.unpersist()
    values = np.array(rows["features"].tolist(), dtype=float).reshape(-1, 2)
    return Model(*lexicon, fitted_weights(values, rows["toxic"].to_numpy(dtype=float)))


def _scores(texts: pa.Array, automaton: LexiconAutomaton, weights: tuple[float, ...]) -> np.ndarray:
    found = np.array([features(text.as_py(), automaton) for text in texts]).reshape(-1, 2)
    return 1 / (1 + np.exp(-np.clip(found @ weights[:-1] + weights[-1], -30, 30)))


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` for each row of ``docs(doc_id, text)``; other columns are ignored.

    The score is from 0 to 1. Whole texts count; a null or empty text has no
    hits. Repeated rows give repeated scores; an empty table gives none.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(model.terms, model.stems)
        for batch in batches:
            scores = _scores(batch.column(1), automaton, model.weights)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    columns = F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    return docs.select(*columns).mapInArrow(scored, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Model, most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``most``, with all their columns; no row moves for it."""
    place = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(model.terms, model.stems)
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(place), automaton, model.weights) < most))

    return docs.mapInArrow(clean, docs.schema)
