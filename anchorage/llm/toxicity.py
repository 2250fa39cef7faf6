"""Toxicity scores from a learned lexicon whose terms are also found when misspelt.

The lexicon holds word stems that labelled toxic documents use far more than
clean ones.  Words are read by Levenshtein automata run along the lexicon's
trie, and hits are weighed within a window of neighbouring words: inside
quotation marks they speak of abuse rather than utter it.  What a misspelt hit
counts is learned from toxic texts whose terms are misspelt on purpose.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.llm.text_cache import TextCache
from anchorage.session import saved

SHORTEST_STEM, LONGEST_STEM = 4, 10
WINDOW = 24
_EDGES = re.compile(r"^\W+|\W+$")
# Marks that open a quotation, each with those that may close it.
_QUOTES = {'"': '"', "'": "'", "«": "»", "“": "”", "„": "“”", "‘": "’", "(": ")"}
_AFTER_WORD = ".,;:!?"
# Transitions of the automaton kept at a time.
_KNOWN_MOVES = 200_000


class StemAutomaton:
    """Finds the stem that a word starts with, allowing one edit in stems of five letters and more.

    A state is the set of trie nodes that the letters read so far can have
    reached, with the edits spent; transitions are worked out when first needed.
    """

    def __init__(self, stems: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}]
        self._stem: list[str | None] = [None]
        self._edits = [1]
        for stem in stems:
            node = 0
            for letter in stem:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._stem.append(None)
                    self._edits.append(0)
                node = self._children[node][letter]
                # A node may be reached with an edit if a long enough stem passes it.
                self._edits[node] = max(self._edits[node], int(len(stem) >= 5))
            self._stem[node] = stem
        self._moves: dict[tuple[frozenset, str], tuple[frozenset, str | None, str | None]] = {}
        self._start = frozenset({(0, 0)} | {(child, 1) for child in self._children[0].values() if self._edits[child]})

    def _move(self, state: frozenset, letter: str) -> tuple[frozenset, str | None, str | None]:
        """The next state, and the stems completed there exactly and with an edit."""
        key = state, letter
        if key not in self._moves:
            if len(self._moves) >= _KNOWN_MOVES:
                self._moves.clear()
            reached = set()
            for node, spent in state:
                children = self._children[node]
                if letter in children:
                    reached.add((children[letter], spent))
                if not spent:
                    reached.add((node, 1))
                    reached.update((child, 1) for child in children.values())
            for node, spent in list(reached):
                if not spent:
                    reached.update((child, 1) for child in self._children[node].values())
            reached = frozenset((n, e) for n, e in reached if not e or self._edits[n])
            ends = [(e, self._stem[n]) for n, e in reached
                    if self._stem[n] and (not e or len(self._stem[n]) >= 5)]
            self._moves[key] = (reached, min((s for e, s in ends if not e), default=None),
                                min((s for e, s in ends if e), default=None))
        return self._moves[key]

    def match(self, word: str) -> tuple[str, int] | None:
        """``(stem, edits)`` of the stem that ``word`` starts with, or else of the last it starts with but for one edit."""
        state, near = self._start, None
        for letter in word:
            state, exact, edited = self._move(state, letter)
            if exact:
                return exact, 0
            near = edited or near
            if not state:
                break
        return (near, 1) if near else None


@dataclass(frozen=True)
class ToxicityModel:
    """What tells toxic texts: a weight per stem, words that only look like one, and the coefficients of the features.

    ``discount`` is the part of its stem's weight that a misspelt hit counts.
    """

    stems: dict[str, float]
    lookalikes: frozenset[str]
    discount: float
    coefficients: np.ndarray


class ToxicityFeatures:
    """Turns texts into features; every distinct chunk of text is matched once and then looked up."""

    def __init__(self, stems: dict[str, float], lookalikes: frozenset[str], discount: float = 1.0) -> None:
        self._automaton, self._stems, self._lookalikes = StemAutomaton(stems), stems, lookalikes
        self._discount = discount
        self._known = TextCache()

    def _weight(self, chunk: str) -> tuple[float, float]:
        word = _EDGES.sub("", chunk).lower()
        found = self._automaton.match(word)
        if found is None or found[1] and word in self._lookalikes:
            return 0.0, 0.0
        stem, edits = found
        return (0.0, self._discount * self._stems[stem]) if edits else (self._stems[stem], 0.0)

    def of(self, text: str | None) -> np.ndarray:
        """Constant 1, total and densest-window weight of hits, that of quoted hits, and the weight per hundred words."""
        chunks = (text or "").split()
        for chunk in self._known.missing(set(chunks)):
            self._known[chunk] = self._weight(chunk)
        hits = [(i, *w) for i, w in enumerate(map(self._known.__getitem__, chunks)) if w != (0.0, 0.0)]
        if not hits:
            return np.array([1.0, 0, 0, 0, 0])
        at, exact, misspelt = np.array(hits).T
        starts, ends = np.array(quotations(chunks), int).reshape(-1, 2).T
        # Quotations of one text may overlap: a hit is inside if more have opened than closed before it.
        quoted = (np.searchsorted(np.sort(starts), at, "right") > np.searchsorted(np.sort(ends), at, "left"))
        weight = np.where(quoted, 0.0, exact + misspelt)
        sums = np.concatenate([[0.0], np.cumsum(weight)])
        window = (sums[np.searchsorted(at, at + WINDOW)] - sums[:-1]).max()
        return np.array([1.0, math.log1p(weight.sum()), math.log1p(window), math.log1p((exact + misspelt)[quoted].sum()),
                         math.log1p(100 * weight.sum() / len(chunks))])

    def has_misspelt(self, text: str) -> bool:
        """Whether a stem stands misspelt anywhere in ``text``."""
        return any(self._weight(chunk)[1] for chunk in set(text.split()))

    def misspell(self, text: str) -> str:
        """``text`` with one letter changed in every word that holds a stem, where such a word is still found."""
        chunks = text.split()
        for i, chunk in enumerate(chunks):
            if self._weight(chunk)[0]:
                middle = len(chunk) // 2
                changed = chunk[:middle] + ("x" if chunk[middle] != "x" else "k") + chunk[middle + 1:]
                if self._weight(changed)[1]:
                    chunks[i] = changed
        return " ".join(chunks)


def quotations(chunks: list[str]) -> list[tuple[int, int]]:
    """First and last word of every quotation, its marks paired in the order they come.

    A mark opens at the start of a word and closes at the end of one; an opening
    mark without its counterpart quotes nothing.
    """
    found, opened = [], {}
    for i, chunk in enumerate(chunks):
        if chunk[0] in _QUOTES:
            opened[chunk[0]] = i
        last = chunk.rstrip(_AFTER_WORD)[-1:]
        for mark in [m for m in opened if last and last in _QUOTES[m] and (opened[m] < i or len(chunk) > 1)]:
            found.append((opened.pop(mark), i))
    return found


def _sample(labelled: DataFrame, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label, drawn by a hash of ``doc_id``."""
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    wanted = F.lit(False)
    for label in (0, 1):
        share = min(1.0, per_class / max(1, counts.get(label, 0)))
        wanted |= ((F.col("toxic") == label)
                   & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(math.ceil(share * 1_000_000))))
    return labelled.where(wanted)


def _learn_stems(sample: DataFrame, chance: float, min_ratio: float) -> dict[str, float]:
    """Stems ``min_ratio`` times as likely in toxic documents as in clean ones, on good evidence.

    The evidence is the logarithm of how much likelier a stem's counts are with
    a share of toxic documents of its own than with that of the whole sample.  A
    stem without any meaning reaches x about once in exp(x) times; as stems grow
    with the documents, ``chance`` bounds the false ones per document.  Of stems that extend one another, the longest that loses no document stays.
    """
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    stems = F.array_distinct(F.flatten(F.transform(
        F.filter(words, lambda w: F.length(w) >= SHORTEST_STEM),
        lambda w: F.transform(F.sequence(F.lit(SHORTEST_STEM), F.least(F.length(w), F.lit(LONGEST_STEM))),
                              lambda n: F.substring(w, F.lit(1), n)))))
    ratio = ((F.col("bad") + 0.5) / (totals.get(1, 0) + 1)) / ((F.col("good") + 0.5) / (totals.get(0, 0) + 1))
    bad, good, both = F.col("bad"), F.col("good"), F.col("bad") + F.col("good")
    toxic_share = max(1, totals.get(1, 0)) / max(2, sum(totals.values()))
    evidence = (bad * F.log(bad / both / toxic_share)
                + F.when(good > 0, good * F.log(good / both / (1 - toxic_share))).otherwise(0.0))
    needed = math.log(max(1, sum(totals.values())) / chance)
    rows = (sample.select("toxic", F.explode(stems).alias("stem")).groupBy("stem")
            .agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
            .where((bad > 0) & (evidence >= needed)).withColumn("ratio", ratio).where(F.col("ratio") >= min_ratio)
            .collect())
    found = {r["stem"]: r for r in rows}
    chosen: dict[str, float] = {}
    for stem in sorted(found, key=lambda s: (len(s), s)):
        r = found[stem]
        above = next((stem[:n] for n in range(SHORTEST_STEM, len(stem)) if stem[:n] in chosen), None)
        if above and found[above]["bad"] == r["bad"]:
            del chosen[above]
        elif above and r["ratio"] <= 2 * found[above]["ratio"]:
            continue
        chosen[stem] = math.log(r["ratio"])
    return chosen


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Coefficients of a logistic regression by Newton's method, both classes weighing the same.

    No feature but the constant counts against toxicity: those that would are left out, the worst first.
    """
    used = np.arange(x.shape[1])
    while True:
        beta = np.zeros(x.shape[1])
        beta[used] = _fit_free(x[:, used], y, ridge, steps)
        if (beta[1:] >= 0).all():
            return beta
        used = used[used != 1 + np.argmin(beta[1:])]


def _fit_free(x: np.ndarray, y: np.ndarray, ridge: float, steps: int) -> np.ndarray:
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
    beta = np.zeros(x.shape[1])
    penalty = ridge * len(y) * np.eye(x.shape[1]) / 100
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(hessian, x.T @ (weight * (y - p)) - penalty @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def _harmless() -> ToxicityModel:
    """The model that calls no document toxic."""
    return ToxicityModel({}, frozenset(), 0.0, np.array([-5.0, 0, 0, 0, 0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, per_class: int = 5_000, chance: float = 0.05,
                 min_ratio: float = 20.0) -> ToxicityModel:
    """Learn from the texts of ``docs`` and the ``toxic`` marks (0 or 1) of ``labels``, joined on ``doc_id``.

    About ``per_class`` documents of each class are drawn, which bounds the
    model.  The lexicon comes from all of them, as ``chance`` leaves hardly a
    stem to luck; a third of them, the toxic ones once as they are and once
    misspelt, gives the coefficients, the rest the words that only look like a
    stem.  Rows without a mark or a text are left out; without both classes, or without a stem that
    tells them apart, every document scores below one half.
    """
    marks = labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1))
    chosen = _sample(marks, per_class).withColumnRenamed("doc_id", "marked_id")
    sample = saved(docs.select("doc_id", "text").where(F.col("text").isNotNull())
                   .join(F.broadcast(chosen), F.col("doc_id") == F.col("marked_id"))
                   .select("text", F.col("toxic").cast("int").alias("toxic"),
                           (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("fitted")), "toxicity-sample")
    stems = _learn_stems(sample, chance, min_ratio)
    automaton = StemAutomaton(stems)

    def lookalike_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = {_EDGES.sub("", c).lower() for text in batch.column(0) for c in text.as_py().split()}
            near = [w for w in words if (found := automaton.match(w)) and found[1]]
            yield pa.RecordBatch.from_arrays([pa.array(near, pa.string())], ["word"])

    lookalikes = frozenset(r["word"] for r in sample.where("toxic = 0 and not fitted").select("text")
                           .mapInArrow(lookalike_words, "word string").distinct().collect())

    fitted = sample.where("fitted").select("text", "toxic")

    def misspelt_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ToxicityFeatures(stems, lookalikes)
        for batch in batches:
            found = [reader.has_misspelt(reader.misspell(t.as_py()) if toxic.as_py() else t.as_py())
                     for t, toxic in zip(*batch.columns, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.bool_())], ["toxic", "misspelt"])

    shares = {r["toxic"]: r["share"] for r in fitted.mapInArrow(misspelt_hits, "toxic int, misspelt boolean")
              .groupBy("toxic").agg(F.avg(F.col("misspelt").cast("int")).alias("share")).collect()}
    meant, by_chance = shares.get(1, 0.0), shares.get(0, 0.0)
    discount = meant / (meant + by_chance) if meant else 0.0

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ToxicityFeatures(stems, lookalikes, discount)
        for batch in batches:
            rows = [(reader.of(text), toxic) for t, toxic in zip(*map(pa.Array.to_pylist, batch.columns), strict=True)
                    for text in ([t, reader.misspell(t)] if toxic else [t])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.tolist() for x, _ in rows], pa.list_(pa.float64())),
                 pa.array([toxic for _, toxic in rows], pa.int32())], ["x", "toxic"])

    rows = fitted.mapInArrow(features, "x array<double>, toxic int").collect()
    x, toxic = np.array([r["x"] for r in rows]).reshape(-1, 5), np.array([r["toxic"] for r in rows])
    if len(set(toxic.tolist())) < 2 or not x[toxic == 1, 1:].any():
        return _harmless()
    return ToxicityModel(stems, lookalikes, discount, _fit_logistic(x, toxic))


def _probabilities(reader: ToxicityFeatures, texts: pa.Array, coefficients: np.ndarray) -> np.ndarray:
    x = np.array([reader.of(t.as_py()) for t in texts]).reshape(-1, len(coefficients))
    return 1 / (1 + np.exp(-np.clip(x @ coefficients, -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``, from its whole text alone.

    ``score`` runs from 0 to 1; ``predicted`` is 1 from one half on.  Null and
    empty texts score as a text without any hit.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        reader = ToxicityFeatures(known.stems, known.lookalikes, known.discount)
        for batch in batches:
            p = _probabilities(reader, batch.column(1), known.coefficients)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(p), pa.array((p >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that ``model`` does not call toxic, with all their columns; only texts go through Python."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def toxic(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        reader = ToxicityFeatures(known.stems, known.lookalikes, known.discount)
        for texts in batches:
            yield pa.array(_probabilities(reader, texts, known.coefficients) >= 0.5)

    return docs.where(~F.arrow_udf(toxic, "boolean")("text"))
