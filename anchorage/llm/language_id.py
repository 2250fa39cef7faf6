"""Language identification by known words, backing off to ever shorter character n-grams for unseen ones."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language: of whole words (length 0) and of n-grams by their length."""

    languages: list[str]
    tables: list[dict[str, np.ndarray]]


def fit_languages(labelled: DataFrame, *, per_language: int = 5_000, min_count: int = 3) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of about ``per_language`` rows of each language in ``labelled``.

    A language with fewer rows is learned from all of them, however many the
    others have.  The sample is drawn by a hash of ``doc_id`` and bounds the
    model: words and n-grams seen ``min_count`` times in it, counted by Spark.  Rows without a
    language or a text are left out.  With nothing to learn from, the model has
    no language.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    shares = labelled.groupBy("lang").agg(F.ceil(1_000_000 * per_language / F.count("*")).alias("drawn"))
    sample = (labelled.select("doc_id", "text", "lang").join(F.broadcast(shares), "lang")
              .where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("drawn")))
    words = (sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("gram"))
             .where("gram != ''").groupBy("lang", "gram").agg(F.count("*").alias("n")))
    marked = F.concat(F.lit(" "), F.col("gram"), F.lit(" "))
    grams = F.flatten(F.transform(
        F.sequence(F.lit(1), F.lit(LONGEST_GRAM)),
        lambda k: F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(marked) - k + 1)),
                              lambda i: F.substring(marked, i, k))))
    inner = (words.select("lang", "n", F.explode(grams).alias("gram"))
             .groupBy("lang", F.length("gram").alias("size"), "gram").agg(F.sum("n").alias("n")))
    counts = (words.select("lang", F.lit(0).alias("size"), "gram", "n").unionByName(inner)
              .where(F.col("n") >= min_count).toPandas())
    languages = sorted(counts["lang"].unique())
    tables = []
    for size in range(LONGEST_GRAM + 1):
        own = counts[counts["size"] == size]
        wide = own.pivot(index="gram", columns="lang", values="n").reindex(columns=languages).fillna(0.0)
        seen = np.log((wide.to_numpy(float) + 0.1) / (wide.to_numpy(float).sum(axis=0) + 0.1 * max(1, len(wide))))
        tables.append(dict(zip(wide.index, seen, strict=True)))
    return LanguageModel(languages, tables)


class LanguageScorer:
    """Scores texts with one model; each distinct chunk of text is scored once and then looked up."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        # The rows of all tables below each other, and where each word or n-gram stands; row 0 holds no preference.
        self._places: list[dict[str, int]] = []
        first = 1
        for table in model.tables:
            self._places.append(dict(zip(table, range(first, first + len(table)))))
            first += len(table)
        self._table = np.array([np.zeros(len(model.languages)), *(row for t in model.tables for row in t.values())])
        # Row 0 stands for chunks without a letter.
        self._row: dict[str, int] = {}
        self._scores = np.zeros((1024, len(model.languages)))
        self._used = 1

    def __len__(self) -> int:
        return len(self._row)

    def _add(self, chunks: set[str]) -> None:
        """Score new chunks: the sum over their words of the mean row of what each word was found by."""
        places, weights, starts = [], [], []
        for chunk in chunks:
            words = _LETTERS.findall(chunk.lower())
            if not words:
                self._row[chunk] = 0
                continue
            self._row[chunk] = self._used + len(starts)
            starts.append(len(places))
            for word in words:
                found = self._found(word)
                places += found
                weights += [1 / len(found)] * len(found)
        if starts:
            end = self._used + len(starts)
            while end > len(self._scores):
                self._scores = np.concatenate([self._scores, np.zeros_like(self._scores)])
            self._scores[self._used:end] = np.add.reduceat(self._table[places] * np.array(weights)[:, None], starts)
            self._used = end

    def _found(self, word: str) -> list[int]:
        """The row of a known word, else those of its longest known n-grams."""
        words, *by_size = self._places
        if word in words:
            return [words[word]]
        marked = f" {word} "
        for size in range(LONGEST_GRAM, 0, -1):
            table = by_size[size - 1]
            found = [table[g] for i in range(len(marked) - size + 1) if (g := marked[i:i + size]) in table]
            if found:
                return found
        return [0]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ``und`` and 0 without a letter or a model."""
        chunks = (text or "").split()
        if not self.model.languages:
            return UNDETERMINED, 0.0
        self._add(set(chunks).difference(self._row))
        rows = np.fromiter(map(self._row.__getitem__, chunks), np.int64, len(chunks))
        if not rows.any():
            return UNDETERMINED, 0.0
        total = self._scores[rows].sum(axis=0)
        weight = np.exp(total - total.max())
        best = int(np.argmax(total))
        return self.model.languages[best], float(weight[best] / weight.sum())


_LOADED: list[LanguageScorer] = []


def _worker_scorer(model: LanguageModel, max_words: int) -> LanguageScorer:
    """The scorer of this Python worker, kept between tasks until it knows ``max_words`` chunks."""
    if not _LOADED or _LOADED[0].model is not model or len(_LOADED[0]) > max_words:
        _LOADED[:] = [LanguageScorer(model)]
    return _LOADED[0]


def identify_languages(docs: DataFrame, model: LanguageModel, *, max_words: int = 800_000) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, judged by its whole text alone.

    A null text or one without a letter is ``und`` with score 0.  The model is
    bounded by the sample it was learned from and travels with the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scorer = _worker_scorer(shared.value, max_words)
            found = [scorer.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
