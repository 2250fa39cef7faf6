"""Repeated passages against sets of all strings."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from anchorage.llm import repeated_passages as R


def brute_force(rows, width=50):
    texts = [(10**9 if i is None else i, (t or "").encode()) for i, t in rows]
    found = []
    for i, own in texts:
        earlier = {t[s:s + width] for j, t in texts if j < i for s in range(len(t) - width + 1)}
        gone = [False] * len(own)
        for s in range(len(own) - width + 1):
            if own[s:s + width] in earlier:
                gone[s:s + width] = [True] * width
        kept = bytes(b for b, g in zip(own, gone, strict=True) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        found.append((i, len(own), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(found)


def test_removal_equals_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    passages = ["".join(rng.choices("abcdé \n", k=rng.randint(45, 160))) for _ in range(12)]
    texts = [None, "", "short", "x" * 49, "x" * 50, "x" * 400, "x" * 170, "\x00" * 120, "\x00" * 80, "ab" * 100]
    for _ in range(120):
        parts = [rng.choice(passages)[rng.randint(0, 9):] if rng.random() < 0.5 else "".join(rng.choices("efgh ", k=40))
                 for _ in range(rng.randint(1, 6))]
        texts.append("".join(parts))
    texts += texts[20:30]
    rows = [(7 * i % 150, t) for i, t in enumerate(texts)] + [(None, texts[15]), (None, "n" * 60), (None, "n" * 60), (3, "again" * 30)]
    for small in (False, True):
        if small:  # many tasks, stretches and batches
            monkeypatch.setattr(R, "ANCHOR_BYTES", 3000)
            monkeypatch.setattr(R, "INDEX_BYTES", 5000)
            monkeypatch.setattr(R, "STRETCH", 100)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5 if small else 2)
        found = R.remove_repeated_passages(docs).drop("kept").collect()
        assert sorted((10**9 if r[0] is None else r[0], *r[1:]) for r in found) == brute_force(rows)


def test_an_index_tells_the_earliest_document():
    rng = np.random.default_rng(3)
    texts = [rng.integers(1, 3, rng.integers(55, 90)).astype(np.uint8) for _ in range(40)]
    texts += [np.concatenate([t[-45:], t[:40]]) for t in texts[:20]] + [t[3:53] for t in texts[:20]]
    lengths, documents = np.array([len(t) for t in texts]), np.arange(len(texts)) // 2
    whole = np.concatenate(texts)
    found = R.RunLengthIndex(whole, lengths, documents, 50).earliest()
    first = {}
    for t, d in zip(texts, documents, strict=True):
        for s in range(len(t) - 49):
            first.setdefault(t[s:s + 50].tobytes(), d)
    expected = [first[t[s:s + 50].tobytes()] for t in texts for s in range(len(t) - 49)]
    assert found.tolist() == expected == R.earliest_documents(whole, lengths, documents, 50).tolist()


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_nothing_to_compare(spark, rows):
    assert R.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == len(rows)
