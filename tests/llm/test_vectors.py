"""Whitening and clustering of vectors against plain numpy and plain loops."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from anchorage.llm.centroid_clustering import VantageTree, cluster_vectors
from anchorage.llm.whitening import leading_eigenpairs, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture()
def vectors(spark):
    """Made-up vectors of ``size`` components, with copies, a row without an id and rows that take no part."""
    def build(size):
        rng = np.random.default_rng(4)
        rows = [(rng.normal(size=size) * np.linspace(0.1, 0.9, size)).tolist() for _ in range(150)]
        odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1)]
        rows += [rows[3]] * 40 + odd
        return spark.createDataFrame([(None if i == 7 else i, r, 0) for i, r in enumerate(rows)], SCHEMA)
    return build


def whole_numbers(df, scale):
    rows = [(r["vec_id"], r["embedding"]) for r in df.collect()]
    return {i: np.floor(scale * np.array(v)).astype(np.int64) for i, v in rows
            if v and None not in v and np.isfinite(v).all()}


@pytest.mark.parametrize("values", [[5, 5, 5, 5, 5, 1], [9, 8, 7, 6, 6, 1, 0], [3, 1], [4, 0, 0, 0, 0], [1] * 20,
                                    [100, 99.9999, 3, 2.9999, 2.9998, *range(1, 30)], [2]])
def test_eigenpairs_of_known_matrices(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    found, axes = leading_eigenpairs((matrix + matrix.T) / 2, 4)
    assert np.allclose(found, sorted(values, reverse=True)[:4], atol=1e-11 * max(values))
    assert np.allclose(matrix @ axes, axes * found, atol=1e-11 * max(values))
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)


def test_whitened_vectors_equal_plain_numpy(vectors):
    df = vectors(9)
    x = whole_numbers(df, 256)
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, mean = len(fit), fit.mean(axis=0)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    found = whiten_vectors(df).collect()
    assert len(found) == 4 * len(x)
    signs = {}
    for r in found:
        k = r["component"]
        expected = (x[r["vec_id"]] - mean) @ axes[:, -k] / np.sqrt(values[-k])
        sign = signs.setdefault(k, np.sign(expected * r["whitened"]))
        assert abs(sign * r["whitened"] - expected) < 1e-9 and r["identity_error"] < 1e-9 and r["n"] == n
        assert r["deviation"] == ((n * x[r["vec_id"]] - fit.sum(axis=0)) ** 2).sum()
        assert abs(r["explained"] - values[-k] / values.sum()) < 1e-12


def test_clusters_equal_plain_loops(vectors):
    df = vectors(64)
    x = whole_numbers(df, 64)
    order = sorted((i for i in x if i is not None), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [x[i].tolist() for i in order[:16]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v.tolist(), c, strict=True)), j) for j, c in enumerate(centroids))

    for _ in range(3):
        groups = {}
        for v in x.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for j, members in groups.items():
            centroids[j] = [int(s) // len(members) for s in np.sum(members, axis=0)]
    found = cluster_vectors(df).collect()
    expected = {i: nearest(v) for i, v in x.items()}
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in found} == expected and len(found) == len(x)
    for r in found:
        assert r["inertia"] == sum(d for d, _ in expected.values())
        assert r["cluster_inertia"] == sum(d for d, j in expected.values() if j == r["cluster"])
        digest = hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()
        assert r["centroid_sha256"] == digest


def test_tree_finds_the_nearest_with_ties():
    rng = np.random.default_rng(2)
    points = rng.integers(-3, 4, (40, 3))
    rows = rng.integers(-4, 5, (500, 3))
    squared = ((rows[:, None] - points) ** 2).sum(axis=2)
    label, best = VantageTree(points).nearest(rows)
    assert (label == squared.argmin(axis=1)).all() and (best == squared.min(axis=1)).all()


@pytest.mark.parametrize("operator", [whiten_vectors, cluster_vectors])
def test_without_usable_vectors_the_result_is_empty(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    assert operator(spark.createDataFrame([(1, None, 0), (2, [None], 0)], SCHEMA)).count() == 0
