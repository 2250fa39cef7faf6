"""Whitening of embeddings along their leading principal components, found by contour integration.

Spark adds up the covariance; its leading eigenvectors come from the resolvent
``(z - V)^-1``, integrated along a circle around the wanted eigenvalues.  The
integral projects random vectors onto their eigenspace, Rayleigh-Ritz picks the
components in it, and the inertia of ``V - s`` tells how many there must be.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.llm.integer_vectors import added_up, as_matrix, integer_vectors
from anchorage.session import saved

QUADRATURE_POINTS = 16
# Eigenvalues below this part of the total variance count as none.
_NO_VARIANCE = 1e-12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of the symmetric ``matrix``."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        column, rest = a[i + 1:, i].copy(), a[i + 1:, i + 1:]
        length = np.linalg.norm(column)
        if length == 0:
            continue
        mirror = column.copy()
        mirror[0] += np.copysign(length, column[0])
        mirror /= np.linalg.norm(mirror)
        image = 2 * (rest @ mirror)
        image -= (mirror @ image) * mirror
        rest -= np.outer(mirror, image) + np.outer(image, mirror)
        a[i + 1, i] = -np.copysign(length, column[0])
    return np.diag(a).copy(), np.diag(a, -1).copy()


def eigenvalues_above(shift: float, diagonal: np.ndarray, off: np.ndarray) -> int:
    """By Sylvester's law: the positive pivots of the tridiagonal matrix less ``shift``."""
    above, pivot = 0, 1.0
    for i, value in enumerate(diagonal):
        pivot = value - shift - (off[i - 1] ** 2 / pivot if i else 0.0)
        pivot = pivot or -np.finfo(float).tiny ** 0.5
        above += pivot > 0
    return above


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size = len(matrix)
    wanted = min(wanted, size)
    diagonal, off = tridiagonal(matrix)
    top = np.abs(matrix).sum(axis=1).max()

    def place(number: int) -> float:
        """The eigenvalue with ``number`` - 1 larger ones, to about nine digits."""
        low, high = -top, top
        for _ in range(40):
            middle = (low + high) / 2
            low, high = (middle, high) if eigenvalues_above(middle, diagonal, off) >= number else (low, middle)
        return (low + high) / 2

    # The circle passes through the widest gap after the wanted eigenvalues, so equal ones stay together.
    places = [place(i) for i in range(wanted, min(size, wanted + 8) + 1)]
    gaps = [a - b for a, b in zip(places, places[1:], strict=False)]
    if gaps and (wanted + 8 < size or max(gaps) > 0.1 * places[0]):
        at = int(np.argmax(gaps))
        low = (places[at] + places[at + 1]) / 2
    else:
        low = places[-1] - 0.1 * top
    high = place(1) + 0.1 * (place(1) - low)
    inside = eigenvalues_above(low, diagonal, off)

    centre, radius = (low + high) / 2, (high - low) / 2
    angles = np.pi * (np.arange(QUADRATURE_POINTS) + 0.5) / QUADRATURE_POINTS
    start = np.random.default_rng(0).normal(size=(size, min(size, inside + 8)))
    last = np.inf
    for _ in range(50):
        # The lower half of the circle adds the complex conjugate.
        space = sum((radius * np.exp(1j * t) * np.linalg.solve(
            (centre + radius * np.exp(1j * t)) * np.eye(size) - matrix, start)).real for t in angles)
        basis, _ = np.linalg.qr(space)
        values, turns = np.linalg.eigh(basis.T @ matrix @ basis)
        values, start = values[::-1], (basis @ turns)[:, ::-1]
        error = np.abs(matrix @ start[:, :wanted] - start[:, :wanted] * values[:wanted]).max()
        if (values > low).sum() == inside and (error <= 1e-14 * top or error >= last / 2):
            return values[:wanted], start[:, :wanted]
        last = error
    raise ArithmeticError(f"found {(values > low).sum()} of {inside} eigenvalues above {low}")


def _covariance(rows: DataFrame, centred: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """The covariance over ``rows (x)`` of what ``centred`` makes of them, added up task by task."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                z = centred(as_matrix(batch.column(0)))
                total = z.T @ z if total is None else total + z.T @ z
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))],
                ["row", "values"])

    found = added_up(rows.select("x").mapInArrow(products, "row int, values array<double>"))
    return np.array([found[i] for i in sorted(found)]) / n


def whiten_vectors(vectors: DataFrame, *, components: int = 4, scale: int = 256) -> DataFrame:
    """Every vector's whitened coordinates along the ``components`` leading principal components.

    Vectors become whole numbers ``floor(scale * component)``; shorter ones are
    filled up with zeros.  The components are fitted on each distinct vector
    once, so copies carry no weight.  Null vectors and those with a null or
    non-finite component are left out, repeated ids are kept, and components
    without variance are not returned: without vectors, or with a single distinct
    one, the result is empty.

    Returns ``vec_id, component`` (from 1), ``n`` (distinct vectors),
    ``deviation`` (exact sum over dimensions of ``(n x - S)^2``, with ``S`` the
    sum of the distinct vectors; null if it exceeds 64 bits), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (largest
    deviation of the whitened covariance from the identity).
    """
    spark = vectors.sparkSession
    result = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    whole = integer_vectors(vectors, scale)
    size = whole.agg(F.max(F.size("x"))).first()[0]
    if size is None:
        return spark.createDataFrame([], result)
    whole = whole.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("x"))))
    distinct = saved(whole.select("x").distinct(), "distinct-vectors")
    n = distinct.count()

    def column_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [as_matrix(batch.column(0)).sum(axis=0).tolist()]
            yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array(sums, pa.list_(pa.int64()))],
                                             ["row", "values"])

    sums = np.array([int(s) for s in added_up(distinct.mapInArrow(column_sums, "row int, values array<long>"))[0]])

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    covariance = _covariance(distinct, centred, n)
    variance = np.trace(covariance)
    if variance <= 0:
        return spark.createDataFrame([], result)
    values, axes = leading_eigenpairs(covariance, components)
    used = values > _NO_VARIANCE * variance
    scaled, explained = axes[:, used] / np.sqrt(values[used]), values[used] / variance
    error = float(np.abs(_covariance(distinct, lambda x: centred(x) @ scaled, n) - np.eye(used.sum())).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = as_matrix(batch.column(1))
            deviation = ((n * x - sums) ** 2).sum(axis=1)
            too_large = ((n * x.astype(float) - sums) ** 2).sum(axis=1) > 9.2e18
            rows = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(rows), n)), pa.array(deviation[rows], mask=too_large[rows]),
                 pa.array((centred(x) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(rows), error))], [f.split()[0] for f in result.split(", ")])

    return whole.mapInArrow(project, result)
