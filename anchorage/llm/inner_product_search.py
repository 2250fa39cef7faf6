"""Exact search for the highest inner products, pruned by vector length and rotated partial sums.

Vectors are visited by descending length.  An orthogonal rotation, fitted on a
sample, moves most of their energy into the first components, so the partial
inner product over these plus the product of the remaining lengths (the
Cauchy-Schwarz bound) rules out most candidates; only the others are scored in
full.  The rotation changes speed, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anchorage.session import saved

BLOCK_SCHEMA = "block long, longest double, ids binary, vectors binary"


def usable_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """``vec_id`` and the whole-number components ``floor(scale * x)``, for vectors of finite components only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
                    .alias("v"))
            .withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))))


def _blocks(vectors: DataFrame, width: int, rows: int) -> DataFrame:
    """``vectors`` by descending length, packed into matrices of at most ``rows`` rows, shorter ones padded with 0."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                matrix = np.zeros((part.num_rows, width))
                sizes = part.column("v").value_lengths().to_numpy()
                matrix[np.arange(width) < sizes[:, None]] = part.column("v").flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(part.column("vec_id")[0].as_py())]), pa.array([part.column("norm")[0].as_py()]),
                     pa.array([part.column("vec_id").to_numpy().astype("<i8").tobytes()]),
                     pa.array([matrix.astype("<f8").tobytes()])], ["block", "longest", "ids", "vectors"])

    return (vectors.repartitionByRange(F.desc("norm"), F.col("vec_id")).sortWithinPartitions(F.desc("norm"), "vec_id")
            .mapInArrow(pack, BLOCK_SCHEMA))


class BestScores:
    """The ``k`` best partners of each query in one block, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int) -> None:
        self.ids, self._queries, self._k = ids, queries, k
        self._rotation, self._head = rotation, max(1, rotation.shape[0] // 2)
        self._turned = queries @ rotation
        self._length = np.linalg.norm(queries, axis=1)
        self._rest = np.linalg.norm(self._turned[:, self._head:], axis=1)
        self.scores = np.full((len(ids), k), -np.inf)
        self.partners = np.full((len(ids), k), np.iinfo(np.int64).max)

    def visit(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        floor = self.scores[:, -1]
        length = np.linalg.norm(vectors, axis=1)
        slack = 1e-6 * (1 + self._length * length.max(initial=0.0))
        live = np.flatnonzero(self._length * length.max(initial=0.0) + slack >= floor)
        if not len(live) or not len(ids):
            return
        turned = vectors @ self._rotation
        bound = (self._turned[live, :self._head] @ turned[:, :self._head].T
                 + np.outer(self._rest[live], np.linalg.norm(turned[:, self._head:], axis=1)))
        near = bound + slack[live, None] >= floor[live, None]
        near &= self.ids[live, None] != ids
        rows, columns = np.nonzero(near)
        # Whole numbers: sums below 2**53 are exact in floating point.
        exact = self._length.max() * length.max() < 2 ** 53
        left, right = (self._queries, vectors) if exact else (self._queries.astype(np.int64), vectors.astype(np.int64))
        if len(rows) > near.size // 8:
            scores = (left[live] @ right.T)[rows, columns]
        else:
            scores = np.concatenate([np.einsum("ij,ij->i", left[live[rows[i:i + 65536]]], right[columns[i:i + 65536]])
                                     for i in range(0, len(rows), 65536)] or [np.zeros(0)])
        better = scores >= floor[live[rows]]
        rows, columns, scores = live[rows[better]], columns[better], scores[better]
        for row in np.unique(rows):
            own = rows == row if len(rows) < 64 else slice(*np.searchsorted(rows, [row, row + 1]))
            partners = np.concatenate([self.partners[row], ids[columns[own]]])
            values = np.concatenate([self.scores[row], scores[own]])
            order = np.lexsort((partners, -values))[:self._k]
            self.scores[row], self.partners[row] = values[order], partners[order]


def top_inner_products(vectors: DataFrame, *, query_every: int = 50, k: int = 5, scale: float = 256.0,
                       block_rows: int = 2048, sample_rows: int = 10_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products with all other rows.

    Queries are the rows of ``vectors (vec_id, embedding)`` whose id is
    divisible by ``query_every``; components count as ``floor(scale * x)``, so
    scores are exact whole numbers, and ties go to the smaller ``vec_id``.
    Vectors that are null or hold a null or non-finite component take no part;
    shorter vectors count as padded with zeros; fewer than ``k`` partners give
    fewer rows.  Matrices of ``block_rows`` vectors meet matrices of as many
    queries, so memory per task is fixed whatever the number of either.
    """
    usable = saved(usable_vectors(vectors, scale), "vectors")
    width = usable.agg(F.max(F.size("v"))).first()[0]
    if not width:
        width = 1
    sample = np.zeros((0, width))
    drawn = usable.orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("v").toPandas()["v"]
    if len(drawn):
        sample = np.array([np.pad(v, (0, width - len(v))) for v in drawn])
    rotation = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]

    candidates = saved(_blocks(usable, width, block_rows), "candidates")
    asked = usable.where(F.pmod("vec_id", F.lit(query_every)) == 0)
    buckets = -(-asked.count() // block_rows) or 1
    queries = (_blocks(asked, width, block_rows)
               .select(F.pmod(F.xxhash64("block"), F.lit(buckets)).alias("bucket"), F.col("block").alias("query_block"),
                       F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")))
    # Every query block visits every candidate block, in stripes of 16 blocks that run in parallel.
    stripes = -(-candidates.count() // 16) or 1
    tiles = (candidates.withColumns({"bucket": F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))),
                                     "stripe": F.pmod(F.xxhash64("block"), F.lit(stripes))})
             .join(queries, "bucket")
             .repartition("query_block", "stripe")
             .sortWithinPartitions("query_block", "stripe", F.desc("longest")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(best: BestScores) -> pa.RecordBatch:
            real = best.scores > -np.inf
            rows = np.nonzero(real)[0]
            return pa.RecordBatch.from_arrays(
                [pa.array(best.ids[rows]), pa.array(best.partners[real]), pa.array(best.scores[real].astype(np.int64))],
                ["query_id", "vec_id", "score"])

        key, best = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if key != (row["query_block"], row["stripe"]):
                    if best is not None:
                        yield found(best)
                    key = row["query_block"], row["stripe"]
                    best = BestScores(np.frombuffer(row["query_ids"], "<i8"),
                                      np.frombuffer(row["query_vectors"]).reshape(-1, width), rotation, k)
                best.visit(np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["vectors"]).reshape(-1, width))
        if best is not None:
            yield found(best)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (tiles.mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
