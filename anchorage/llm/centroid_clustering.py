"""K-means in whole numbers; each round finds the nearest centroid through a vantage-point tree."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.llm.integer_vectors import added_up, as_matrix, integer_vectors
from anchorage.session import saved

# Bounds come from rounded square roots; this much more is searched so that none is cut off wrongly.
_SLACK = 1 - 1e-9


class VantageTree:
    """Finds the nearest of a few points by exact squared distance, ties to the smaller number.

    Every node holds one point and, for each of its two subtrees, the smallest
    and largest distance from that point to theirs.  By the triangle inequality
    these bound the distance from a vector to any point of a subtree.
    """

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self._nodes: list[tuple[int, list[tuple[int, float, float]]]] = []
        self._grow(np.arange(len(points)))

    def _grow(self, members: np.ndarray) -> int:
        node, vantage, rest = len(self._nodes), int(members[0]), members[1:]
        self._nodes.append((vantage, []))
        if len(rest):
            far = np.sqrt(((self.points[rest] - self.points[vantage]) ** 2).sum(axis=1).astype(float))
            order = np.argsort(far, kind="stable")
            for half in np.array_split(order, 2):
                if len(half):
                    child = self._grow(rest[half])
                    self._nodes[node][1].append((child, far[half].min(), far[half].max()))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest point of every row.

        Each row visits its open node of smallest bound first and ends once no
        bound is within its best distance; the rows at one node are worked out together.
        """
        everyone = np.arange(len(vectors))
        bound = np.full((len(vectors), len(self._nodes)), np.inf)
        bound[:, 0] = 0
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        label = np.zeros(len(vectors), np.int32)
        while True:
            at = bound.argmin(axis=1)
            lowest = bound[everyone, at]
            searching = np.isfinite(lowest) & (lowest * _SLACK <= np.sqrt(best.astype(float)))
            if not searching.any():
                return label, best
            for node in np.unique(at[searching]):
                rows = np.flatnonzero(searching & (at == node))
                number, children = self._nodes[node]
                squared = ((vectors[rows] - self.points[number]) ** 2).sum(axis=1)
                nearer = (squared < best[rows]) | ((squared == best[rows]) & (number < label[rows]))
                best[rows[nearer]], label[rows[nearer]] = squared[nearer], number
                distance = np.sqrt(squared.astype(float))
                for child, low, high in children:
                    bound[rows, child] = np.maximum(np.maximum(low - distance, distance - high), lowest[rows])
                bound[rows, node] = np.inf


def _round(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: rounded-down means of their vectors; one without vectors stays."""
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((len(centroids), 1), np.int64)
        total = np.zeros_like(centroids)
        for batch in batches:
            x = as_matrix(batch.column(0))
            label, _ = tree.value.nearest(x)
            np.add.at(total, label, x)
            count[:, 0] += np.bincount(label, minlength=len(centroids))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(centroids)), pa.int32()),
             pa.array(np.hstack([total, count]).tolist(), pa.list_(pa.int64()))], ["row", "values"])

    found = added_up(vectors.select("x").mapInArrow(sums, "row int, values array<long>")
                     .withColumn("values", F.col("values").cast("array<decimal(20,0)>")))
    moved = [[int(t) // int(count) for t in total] if count else old
             for (*total, count), old in zip((found[i] for i in sorted(found)), centroids.tolist(), strict=True)]
    return np.array(moved, np.int64)


def cluster_vectors(vectors: DataFrame, *, clusters: int = 16, rounds: int = 3, scale: int = 64,
                    components: int = 64, seed: int = 1) -> DataFrame:
    """The nearest centroid of every vector of ``components`` components after ``rounds`` rounds of k-means.

    Components become ``floor(scale * component)``, so all sums and distances are
    exact; squared distances have to fit 64 bits.  The first centroids are the
    vectors whose ``<seed>:<vec_id>`` has the smallest SHA-256; all of them, if
    there are fewer than ``clusters``.  Repeated rows count each time and rows
    without an id are assigned too.  Vectors that are null, of another length or
    hold null or non-finite components are left out; without vectors the result is empty.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all), and
    ``centroid_sha256`` of the final centroid's components joined by commas.
    """
    spark = vectors.sparkSession
    kept = saved(integer_vectors(vectors, scale, components), "integer-vectors")
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(lot.asc_nulls_last(), "x").limit(clusters).collect()
    centroids = np.array([r["x"] for r in first], np.int64).reshape(-1, components)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _round(kept, centroids)
    tree = spark.sparkContext.broadcast(VantageTree(centroids) if len(centroids) else None)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                label, distance = tree.value.nearest(as_matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(label), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    assigned = saved(kept.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned")
    # One row per centroid, however many vectors there are.
    digests = spark.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())],
        "cluster int, centroid_sha256 string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = inertia.agg(F.sum("cluster_inertia")).first()[0]
    return (assigned.join(F.broadcast(inertia.join(digests, "cluster")), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(whole).cast("long").alias("inertia"),
                    "centroid_sha256"))
