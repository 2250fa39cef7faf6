"""Embedding vectors as exact integers, and matrices added up over all tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integer_vectors(vectors: DataFrame, scale: int, components: int | None = None) -> DataFrame:
    """``vec_id, x``: every component of ``embedding`` as the whole number ``floor(scale * component)``.

    Vectors that are null or empty, hold a null or non-finite component, or have
    another number of components than asked for are left out.
    """
    value = F.col("embedding")
    whole = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))))
    size = F.size(value) == components if components else F.size(value) > 0
    return (vectors.where(whole & size)
            .select("vec_id", F.transform(value, lambda c: F.floor(c.cast("double") * scale)).alias("x")))


def as_matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column whose lists all have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def added_up(parts: DataFrame) -> dict[int, list]:
    """The sums of ``values`` per ``row`` and position; ``parts`` holds as many rows as tasks make, the result a matrix."""
    totals = (parts.select("row", F.posexplode("values").alias("at", "value"))
              .groupBy("row", "at").agg(F.sum("value").alias("total")).orderBy("row", "at").collect())
    rows: dict[int, list] = {}
    for r in totals:
        rows.setdefault(r["row"], []).append(r["total"])
    return rows
