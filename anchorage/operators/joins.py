"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds of a join side that is sent whole to every task.  The dimension tables
# this library broadcasts (trend phrases, trend and region names) have a few
# thousand rows; anything above either bound is joined by shuffle.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` is within ``max_rows`` and ``max_bytes``; measuring stops after ``max_rows + 1`` rows."""
    width = sum((F.coalesce(F.octet_length(F.col(name)), F.lit(0)) if kind == "string" else F.lit(8)
                 for name, kind in df.dtypes), F.lit(8))
    rows, size = df.limit(max_rows + 1).agg(F.count("*"), F.sum(width)).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring that it is within ``max_rows`` and ``max_bytes``.

    Otherwise the DataFrame is returned unmarked and the planner uses a shuffle
    join (with adaptive execution splitting skewed keys).  The measurement is
    made anew each time, since the table behind a plan may have grown.
    """
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df
