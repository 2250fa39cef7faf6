"""The anchor model as DataFrames over snapshot datasets, without writing it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame

from anchorage.operators.anchor import decompose, stamp_load_date
from anchorage.operators.facts import resolve_contains


def anchor_tables(datasets: Mapping[str, DataFrame], load_ts: dt.datetime | str | None = None,
                  unknown: str = "error") -> dict[str, DataFrame]:
    """All 16 anchor tables of one snapshot, Contains resolved against its requests.

    This is the warehouse as one load of the snapshot would leave it; the
    tables are lazy, so a report reads only the columns and tables it uses.
    """
    t = decompose(datasets, load_ts, unknown=unknown)
    contains = resolve_contains(datasets["CONTAINS"], t["Request_Text"], trend_col="trendId")
    t["Contains"] = stamp_load_date({"Contains": contains}, load_ts)["Contains"]
    return t
