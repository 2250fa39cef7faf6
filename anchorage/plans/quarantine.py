"""Loading a dirty snapshot: good rows go to the warehouse, bad ones to a quarantine that says why."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anchorage.functions.scalars import GENDER_CODES, STATUS_CODES
from anchorage.operators.joins import broadcast_if_small
from anchorage.operators.quality import _off_dictionary, _union
from anchorage.plans.jobs import load_warehouse, write_concurrently
from anchorage.session import saved
from anchorage.sources.tables import SearchTables, snapshot_datasets
from anchorage.sources.warehouse import Warehouse

# The id by which each table's bad rows are reported.
ROW_IDS = {"site_users": "user_id", "search_trends": "trend_id", "trend_phrases": "trend_id",
           "user_regions": "user_id", "search_requests": "request_id", "geo_regions": "region_id"}


def _judged(rows: DataFrame, faults: dict[str, Column], keys: dict[str, DataFrame] | None = None) -> DataFrame:
    """``rows`` with ``reasons``: the names of the faults that hold and of the keys that no good row has."""
    columns, faults = rows.columns, dict(faults)
    for key, known in (keys or {}).items():
        found = f"_{key}_found"
        rows = rows.join(broadcast_if_small(known.select(key).distinct().withColumn(found, F.lit(True))), key, "left")
        faults[key] = F.col(found).isNull()
    reasons = F.array_compact(F.array(*(F.when(holds, F.lit(name)) for name, holds in faults.items())))
    return saved(rows.select(*columns, reasons.cast("array<string>").alias("reasons")), "judged")


def _good(judged: DataFrame) -> DataFrame:
    return judged.where(F.size("reasons") == 0).drop("reasons")


def judge_snapshot(t: SearchTables) -> dict[str, DataFrame]:
    """The six tables, each row with its ``reasons`` not to be loaded; good rows have none."""
    text = {"text": F.col("text").isNull()}
    users = _judged(t.users, {"gender": _off_dictionary("gender", GENDER_CODES)})
    trends = _judged(t.trends, {"status": _off_dictionary("status", STATUS_CODES)})
    return {
        "geo_regions": _judged(t.regions, {}),
        "search_trends": trends,
        "trend_phrases": _judged(t.phrases, text, {"trend_id": _good(trends)}),
        "site_users": users,
        "user_regions": _judged(t.user_regions, {}, {"user_id": _good(users), "region_id": t.regions}),
        "search_requests": _judged(t.requests, text | {"request_date": F.col("request_date").isNull()},
                                   {"user_id": _good(users)}),
    }


def load_with_quarantine(t: SearchTables, warehouse: Warehouse, load_ts: dt.datetime | str | None = None) -> DataFrame:
    """Load the good rows of a snapshot and keep the bad ones, unchanged, in ``Quarantine_<table>``.

    Both are replaced when the load is run again.  Returns ``source_table, id,
    reason, bad_rows``; a row with several faults is counted under each.
    """
    judged = judge_snapshot(t)
    write_concurrently(warehouse, {f"Quarantine_{name}": rows.where(F.size("reasons") > 0)
                                   for name, rows in judged.items()}, "overwrite")
    load_warehouse(snapshot_datasets(SearchTables(*(_good(rows) for rows in judged.values()))), warehouse, load_ts)
    return _union(
        warehouse.read(f"Quarantine_{name}")
        .select(F.lit(name).alias("source_table"), F.col(key).alias("id"), F.explode("reasons").alias("reason"))
        .groupBy("source_table", "id", "reason").agg(F.count(F.lit(1)).alias("bad_rows"))
        for name, key in ROW_IDS.items())
