"""Mart counts as of each snapshot day equal a mart rebuilt on that day's requests."""

from __future__ import annotations

from data_folders import data_dir
from pyspark.sql import functions as F

from anchorage.operators import mart
from anchorage.operators.model import anchor_tables
from anchorage.plans import reports as R
from anchorage.sources.tables import load_search_tables, snapshot_datasets


def test_history_equals_marts_rebuilt_per_day(spark):
    d = data_dir("sf0.001")
    got = {(r.snapshot_date, r.trend_id, r.region_id): r.request_count
           for r in R.trend_mart_by_snapshot(spark, d).collect()}
    tables = load_search_tables(spark, d)
    days = [r[0] for r in tables.requests.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    assert {k[0] for k in got} == set(days)
    for day in (days[0], days[len(days) // 2], days[-1]):
        sub = tables.replace(requests=tables.requests.where(F.col("snapshot_date") <= F.lit(day)))
        typed = mart.trends_mart_typed(anchor_tables(snapshot_datasets(sub), R.LOAD_TS, unknown="null"), R.AS_OF,
                                       5, tables.phrases.select("trend_id", "text"))
        want = {(day, r.trend_id, r.region_id): r.request_count for r in typed.collect()}
        assert {k: v for k, v in got.items() if k[0] == day} == want
