"""Upkeep of the warehouse, and the behaviour reports' ways for many trends."""

from __future__ import annotations

import datetime as dt

import pytest

from anchorage.operators.behaviour import recommend_trends


def rows(warehouse, name):
    df = warehouse.read(name)
    return [tuple(r) for r in df.select([c for c in df.columns if c != "load_date"]).collect()], \
        {r[0] for r in df.select("load_date").distinct().collect()}


def test_recommendations_by_matrix_and_by_join_agree(spark):
    pairs = spark.createDataFrame([(u, i) for u in range(60) for i in range(12) if (u * 7 + i * i) % 5 < 2],
                                  "user long, item long")

    def found(**options):
        return [(r["user_id"], r["rank"], r["trend_id"], round(r["score"], 9))
                for r in recommend_trends(pairs, **options).orderBy("user_id", "rank").collect()]

    assert found() == found(max_trends=0) and found()
