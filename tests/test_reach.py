"""Reach by period against exact counts, spans of appended ties, and surplus rows of two tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from compare import duck
from data_folders import data_dir

from anchorage.operators import changes
from anchorage.operators.history import tie_spans
from anchorage.plans.warehouse_reports import trend_reach_by_period

EXACT_REACH_SQL = """
WITH reach AS (SELECT DISTINCT p.trend_id, r.request_date::DATE AS day, r.user_id
               FROM search_requests r JOIN trend_phrases p ON p.text = r.text WHERE r.request_date IS NOT NULL),
span AS (SELECT min(request_date)::DATE AS first, max(request_date)::DATE AS last FROM search_requests),
last_days AS (SELECT unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS last_day FROM span)
SELECT trend_id, last_day, days, count(DISTINCT user_id) AS users
FROM last_days, (VALUES (1), (7), (28)) AS period(days), reach
WHERE day BETWEEN last_day - days + 1 AND last_day GROUP BY trend_id, last_day, days
"""


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_reach_by_period_is_close_to_the_exact_counts(spark, scale):
    d = data_dir(scale)
    exact = {r[:3]: r[3] for r in duck(d).execute(EXACT_REACH_SQL).fetchall()}
    got = {(r["trend_id"], r["last_day"], r["days"]): r["users"] for r in trend_reach_by_period(spark, d).collect()}
    assert set(got) == set(exact)
    off = [max(0, abs(got[k] - n) - 1) and abs(got[k] - n) / n for k, n in exact.items()]
    assert max(off) <= 0.10 and sum(o > 0.05 for o in off) <= 0.01 * len(off)


def test_spans_join_unchanged_loads(spark):
    days = [dt.datetime(2024, 1, day) for day in range(1, 6)]
    held = {(1, 10): [0, 1, 3], (1, 11): [2], (2, 10): [0, 1, 2, 3, 4], (3, None): [4]}
    rows = [(user, region, days[i]) for (user, region), loads in held.items() for i in loads]
    tie = spark.createDataFrame(rows + rows[:2], "user_id long, region_id long, load_date timestamp_ntz")
    assert sorted(map(tuple, tie_spans(tie, "user_id", "region_id").collect()), key=str) == sorted([
        (1, 10, days[0], days[2]), (1, 10, days[3], days[4]), (1, 11, days[2], days[3]), (2, 10, days[0], None),
        (3, None, days[4], None)], key=str)
    assert tie_spans(tie.limit(0), "user_id", "region_id").isEmpty()


def test_surplus_rows_keep_repeats(spark, monkeypatch):
    monkeypatch.setattr(changes, "REPEAT_STEP", 3)
    old = [(1, "a")] * 2 + [(2, None)] * 9 + [(3, "c"), (None, "")]
    new = [(1, "a")] * 9 + [(2, None)] + [(3, "c "), (None, "")]
    tables = [spark.createDataFrame(rows, "id long, text string") for rows in (old, new)]
    found = Counter(map(tuple, changes.surplus_rows(*tables).collect()))
    assert found == Counter({(1, "a", "new"): 7, (2, None, "old"): 8, (3, "c", "old"): 1, (3, "c ", "new"): 1})
