"""The mart against a plain-Python build from the brute-force SQL counts."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from compare import duck
from data_folders import data_dir

from anchorage.plans import reports as R
from anchorage.plans.reference_sql import FIRST_SUMMARY_PER_PAIR_SQL, KEYWORD_TOTALS_SQL


def expected_mart(d: str) -> dict:
    con = duck(d)
    summary = con.execute(FIRST_SUMMARY_PER_PAIR_SQL).fetchall()
    keywords = con.execute(KEYWORD_TOTALS_SQL).fetchall()
    groups = defaultdict(list)
    for trend_id, region_id, gender, text, count in keywords:
        groups[(trend_id, region_id, gender)].append((text, int(count)))
    stats = defaultdict(dict)
    for gender in ("male", "female"):
        for (trend_id, region_id, g), texts in groups.items():
            if g != gender:
                continue
            top = sorted([tc for tc in texts if tc[0] is not None], key=lambda tc: (-tc[1], tc[0]))[:5]
            stats[(trend_id, region_id)][gender] = {
                "request_count": sum(c for _, c in texts),
                "popular_keys": dict(top),
            }
    out = {}
    for trend_id, trend_name, count, min_age, avg_age, max_age, region_id, region in summary:
        s = stats.get((trend_id, region_id), {})
        out[(trend_id, region_id)] = (trend_name, region, count, min_age, avg_age, max_age, s)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_typed_mart_matches_brute_force(spark, scale):
    d = data_dir(scale)
    want = expected_mart(d)
    got = {}
    for r in R.trends_mart_typed(spark, d).collect():
        stats = {g: {"request_count": v["request_count"], "popular_keys": dict(v["popular_keys"])}
                 for g, v in r.gender_stats.items()}
        got[(r.trend_id, r.region_id)] = (r.trend, r.region, r.request_count, r.min_age, r.avg_age, r.max_age, stats)
        assert r.gender_stats_compact == json.dumps(want[(r.trend_id, r.region_id)][6], ensure_ascii=False,
                                                    separators=(",", ":"))
    assert got == want


def test_stored_mart_layout_matches_python_json(spark):
    d = data_dir("sf0.001")
    want = Counter((v[0], v[1], v[2], v[3], v[4], v[5], json.dumps(v[6], indent=2, ensure_ascii=False))
                   for v in expected_mart(d).values())
    got = Counter((r.trend, r.region, r.request_count, r.min_age, r.avg_age, r.max_age, r.gender_stats)
                  for r in R.trends_mart(spark, d).collect())
    assert got == want
