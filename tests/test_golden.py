"""The trends mart on a snapshot small enough to check by hand, and its edge cases."""

from __future__ import annotations

import json

import pytest
from golden import EXPECTED_MART, WEATHER_MOSCOW_JSON, golden_rows, write_tables

from anchorage.plans import reports as R
from anchorage.plans import warehouse_reports as W


def typed_mart(spark, root):
    rows = R.trends_mart_typed(spark, root).collect()
    return {(r.trend, r.region): (r.request_count, r.min_age, r.avg_age, r.max_age, r.gender_stats_compact)
            for r in rows}


def test_golden_mart(spark, scratch):
    root = write_tables(spark, scratch)
    assert typed_mart(spark, root) == EXPECTED_MART
    stored = {(r.trend, r.region): r.gender_stats for r in R.trends_mart(spark, root).collect()}
    assert stored[("Weather", "Москва")] == WEATHER_MOSCOW_JSON
    for key, (*_, compact) in EXPECTED_MART.items():
        assert json.loads(stored[key]) == json.loads(compact)
        assert list(json.loads(stored[key])) == list(json.loads(compact))


def test_golden_contains_tie(spark, scratch):
    root = write_tables(spark, scratch)
    assert R.resolve_contains(spark, root).count() == 15


def test_second_trend_name_keeps_one_row_with_the_smaller_name(spark, scratch):
    rows = golden_rows()
    rows["search_trends"].append((10, "Aaa sport", None, "active", None))
    mart = typed_mart(spark, write_tables(spark, scratch, rows))
    assert ("Aaa sport", "Kazan") in mart and ("Sport", "Kazan") not in mart
    assert mart[("Aaa sport", "Kazan")][0] == 7


def test_texts_compare_exactly(spark, scratch):
    rows = golden_rows()
    rows["search_requests"] += [(1, 20, "Rain", None, None, 1), (1, 21, "rain ", None, None, 1)]
    rows["search_requests"] = [(u, r, x, d, s or golden_rows()["search_requests"][0][4], b)
                               for u, r, x, d, s, b in rows["search_requests"]]
    mart = typed_mart(spark, write_tables(spark, scratch, rows))
    assert mart[("Weather", "Москва")][0] == 4


def test_repeated_phrase_doubles_its_requests(spark, scratch):
    rows = golden_rows()
    rows["trend_phrases"].append((20, "rain"))
    mart = typed_mart(spark, write_tables(spark, scratch, rows))
    stats = json.loads(mart[("Weather", "Москва")][4])
    assert stats["female"]["popular_keys"]["rain"] == 4


def test_second_region_adds_a_row(spark, scratch):
    rows = golden_rows()
    rows["user_regions"].append((3, 3))
    mart = typed_mart(spark, write_tables(spark, scratch, rows))
    assert mart[("Sport", "Omsk")][0] == 7


def test_null_text_and_null_birthdate(spark, scratch):
    rows = golden_rows()
    rows["site_users"][1] = (2, "u2", None, None, None, "Male", None)
    rows["search_requests"].append((2, 30, None, None, rows["search_requests"][0][4], 1))
    mart = typed_mart(spark, write_tables(spark, scratch, rows))
    count, min_age, avg_age, max_age, _ = mart[("Sport", "Москва")]
    assert (count, min_age, avg_age, max_age) == (2, 24, 24.0, 24)


def test_empty_requests_give_an_empty_mart_with_its_schema(spark, scratch):
    rows = golden_rows()
    rows["search_requests"] = []
    mart = R.trends_mart(spark, write_tables(spark, scratch, rows))
    assert mart.count() == 0
    assert mart.columns == ["trend", "region", "request_count", "min_age", "avg_age", "max_age", "gender_stats"]


def test_off_dictionary_gender_fails_without_the_null_option(spark, scratch):
    rows = golden_rows()
    rows["site_users"][0] = (1, "u1", None, None, None, "Other", None)
    root = write_tables(spark, scratch, rows)
    with pytest.raises(Exception, match="Other"):
        R.encode_knot_strict(spark, root).collect()
    coded = {r.user_id: r.gender_id for r in R.encode_knot(spark, root).collect()}
    assert coded[1] is None
    labels = {r.user_id: r.gender for r in R.gender_label(spark, root).collect()}
    assert labels[1] == "female"


def test_append_loads_accumulate(spark, scratch):
    counts = {r.table_name: r.row_count for r in W.load_warehouse_append(spark, write_tables(spark, scratch)).collect()}
    assert counts["Request"] == 26 and counts["Contains"] == 45 and counts["Region"] == 6


def test_mart_plan_has_no_python_and_no_cartesian_product(spark, scratch):
    root = write_tables(spark, scratch)
    plan = R.trends_mart_typed(spark, root)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_mart_joins_the_requests_only_once(spark, scratch):
    """Summary and detail both start from stored counts that hold no single request any more."""
    plan = R.trends_mart_typed(spark, write_tables(spark, scratch))._jdf.queryExecution().executedPlan().toString()
    assert "n_own" in plan and "request_id" not in plan


def test_mart_stores_no_row_per_user(spark, scratch):
    """What the mart stores on its way is summed per region, so it does not grow with the users."""
    plan = R.trends_mart_typed(spark, write_tables(spark, scratch))._jdf.queryExecution().executedPlan().toString()
    assert "user_id" not in plan


def test_ordered_results_are_numbered_in_sort_order(spark, scratch):
    root = write_tables(spark, scratch)
    rows = R.ordered_results(spark, root).collect()
    assert [r.row_number for r in rows] == list(range(1, len(rows) + 1))
    keys = [((r.gender_id is not None, r.gender_id or 0), r.region_id) for r in rows]
    assert keys == sorted(keys)
