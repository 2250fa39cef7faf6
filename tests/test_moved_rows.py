"""Requests are dealt to tasks once, before they are expanded to trends or words."""

from __future__ import annotations

import re

import pytest
from data_folders import data_dir

from anchorage.operators import learning
from anchorage.operators.graph_algos import cooccurrence_counts
from anchorage.plans.catalog import REPORTS


def shuffle_keys(df) -> list[set[str]]:
    """The columns by which each shuffle of the plan deals its rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [set(re.findall(r"(\w+)#", keys)) for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)]


@pytest.mark.parametrize("name", ["trend_novelty", "request_sessions"])
def test_searches_of_a_user_are_dealt_by_user_only(spark, name):
    keys = [k for k in shuffle_keys(REPORTS[name](spark, data_dir("sf0.001"))) if "user_id" in k]
    assert keys and all(k == {"user_id"} for k in keys)


def test_history_of_the_mart_moves_no_texts_of_requests(spark):
    keys = shuffle_keys(REPORTS["trend_mart_by_snapshot"](spark, data_dir("sf0.001")))
    assert {"request_id"} in keys and not any("text" in k and k & {"request_id", "user_id"} for k in keys)


def test_words_are_counted_per_label(spark):
    searches = spark.createDataFrame([("a", "Red hat"), ("a", "Red hat"), ("a", "hat, hat"), ("b", "red"), ("b", None)],
                                     "label string, text string")
    assert sorted(map(tuple, learning.word_counts(searches, "label").collect())) == [("a", "hat", 4), ("a", "red", 2), ("b", "red", 1)]


def test_lists_of_items_are_paired_where_they_lie(spark):
    lists = spark.createDataFrame([(1, [5, 7, 9]), (2, [7, 5]), (3, [9]), (4, [])], "user long, items array<long>")
    found = cooccurrence_counts(lists)
    assert sorted(map(tuple, found.collect())) == [(5, 7, 2), (5, 9, 1), (7, 5, 2), (7, 9, 1), (9, 5, 1), (9, 7, 1)]
    assert all(k == {"item_a", "item_b"} for k in shuffle_keys(found))
    assert sorted(map(tuple, cooccurrence_counts(lists, block_items=2).collect())) == sorted(map(tuple, found.collect()))
