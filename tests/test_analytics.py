"""Analytics against brute force, tolerances and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import numpy as np
from compare import duck
from data_folders import data_dir
from pyspark.sql import functions as F

from anchorage.operators import graph_algos, joins, learning, trends
from anchorage.plans import analysis_reports as A
from anchorage.plans.reference_sql import TREND_FACTS_SQL


def test_components_equal_union_find(spark):
    d = data_dir("odd")
    rows = duck(d).execute("SELECT trend_id, text FROM trend_phrases").fetchall()
    parent = {t: t for t, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_text = defaultdict(list)
    for t, x in rows:
        if x is not None:
            by_text[x].append(t)
    for ts in by_text.values():
        for t in ts[1:]:
            a, b = find(ts[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for t in parent:
        members[find(t)].append(t)
    want = {t: (min(m), len(m)) for m in members.values() for t in m}
    got = {r.trend_id: (r.component_id, r.size) for r in A.trend_components(spark, d).collect()}
    assert got == want


def test_reach_estimates_are_within_five_percent(spark):
    d = data_dir("sf0.01")
    exact = dict(duck(d).execute("""SELECT p.trend_id, count(DISTINCT r.user_id) FROM trend_phrases p
                                    JOIN search_requests r ON p.text = r.text GROUP BY 1""").fetchall())
    got = {r.trend_id: r.users for r in A.approx_trend_reach(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[t] - exact[t]) <= 0.05 * exact[t] for t in exact)


def test_age_quantiles_are_observed_ages_within_one_percent_of_rank(spark):
    d = data_dir("sf0.001")
    ages = defaultdict(list)
    for trend_id, birthdate in duck(d).execute(f"SELECT trend_id, birthdate FROM ({TREND_FACTS_SQL})").fetchall():
        if birthdate is not None:
            ages[trend_id].append(2024 - birthdate.year)
    got = {r.trend_id: (r.median_age, r.p90_age) for r in A.approx_age_quantiles(spark, d).collect()}
    assert set(got) == set(ages)
    for t, values in ages.items():
        values.sort()
        n = len(values)
        for q, age in zip((0.5, 0.9), got[t]):
            lo = values.index(age) + 1
            hi = n - values[::-1].index(age)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_word_model_learns_a_planted_signal(spark):
    # Made-up users and searches: men search sport words, women craft words, everyone shares filler.
    rng = np.random.default_rng(7)
    users, requests = [], []
    for uid in range(400):
        gender = "Male" if uid % 2 else "Female"
        users.append((uid, gender))
        topic = ["goal", "match", "striker"] if gender == "Male" else ["yarn", "knit", "pattern"]
        for _ in range(6):
            requests.append((uid, f"{rng.choice(topic)} {rng.choice(['best', 'new', 'cheap'])}"))
    users_df = spark.createDataFrame(users, "user_id bigint, gender string")
    words = learning.word_counts(spark.createDataFrame(requests, "user_id bigint, text string"))
    labels = learning.dictionary_labels(users_df)
    train = labels.where(F.col("user_id") % 5 != 0)
    test = labels.where(F.col("user_id") % 5 == 0)
    lik, pri = learning.train_word_model(words, train)
    pred = learning.apply_word_model(words.join(test.select("user_id"), "user_id", "left_semi"), lik, pri)
    truth = test.withColumnRenamed("label", "truth")
    accuracy = pred.join(truth, "user_id").where(F.col("label") == F.col("truth")).count() / test.count()
    assert accuracy > 0.95


def test_gender_predictions_cover_users_without_a_dictionary_gender(spark):
    d = data_dir("sf0.001")
    unknown = duck(d).execute("""SELECT count(DISTINCT user_id) FROM site_users WHERE user_id NOT IN
                                 (SELECT user_id FROM site_users WHERE gender IN ('Male', 'Female'))""").fetchone()[0]
    got = A.predict_user_gender(spark, d).collect()
    assert len(got) == unknown
    assert all(r.predicted_gender in (None, "Male", "Female") for r in got)
    assert all(r.probability is None or 0.5 <= r.probability <= 1.0 for r in got)


def test_forecast_extends_a_clean_line(spark):
    last = dt.date(2024, 12, 15)
    rows = [(1, last - dt.timedelta(days=i), 100 + 2 * (27 - i)) for i in range(28)]
    daily = spark.createDataFrame(rows, "k bigint, day date, count bigint")
    got = {r.day: r.forecast for r in learning.forecast_daily(daily, "k", last).collect()}
    assert sorted(got) == [last + dt.timedelta(days=i) for i in range(1, 8)]
    for i, day in enumerate(sorted(got), start=1):
        expected_line = 100 + 2 * (27 + i)
        assert abs(got[day] - expected_line) < 0.15 * expected_line


def test_forecast_ignores_a_day_still_to_come_in(spark):
    last = dt.date(2024, 12, 15)
    rows = [(1, last - dt.timedelta(days=i), 100 + i % 7) for i in range(1, 29)]
    daily = spark.createDataFrame(rows, "k bigint, day date, count bigint")
    with_gap = learning.forecast_daily(daily, "k", last, complete_until=last - dt.timedelta(days=1)).collect()
    shorter = learning.forecast_daily(daily, "k", last - dt.timedelta(days=1), horizon=8).collect()
    assert {r.day: round(r.forecast, 6) for r in with_gap}.items() <= {r.day: round(r.forecast, 6) for r in shorter}.items()
    assert all(r.forecast > 90 for r in with_gap)


def test_a_grown_table_is_no_longer_broadcast(spark, scratch):
    for rows, marked in ((5, True), (1000, False)):
        spark.range(rows).write.mode("overwrite").parquet(f"{scratch}/t")
        df = joins.broadcast_if_small(spark.read.parquet(f"{scratch}/t"), max_rows=10)
        assert ("broadcast" in df._jdf.queryExecution().logical().toString()) == marked


def test_long_chains_settle(spark):
    n = 40
    links = spark.createDataFrame([(i + j, i) for i in range(n) for j in (0, 1)], "vertex long, via long")
    found = graph_algos.connected_components(links.select("vertex"), links).collect()
    assert {r.component for r in found} == {0} and len(found) == n + 1


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", 1, 2.0), ("a", 2, 1.0), ("b", 2, 1.0), ("c", 3, 4.0), ("c", 1, 1.0)]
    df = spark.createDataFrame(edges, "user string, item long, weight double")
    got = {int(r.item): r.score for r in graph_algos.bipartite_pagerank(df, iterations=30).collect()}
    nodes = ["u:a", "u:b", "u:c", "i:1", "i:2", "i:3"]
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((6, 6))
    for u, i, w in edges:
        m[idx[f"i:{i}"], idx[f"u:{u}"]] += w
        m[idx[f"u:{u}"], idx[f"i:{i}"]] += w
    m = m / m.sum(axis=0, keepdims=True)
    r = np.full(6, 1 / 6)
    for _ in range(30):
        r = 0.15 / 6 + 0.85 * m @ r
    for i in (1, 2, 3):
        assert abs(got[i] - r[idx[f"i:{i}"]]) < 1e-9


def test_tiled_cooccurrence_equals_brute_force(spark):
    # Repeated pairs, items nobody shares, a user reaching every item, users with one item.
    rows = [(1, 10), (1, 11), (1, 11), (2, 10), (2, 12), (3, 12), (3, 13), (4, 14),
            (5, 10), (5, 11), (5, 12), (5, 13), (5, 15), (6, 15), (7, 16), (7, 10)]
    expected = defaultdict(int)
    users = defaultdict(set)
    for u, i in rows:
        users[u].add(i)
    for held in users.values():
        for a in held:
            for b in held:
                if a != b:
                    expected[(a, b)] += 1
    pairs = spark.createDataFrame(rows, "user bigint, item bigint")
    for block_items in (2, 3, 100):
        got = graph_algos.cooccurrence_counts(pairs, block_items=block_items, block_users=2)
        assert {(r.item_a, r.item_b): r.shared for r in got.collect()} == dict(expected), block_items


def test_novelty_equals_brute_force(spark):
    # Trend 1 has two phrases and a repeated phrase row; trend 2 shares "b" with it.
    phrases = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, "b"), (3, None)],
                                    "trend_id bigint, text string")
    day = dt.datetime(2024, 12, 1, 9)
    later = dt.datetime(2024, 12, 3, 23, 59)
    # Repeats on one day, a null date, a null text, one user on two days, an unmatched text.
    rows = [(1, 10, "a", day), (1, 10, "a", day), (1, 11, "b", day), (1, 12, "a", later),
            (2, 13, "b", later), (3, 14, "b", None), (4, 15, None, day), (5, 16, "z", day)]
    requests = spark.createDataFrame(rows, "user_id bigint, request_id bigint, text string, request_date timestamp")
    links = {(1, "a"), (1, "b"), (2, "b")}
    reached = {(t, r[3].date(), r[0]) for r in rows for (t, x) in links if r[2] == x and r[3] is not None}
    first = {}
    for t, d, u in reached:
        first[(t, u)] = min(d, first.get((t, u), d))
    expected = {}
    for t, d, u in reached:
        n, new = expected.get((t, d), (0, 0))
        expected[(t, d)] = (n + 1, new + (first[(t, u)] == d))
    got = {(r.trend_id, r.day): (r.requesters, r.new_requesters, r.novelty)
           for r in trends.trend_novelty(phrases, requests).collect()}
    assert got == {k: (n, new, new / n) for k, (n, new) in expected.items()}


def test_pagerank_steps_do_not_touch_the_users_again(spark, monkeypatch):
    sizes = []

    def counted(df):
        stored = session_cut(df)
        sizes.append(stored.count())
        return stored

    session_cut = graph_algos.cut_lineage
    monkeypatch.setattr(graph_algos, "cut_lineage", counted)
    edges = spark.range(400).selectExpr("id AS user", "explode(array(id % 3, 3)) AS item", "1.0D AS weight")
    for iterations in (4, 5):
        sizes.clear()
        found = graph_algos.bipartite_pagerank(edges, iterations=iterations).collect()
        assert len(found) == 4 and sizes[-2:] == [4, 4] and sum(size > 16 for size in sizes) == 2


def shuffle_keys(df):
    """The first two keys of every shuffle by key in the plan."""
    return set(re.findall(r"hashpartitioning\((\w+)#\d+L?, (\w+)#", df._jdf.queryExecution().executedPlan().toString()))


def test_requests_are_counted_by_day_without_moving_their_texts(spark):
    assert ("text", "day") not in shuffle_keys(A.daily_trend_requests(spark, data_dir("sf0.001")))


def test_reach_does_not_move_a_request_once_per_trend(spark):
    assert ("trend_id", "request_id") not in shuffle_keys(A.trend_region_reach(spark, data_dir("sf0.001")))
