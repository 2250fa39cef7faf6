"""Reports for data quality, trend curves, reach, graph structure and models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorage.functions import scalars as S
from anchorage.operators import behaviour, discovery, graph_algos, learning, quality, reach, trends
from anchorage.operators.anchor import project_rename as rename_columns, stamp_load_date as stamp
from anchorage.operators.joins import broadcast_if_small
from anchorage.operators.ordering import with_row_number
from anchorage.plans.reports import AS_OF, model, phrases
from anchorage.session import saved
from anchorage.sources.tables import load_search_tables

LAST_SNAPSHOT = dt.date(2024, 12, 15)


def _t(spark: SparkSession, data_dir: str):
    return load_search_tables(spark, data_dir)


# -- checks ----------------------------------------------------------------------


def validate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that would fail the load or be dropped by it, per rule, zero included."""
    return quality.validate_snapshot(_t(spark, data_dir))


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge rows whose endpoint is missing, per edge table and side."""
    return quality.dangling_references(_t(spark, data_dir))


def repeated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests held by more than one row: how often, over which snapshots, and whether copies agree."""
    return quality.repeated_requests(_t(spark, data_dir).requests)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: on-time, late and undated request rows and the largest lag."""
    return quality.late_arrivals(_t(spark, data_dir).requests)


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request id, its first extraction."""
    return quality.dedupe_requests(_t(spark, data_dir).requests)


# -- small transforms --------------------------------------------------------------


def lookup_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids whose text equals exactly the most requested text."""
    requests = _t(spark, data_dir).requests
    top = (requests.where(F.col("text").isNotNull()).groupBy("text").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("text")).limit(1).select("text"))
    return requests.where(F.col("text") == top.scalar()).select("request_id")


def stamp_load_date(spark: SparkSession, data_dir: str, load_ts: str = "2024-12-15 12:00:00.987") -> DataFrame:
    """Regions stamped with the load time truncated to the second."""
    regions = _t(spark, data_dir).regions.select("region_id", "name")
    return stamp([regions], load_ts)[0]


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three user columns picked in order, ``gender`` renamed to ``gender_code``."""
    return rename_columns(_t(spark, data_dir).users, ["user_id", "reg_date", "gender"],
                          {"user_id": "user_id", "reg_date": "reg_date", "gender": "gender_code"})


def typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """User keys and dates rendered as text and cast back; a bad value is an error."""
    users = _t(spark, data_dir).users
    text = users.select(F.col("user_id").cast("string").alias("user_id"),
                        S.day_text("birthdate").alias("birthdate"), S.day_text("reg_date").alias("reg_date"))
    return text.select(S.cast_strict("user_id", "bigint").alias("user_id"),
                       S.cast_strict("birthdate", "date").alias("birthdate"),
                       S.cast_strict("reg_date", "date").alias("reg_date"))


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot date as path text and its noon load time as stamp text."""
    days = _t(spark, data_dir).requests.select("snapshot_date").distinct()
    noon = F.col("snapshot_date").cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS")
    return days.select("snapshot_date", S.day_text("snapshot_date").alias("day_text"),
                       S.stamp_text(noon).alias("stamp_text"))


# -- trend curves and reach --------------------------------------------------------


def daily_trend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per trend and day of the request."""
    t = _t(spark, data_dir)
    return trends.daily_trend_requests(t.phrases, t.requests)


def trend_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trend and day, the share of requesters who never reached the trend before."""
    t = _t(spark, data_dir)
    return trends.trend_novelty(t.phrases, t.requests)


def trend_region_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and requests per trend and region."""
    t = _t(spark, data_dir)
    return trends.trend_region_reach(t.phrases, t.requests, t.user_regions)


def unmatched_search_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searched texts no phrase matches, with rows and users, to curate phrase lists."""
    t = _t(spark, data_dir)
    return trends.unmatched_search_texts(t.phrases, t.requests)


def approx_trend_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per trend."""
    t = _t(spark, data_dir)
    return trends.approx_trend_reach(t.phrases, t.requests)


def approx_top_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts holding at least 1% of the request rows, with their counts."""
    return trends.heavy_texts(_t(spark, data_dir).requests, 0.01)


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile requester age per trend, over the trend facts."""
    hist = trends.trend_age_histogram(model(spark, data_dir), phrases(spark, data_dir), AS_OF)
    return trends.age_quantiles(hist, {"median_age": 0.5, "p90_age": 0.9})


def related_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trend, the five trends sharing the most users."""
    t = _t(spark, data_dir)
    co = graph_algos.cooccurrence_counts(trends.reached_trends(t.phrases, t.requests))
    top = graph_algos.top_related(co, 5)
    return top.select(F.col("item_a").alias("trend_id"), F.col("rank").cast("int").alias("rank"),
                      F.col("item_b").alias("related_trend_id"), F.col("shared").alias("shared_users"))


def trend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trends linked through shared phrases, grouped into connected components."""
    p = _t(spark, data_dir).phrases
    vertices = p.select(F.col("trend_id").alias("vertex"))
    links = p.where(F.col("text").isNotNull()).select(F.col("trend_id").alias("vertex"), F.col("text").alias("via"))
    comp = graph_algos.connected_components(vertices, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("vertex").alias("trend_id"),
                                                F.col("component").alias("component_id"), "size")


def user_trend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trends ranked by a random-walk score on the user-trend graph (weights: paired request rows)."""
    t = _t(spark, data_dir)
    text_users = (t.requests.where(F.col("text").isNotNull())
                  .groupBy("text", "user_id").agg(F.count(F.lit(1)).alias("n")))
    p = t.phrases.where(F.col("text").isNotNull()).groupBy("trend_id", "text").agg(F.count(F.lit(1)).alias("n_p"))
    edges = (text_users.join(broadcast_if_small(p), "text")
             .select(F.col("user_id").alias("user"), F.col("trend_id").alias("item"),
                     (F.col("n") * F.col("n_p")).cast("double").alias("weight")))
    scores = graph_algos.bipartite_pagerank(edges)
    ranked = scores.select(F.col("item").cast("bigint").alias("trend_id"), "score")
    return with_row_number(ranked, [F.col("score").desc(), F.col("trend_id")], name="rank")


# -- behaviour ----------------------------------------------------------------------


def request_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's searches in sessions parted by 30 minutes without one, with length and trends touched."""
    t = _t(spark, data_dir)
    return behaviour.request_sessions(t.phrases, t.requests)


def next_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each text, the five texts that most users search right after it."""
    return behaviour.next_searches(_t(spark, data_dir).requests)


def trend_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a trend was searched far more than in the week before."""
    t = _t(spark, data_dir)
    return behaviour.trend_surges(t.phrases, t.requests)


def regional_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which trends a region searches more than all regions together do."""
    t = _t(spark, data_dir)
    return behaviour.regional_interest(t.phrases, t.requests, t.user_regions)


def publish_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart as open data: no figure and no text stands for fewer than ten people."""
    t = _t(spark, data_dir)
    return reach.publishable_mart(t.phrases, t.requests, t.user_regions)


def recommend_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five trends per user that users with the same trends search and they have not."""
    t = _t(spark, data_dir)
    return behaviour.recommend_trends(trends.reached_trends(t.phrases, t.requests))


def suggest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searched texts that miss a phrase by a typo, case, space or accent, with the phrase meant."""
    t = _t(spark, data_dir)
    return behaviour.suggest_phrases(t.phrases, t.requests)


def discover_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar searches that no trend covers yet, to propose as new trends."""
    t = _t(spark, data_dir)
    return discovery.discover_trends(t.phrases, t.requests)


# -- models -------------------------------------------------------------------------


def predict_user_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted gender for users whose gender is missing or off-dictionary, from their search words."""
    t = _t(spark, data_dir)
    labels = saved(learning.dictionary_labels(t.users), "labels")
    # Only counts per label are learned from, and only the searches of users without one are judged.
    learned = learning.word_counts(t.requests.select("user_id", "text").join(labels, "user_id"), "label")
    likelihoods, priors = learning.train_word_model(learned, labels)
    unknown = saved(t.users.select("user_id").distinct().join(labels, "user_id", "left_anti"), "users-without-label")
    words = learning.word_counts(t.requests.join(broadcast_if_small(unknown), "user_id", "left_semi"))
    predicted = learning.apply_word_model(words, likelihoods, priors)
    return unknown.join(predicted, "user_id", "left").select(
        "user_id", F.col("label").alias("predicted_gender"), "probability")


def forecast_trend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trend's daily request count forecast for the week after the last snapshot."""
    t = _t(spark, data_dir)
    daily = trends.daily_trend_requests(t.phrases, t.requests).select(
        "trend_id", "day", F.col("requests").alias("count"))
    last = t.requests.agg(F.max("snapshot_date")).first()[0] or LAST_SNAPSHOT
    # Requests reach the snapshot of the next day, so the last day is still to come in.
    return learning.forecast_daily(daily, "trend_id", last, complete_until=last - dt.timedelta(days=1)).select(
        "trend_id", "day", F.col("forecast").alias("forecast_requests"))
