"""Whom trends reach: by region at the time of a search, by period from daily summaries, and as open data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anchorage.operators.joins import broadcast_if_small
from anchorage.operators.trends import _distinct_phrases, _phrase_numbers
from anchorage.session import saved

# Registers of a daily summary as a power of two: 8 KB each, about 1.2% standard error.
SUMMARY_LOG2_REGISTERS = 13


def _matched(phrases: DataFrame, requests: DataFrame) -> DataFrame:
    """The requests whose text equals some phrase."""
    texts = phrases.where(F.col("text").isNotNull()).select("text").distinct()
    return requests.join(broadcast_if_small(texts), "text", "left_semi")


def _all_regions() -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_set("regions"))))


def region_sets(phrases: DataFrame, searches: DataFrame, who: str) -> DataFrame:
    """``trend_id, regions, n``: how many distinct ``who`` reached a trend from exactly these regions.

    ``searches`` has ``text``, ``regions`` (a sorted array) and ``who``.  Whoever
    has one text and one set of regions, as nearly every request does, is counted
    before texts are expanded to trends; only the others are expanded one by one.
    """
    places = saved(searches.where(F.col(who).isNotNull()).groupBy(who)
                   .agg(F.collect_set(F.struct("text", "regions")).alias("places")), "places")
    trends = _distinct_phrases(phrases)
    single = (places.where(F.size("places") == 1).select(F.explode("places").alias("place")).select("place.*")
              .groupBy("text", "regions").agg(F.count(F.lit(1)).alias("n"))
              .join(trends, "text").select("trend_id", "regions", "n"))
    several = (places.where(F.size("places") > 1).select(who, F.explode("places").alias("place"))
               .select(who, "place.*").join(trends, "text")
               .groupBy("trend_id", who).agg(_all_regions().alias("regions"))
               .select("trend_id", "regions", F.lit(1).cast("long").alias("n")))
    return single.unionByName(several).groupBy("trend_id", "regions").agg(F.sum("n").alias("n"))


def _side_by_side(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Two tables of counts ``n`` as one with the columns ``users`` and ``requests``; keys may repeat."""
    none = F.lit(0).cast("long")
    return (users.withColumnRenamed("n", "users").withColumn("requests", none)
            .unionByName(requests.withColumnRenamed("n", "requests").withColumn("users", none)))


def searches_by_region_then(phrases: DataFrame, requests: DataFrame, spans: DataFrame) -> DataFrame:
    """Per trend and region: distinct requests and users who lived there when they searched.

    ``spans`` is what ``tie_spans`` returns for users and regions.  Rows without a
    date, or at a time for which their user has no region, are left out.
    """
    at = F.col("request_date")
    homes = spans.groupBy("user_id").agg(F.collect_set(F.struct("region_id", "valid_from", "valid_until")).alias("homes"))
    then = F.filter("homes", lambda h: (h["valid_from"] <= at) & (h["valid_until"].isNull() | (at < h["valid_until"])))
    searches = saved(
        _matched(phrases, requests.select("request_id", "user_id", "text", "request_date")).distinct().join(homes, "user_id")
        .select("request_id", "user_id", "text",
                F.array_sort(F.array_distinct(F.transform(then, lambda h: h["region_id"]))).alias("regions"))
        .where(F.size("regions") > 0).distinct(), "located-searches")
    counts = _side_by_side(region_sets(phrases, searches, "user_id"), region_sets(phrases, searches, "request_id"))
    return (counts.select("trend_id", F.explode("regions").alias("region_id"), "users", "requests")
            .groupBy("trend_id", "region_id").agg(F.sum("requests").alias("requests"), F.sum("users").alias("users")))


def publishable_mart(phrases: DataFrame, requests: DataFrame, user_regions: DataFrame,
                     least_users: int = 10, k: int = 5) -> DataFrame:
    """Users, requests and top texts per trend and region, none of them standing for fewer than ``least_users``.

    A trend's regions with fewer users are pooled under a null region.  If the
    pool is still too small, the smallest remaining region joins it; a trend
    without one is left out.  All of this works on counts per set of regions, so
    somebody who lives in two pooled regions counts once.
    """
    lives = (user_regions.where(F.col("region_id").isNotNull())
             .groupBy("user_id").agg(F.array_sort(F.collect_set("region_id")).alias("regions")))
    # Phrases go by number until the last step.
    numbers = _phrase_numbers(phrases)
    phrases = phrases.join(broadcast_if_small(numbers), "text").select("trend_id", F.col("phrase").alias("text"))
    searches = saved(requests.join(broadcast_if_small(numbers), "text")
                     .select("request_id", "user_id", F.col("phrase").alias("text")).repartition("user_id").distinct()
                     .join(lives, "user_id"), "located-searches")
    users = saved(region_sets(phrases, searches, "user_id"), "users-by-regions")

    size = F.col("users")
    sizes = (users.select("trend_id", F.explode("regions").alias("region_id"), "n")
             .groupBy("trend_id", "region_id").agg(F.sum("n").alias("users")))
    split = sizes.groupBy("trend_id").agg(
        F.collect_set(F.when(size < least_users, F.col("region_id"))).alias("small"),
        F.max_by("region_id", F.when(size >= least_users, F.struct(-size, "region_id"))).alias("next_region"))
    pooled = (users.join(split, "trend_id").where(F.arrays_overlap("regions", "small"))
              .groupBy("trend_id").agg(F.sum("n").alias("pooled")))
    enough = (F.size("small") == 0) | (F.col("pooled") >= least_users)
    pools = saved(split.join(pooled, "trend_id", "left").select("trend_id", F.when(enough, F.col("small")).when(
        F.col("next_region").isNotNull(), F.concat("small", F.array("next_region"))).alias("pool"))
        .where(F.col("pool").isNotNull()), "pools")
    groups = F.explode(F.array_distinct(F.transform("regions", lambda r: F.when(~F.array_contains("pool", r), r))))

    totals = (_side_by_side(users, region_sets(phrases, searches, "request_id")).join(pools, "trend_id")
              .select("trend_id", groups.alias("region_id"), "users", "requests")
              .groupBy("trend_id", "region_id").agg(F.sum("users").alias("users"), F.sum("requests").alias("requests")))

    def per_text(who: str) -> DataFrame:
        return (searches.groupBy("text", who).agg(_all_regions().alias("regions"))
                .groupBy("text", "regions").agg(F.count(F.lit(1)).alias("n")))

    best = Window.partitionBy("trend_id", "region_id").orderBy(F.col("requests").desc(), "name")
    texts = (_side_by_side(per_text("user_id"), per_text("request_id")).join(_distinct_phrases(phrases), "text")
             .join(pools, "trend_id").select("trend_id", groups.alias("region_id"), "text", "users", "requests")
             .groupBy("trend_id", "region_id", "text").agg(F.sum("users").alias("users"), F.sum("requests").alias("requests"))
             .where(size >= least_users).join(broadcast_if_small(numbers.toDF("name", "text")), "text").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
             .groupBy(F.col("trend_id").alias("t"), F.col("region_id").alias("r"))
             .agg(F.array_sort(F.collect_list(F.struct("rank", F.col("name").alias("text")))).alias("ranked")))
    return (totals.join(texts, (F.col("trend_id") == F.col("t")) & F.col("region_id").eqNullSafe(F.col("r")), "left")
            .select("trend_id", "region_id", "users", "requests",
                    F.coalesce(F.col("ranked.text"), F.array().cast("array<string>")).alias("top_texts")))


def daily_reach(phrases: DataFrame, requests: DataFrame) -> DataFrame:
    """``trend_id, day, users``: a small summary (HyperLogLog) of who reached each trend on each request day.

    The null trend stands for searches of any text; it tells which days have
    data.  Summaries are made per text and only then merged per trend.
    """
    users = F.hll_sketch_agg("user_id", SUMMARY_LOG2_REGISTERS).alias("users")
    dated = (requests.where(F.col("request_date").isNotNull())
             .select("text", "user_id", F.to_date("request_date").alias("day")))
    per_trend = (_matched(phrases, dated).groupBy("text", "day").agg(users).join(_distinct_phrases(phrases), "text")
                 .select("trend_id", "day", "users"))
    anything = dated.groupBy("day").agg(users).select(F.lit(None).cast("long").alias("trend_id"), "day", "users")
    return merged_reach(per_trend, anything)


def merged_reach(first: DataFrame, second: DataFrame) -> DataFrame:
    """One summary per trend and day from both; a user or a whole table given twice changes nothing."""
    return first.unionByName(second).groupBy("trend_id", "day").agg(F.hll_union_agg("users").alias("users"))


def reach_by_period(summaries: DataFrame, periods: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """``trend_id, last_day, days, users``: estimated distinct users in the ``days`` days up to each day.

    There is a row for every day from the trend's first to the last day of all
    summaries, if somebody reached the trend in the period.  Only summaries are
    read, and a trend has one a day.
    """
    last = summaries.agg(F.max("day")).scalar()
    per_trend = summaries.where(F.col("trend_id").isNotNull())
    calendar = (per_trend.groupBy("trend_id").agg(F.min("day").alias("start"))
                .select("trend_id", F.explode(F.sequence("start", last)).alias("day")))
    in_order = Window.partitionBy("trend_id").orderBy("day")
    found = F.array(*(F.struct(F.lit(n).alias("days"), F.hll_sketch_estimate(
        F.hll_union_agg("users").over(in_order.rowsBetween(1 - n, 0))).alias("users")) for n in periods))
    return (calendar.join(per_trend, ["trend_id", "day"], "left")
            .select("trend_id", F.col("day").alias("last_day"), found.alias("found"))
            .select("trend_id", "last_day", F.explode("found").alias("period"))
            .select("trend_id", "last_day", "period.days", "period.users").where(F.col("users") > 0))
