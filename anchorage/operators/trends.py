"""Trend analytics over phrase-matched requests.

A request row *pairs* with a trend when the row's text equals one of the
trend's phrases exactly.  Phrase lists are small and fixed, so each report
first aggregates the requests by text (a map-side combined aggregation that
also absorbs a phrase holding a large share of all rows) and only then
expands texts to trends through the broadcast phrase table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anchorage.functions.scalars import age_years
from anchorage.operators.facts import Tables, _count_by, _phrase_counts, text_user_counts
from anchorage.operators.joins import broadcast_if_small
from anchorage.session import saved


def _distinct_phrases(phrases: DataFrame) -> DataFrame:
    p = phrases.where(F.col("text").isNotNull()).select(F.col("trend_id").cast("bigint").alias("trend_id"), "text")
    return broadcast_if_small(p.distinct())


def _phrase_texts(phrases: DataFrame) -> DataFrame:
    return broadcast_if_small(phrases.where(F.col("text").isNotNull()).select("text").distinct())


def _phrase_numbers(phrases: DataFrame) -> DataFrame:
    """``text, phrase``: a number for every distinct phrase, so that no text is moved or compared."""
    return saved(phrases.where(F.col("text").isNotNull()).select("text").distinct()
                 .withColumn("phrase", F.monotonically_increasing_id()), "phrase-numbers")


def _trends_by_number(phrases: DataFrame, numbers: DataFrame) -> DataFrame:
    """``phrase, trends``: the trends of every phrase of ``_phrase_numbers``."""
    return broadcast_if_small(_distinct_phrases(phrases).join(numbers, "text").groupBy("phrase")
                              .agg(F.array_sort(F.collect_set("trend_id")).alias("trends")))


def reached_trends(phrases: DataFrame, requests: DataFrame) -> DataFrame:
    """``user, items``: the distinct trends that each user reached through one of their request rows.

    Requests are dealt to tasks by user, as numbers, before they meet the trends of their phrase.
    """
    numbers = _phrase_numbers(phrases)
    searched = requests.join(broadcast_if_small(numbers), "text").select("user_id", "phrase").repartition("user_id")
    return saved(searched.join(_trends_by_number(phrases, numbers), "phrase").groupBy(F.col("user_id").alias("user"))
                 .agg(F.array_distinct(F.flatten(F.collect_set("trends"))).alias("items")), "reached-trends")


def daily_trend_requests(phrases: DataFrame, requests: DataFrame) -> DataFrame:
    """Per trend and request day: pairs (repeats multiply) and distinct request ids.

    Requests whose rows agree on day and text are counted per day and text, and
    only these few counts are expanded to trends.  Requests with differing rows
    are expanded one by one, as several of their texts may lead to one trend.
    """
    numbers = _phrase_numbers(phrases)
    trends_of = broadcast_if_small(_phrase_counts(phrases).join(numbers, "text").select("phrase", "trend_id", "n_p"))
    rows = (requests.where(F.col("request_date").isNotNull()).join(broadcast_if_small(numbers), "text")
            .select("request_id", F.to_date("request_date").alias("day"), "phrase").repartition("request_id"))
    kinds = rows.groupBy("request_id").agg(F.min("day").alias("day"), F.max("day").alias("last_day"),
                                           F.min("phrase").alias("phrase"), F.max("phrase").alias("last_phrase"),
                                           F.count(F.lit(1)).alias("n"))
    agree = (F.col("day") == F.col("last_day")) & (F.col("phrase") == F.col("last_phrase"))
    # A null id is one id like any other.
    same_id = F.col("request_id").eqNullSafe(F.col("mixed_id"))
    alike = (kinds.where(agree).groupBy("day", "phrase").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("ids"))
             .join(trends_of, "phrase").select("trend_id", "day", (F.col("n") * F.col("n_p")).alias("n"), "ids"))
    mixed = (rows.join(kinds.where(~agree).select(F.col("request_id").alias("mixed_id")), same_id, "left_semi")
             .join(trends_of, "phrase").groupBy("trend_id", "day", "request_id").agg(F.sum("n_p").alias("n"))
             .select("trend_id", "day", "n", F.lit(1).cast("long").alias("ids")))
    return (alike.unionByName(mixed).groupBy("trend_id", "day")
            .agg(F.sum("n").alias("requests"), F.sum("ids").alias("distinct_request_ids")))


def trend_novelty(phrases: DataFrame, requests: DataFrame) -> DataFrame:
    """Per trend and request day: requesters, those reaching the trend for the first time, and their share.

    A user reaches a trend on a day when one of their request rows of that
    day has the text of one of its phrases.  Requests are dealt to tasks by user
    before they are expanded to trends, so that only counts are moved after that.
    The days of a user are put in order; there are no more than the calendar has.
    """
    numbers = _phrase_numbers(phrases)
    days = (requests.where(F.col("request_date").isNotNull()).join(broadcast_if_small(numbers), "text")
            .select("user_id", "phrase", F.to_date("request_date").alias("day")).repartition("user_id")
            .join(_trends_by_number(phrases, numbers), "phrase")
            .groupBy("user_id", "day").agg(F.array_distinct(F.flatten(F.collect_set("trends"))).alias("reached")))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = F.array_distinct(F.flatten(F.collect_list("reached").over(earlier)))
    counted = (days.withColumn("new", F.array_except("reached", known))
               .select("day", F.explode(F.concat(
                   F.transform("new", lambda t: F.struct(t.alias("trend_id"), F.lit(1).alias("new"))),
                   F.transform(F.array_except("reached", "new"), lambda t: F.struct(t.alias("trend_id"), F.lit(0).alias("new")))))
                   .alias("reach"))
               .groupBy("reach.trend_id", "day")
               .agg(F.count(F.lit(1)).alias("requesters"), F.sum("reach.new").alias("new_requesters")))
    return counted.withColumn("novelty", F.col("new_requesters") / F.col("requesters"))


def trend_region_reach(phrases: DataFrame, requests: DataFrame, user_regions: DataFrame) -> DataFrame:
    """Per trend and region: distinct users and distinct requests; repeats do not inflate either.

    A request reaches the trends of all its texts in the regions of all its
    users.  Requests with the same texts are counted together per region before
    they are expanded to trends; only those of several users are compared by id.
    """
    wanted = _phrase_texts(phrases).withColumn("known", F.lit(True))
    trends_of = _distinct_phrases(phrases)
    lives = user_regions.where(F.col("region_id").isNotNull()).groupBy("user_id").agg(F.collect_set("region_id").alias("regions"))
    per_request = (requests.where(F.col("request_id").isNotNull()).select("request_id", "user_id", "text")
                   .join(wanted, "text", "left")
                   .select("request_id", "user_id", F.when(F.col("known"), F.col("text")).alias("text"))
                   .repartition("request_id").groupBy("request_id")
                   .agg(F.array_sort(F.collect_set("text")).alias("texts"), F.collect_set("user_id").alias("users"))
                   .where(F.size("texts") > 0))
    facts = saved(per_request.select("texts", F.when(F.size("users") > 1, F.col("request_id")).alias("shared_id"),
                                     F.explode("users").alias("user_id")).join(lives, "user_id"), "request-regions")

    by_region = facts.select("texts", "shared_id", F.explode("regions").alias("region_id"))
    counted = (by_region.where(F.col("shared_id").isNull()).groupBy("texts", "region_id").agg(F.count(F.lit(1)).alias("n"))
               .unionByName(by_region.where(F.col("shared_id").isNotNull()).distinct()
                            .groupBy("texts", "region_id").agg(F.count(F.lit(1)).alias("n")))
               .groupBy("texts", "region_id").agg(F.sum("n").alias("n")))
    in_trend = (counted.withColumn("text", F.explode("texts")).join(trends_of, "text")
                .groupBy("trend_id", "region_id", "texts").agg(F.first("n").alias("n"))
                .groupBy("trend_id", "region_id").agg(F.sum("n").alias("requests")))
    # Users are dealt to tasks before their texts are expanded to trends.
    reached = (facts.select("user_id", "regions", F.explode("texts").alias("text")).repartition("user_id")
               .join(trends_of, "text").select("user_id", "regions", "trend_id").distinct()
               .select("trend_id", F.explode("regions").alias("region_id"))
               .groupBy("trend_id", "region_id").agg(F.count(F.lit(1)).alias("users")))
    return reached.join(in_trend, ["trend_id", "region_id"]).select("trend_id", "region_id", "users", "requests")


def unmatched_search_texts(phrases: DataFrame, requests: DataFrame) -> DataFrame:
    """Searched texts that equal no phrase exactly, with their rows and distinct users."""
    texts = broadcast_if_small(phrases.where(F.col("text").isNotNull()).select("text").distinct())
    return (requests.where(F.col("text").isNotNull()).select("text", "user_id")
            .join(texts, "text", "left_anti")
            .groupBy("text")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("users")))


def approx_trend_reach(phrases: DataFrame, requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per trend (HyperLogLog, relative standard deviation ``rsd``).

    The sketch is a partial aggregate, so a trend reached by most users costs
    no more than any other.
    """
    text_users = requests.where(F.col("text").isNotNull()).select("text", "user_id").distinct()
    return (text_users.join(_distinct_phrases(phrases), "text")
            .groupBy("trend_id")
            .agg(F.approx_count_distinct("user_id", rsd).alias("users")))


def heavy_texts(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Every text holding at least ``share`` of the rows with a text, with its row count.

    Counts are exact: the per-text count is a partial aggregate and the total
    a scalar subquery, both one pass over the requests.
    """
    texts = requests.where(F.col("text").isNotNull()).select("text")
    total = texts.agg(F.count(F.lit(1))).scalar()
    counts = texts.groupBy("text").agg(F.count(F.lit(1)).alias("requests"))
    return counts.where(F.col("requests") >= F.lit(share) * total)


def trend_age_histogram(t: Tables, phrases: DataFrame, as_of: dt.date) -> DataFrame:
    """``(trend_id, age, rows)``: how many trend fact rows carry each age.

    Exactly the age column of the seven-table trend fact join, as counts:
    requests per text and user, the user's age rows and region-name weight,
    then texts expanded to trends.  Ages are few, so every trend's histogram
    is small however many requests it has.
    """
    ages = (t["User_Birthdate"].select("user_id", age_years("birthdate", as_of).alias("age"))
            .where(F.col("age").isNotNull())
            .groupBy("user_id", "age").agg(F.count(F.lit(1)).alias("n_a")))
    g = _count_by(t["User_Gender"], "user_id", name="n_g")
    rn = broadcast_if_small(_count_by(t["Region_Name"], "region_id", name="n_rn"))
    lv = (_count_by(t["Lives"], "user_id", "region_id", name="n_l").join(rn, "region_id")
          .groupBy("user_id").agg(F.sum(F.col("n_l") * F.col("n_rn")).alias("n_lr")))
    user_w = ages.join(g, "user_id").join(lv, "user_id").select(
        "user_id", "age", (F.col("n_a") * F.col("n_g") * F.col("n_lr")).alias("w"))
    per_text = (text_user_counts(t).join(user_w, "user_id")
                .groupBy("text", "age").agg(F.sum(F.col("n") * F.col("w")).alias("rows")))
    tn = broadcast_if_small(_count_by(t["Trend_Name"], "trend_id", name="n_tn"))
    return (per_text.join(_phrase_counts(phrases), "text").join(tn, "trend_id")
            .groupBy("trend_id", "age")
            .agg(F.sum(F.col("rows") * F.col("n_p") * F.col("n_tn")).alias("rows")))


def age_quantiles(histogram: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """Per trend, for each named quantile q: the first age whose cumulative rows reach q x total."""
    w = Window.partitionBy("trend_id").orderBy("age")
    cum = histogram.withColumn("cum", F.sum("rows").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("total", F.sum("rows").over(Window.partitionBy("trend_id")))
    aggs = [F.min(F.when(F.col("cum") >= F.lit(q) * F.col("total"), F.col("age"))).cast("int").alias(name)
            for name, q in quantiles.items()]
    return cum.groupBy("trend_id").agg(*aggs)
