"""What users search: sessions, next searches, surges, regional interest, recommendations and near misses of phrases."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anchorage.operators.graph_algos import cooccurrence_counts
from anchorage.operators.joins import broadcast_if_small
from anchorage.operators.quality import dedupe_requests
from anchorage.operators.trends import (_distinct_phrases, _phrase_numbers, _trends_by_number, daily_trend_requests,
                                         unmatched_search_texts)
from anchorage.session import saved

SESSION_GAP_SECONDS = 1800


def _micros(stamp: Column) -> Column:
    """Microseconds since 1970 of a time without a zone, whatever the session's time zone."""
    seconds = F.unix_date(F.to_date(stamp)) * 86400 + F.hour(stamp) * 3600 + F.minute(stamp) * 60
    return seconds.cast("long") * 1_000_000 + (F.extract(F.lit("SECOND"), stamp) * 1_000_000).cast("long")


def request_sessions(phrases: DataFrame, requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's dated searches grouped into sessions parted by ``gap_seconds`` without a search.

    All searches of a user within one slot of that length belong together and
    become one fragment.  Only fragments are put in order, and a user has no more
    of them than the calendar has slots.  Searches are dealt to tasks by user, with
    a number for their phrase; after that nothing is moved again.
    """
    gap = gap_seconds * 1_000_000
    numbers = _phrase_numbers(phrases)
    dated = (requests.where(F.col("request_date").isNotNull()).join(broadcast_if_small(numbers), "text", "left")
             .select("user_id", "request_id", "phrase", "request_date").repartition("user_id")
             .join(_trends_by_number(phrases, numbers), "phrase", "left")
             .withColumn("at", _micros(F.col("request_date"))).withColumn("slot", F.floor(F.col("at") / F.lit(gap))))
    fragments = dated.groupBy("user_id", "slot").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min("request_date").alias("start"),
        F.max("request_date").alias("end"), F.collect_set("request_id").alias("ids"),
        F.array_distinct(F.flatten(F.collect_set("trends"))).alias("trends"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    opens = F.col("first") - F.lag("last").over(in_order) >= gap
    return (fragments.withColumn("opens", F.coalesce(opens, F.lit(True)).cast("int"))
            .withColumn("session", F.sum("opens").over(in_order))
            .groupBy("user_id", "session").agg(
                F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                F.floor((F.max("last") - F.min("first")) / 1_000_000).alias("length_seconds"),
                F.size(F.array_distinct(F.flatten(F.collect_list("ids")))).cast("long").alias("requests"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_list("trends")))).alias("trend_ids"))
            .drop("session"))


def next_searches(requests: DataFrame, k: int = 5, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """For each text, the ``k`` texts that most users search right after it, within ``gap_seconds``.

    Searches are put in order within one slot of that length; the first search of
    the next slot joins at the end, since the last one's follower can only be
    that.  So no task has to sort all searches of a very active user.
    """
    gap = gap_seconds * 1_000_000
    dated = (dedupe_requests(requests).where(F.col("text").isNotNull() & F.col("request_date").isNotNull())
             .select("user_id", "request_id", "text", _micros(F.col("request_date")).alias("at"))
             .withColumn("slot", F.floor(F.col("at") / F.lit(gap))))
    first = (dated.groupBy("user_id", "slot").agg(F.min(F.struct("at", "request_id", "text")).alias("row"))
             .select("user_id", "row.request_id", "row.text", "row.at", (F.col("slot") - 1).alias("slot")))
    in_order = Window.partitionBy("user_id", "slot").orderBy("at", "request_id")
    # The search from the next slot comes last and has no follower here.
    steps = (dated.unionByName(first)
             .select("user_id", "text", "at", F.lead("text").over(in_order).alias("next_text"),
                     F.lead("at").over(in_order).alias("next_at"))
             .where((F.col("next_at") - F.col("at") < gap) & (F.col("next_text") != F.col("text"))))
    most = Window.partitionBy("text").orderBy(F.col("users").desc(), "next_text")
    return (steps.groupBy("text", "next_text").agg(F.count_distinct("user_id").alias("users"))
            .withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= k)
            .select("text", "rank", "next_text", "users"))


def trend_surges(phrases: DataFrame, requests: DataFrame) -> DataFrame:
    """Days on which a trend had more requests than the mean of the seven days before plus three deviations.

    Compared in whole numbers: with the sum S and the sum of squares Q of the
    seven days, ``x > S/7 + 3 sd`` holds if ``7x > S`` and ``(7x - S)^2 > 9 (7Q - S^2)``.
    """
    days = daily_trend_requests(phrases, requests).select(
        "trend_id", "day", F.col("distinct_request_ids").alias("requests"), F.unix_date("day").alias("number"))
    week = Window.partitionBy("trend_id").orderBy("number").rangeBetween(-7, -1)
    exact = F.col("requests").cast("decimal(18,0)")
    judged = (days.withColumns({
        "first": F.min("number").over(Window.partitionBy("trend_id")),
        "total": F.coalesce(F.sum(exact).over(week), F.lit(0)).cast("decimal(18,0)"),
        "squares": F.coalesce(F.sum(exact * exact).over(week), F.lit(0)).cast("decimal(36,0)")})
        .where(F.col("number") >= F.col("first") + 7)
        .withColumns({"above": (7 * exact - F.col("total")).cast("decimal(18,0)"),
                      "variance": 7 * F.col("squares") - F.col("total") * F.col("total")}))
    return (judged.where((F.col("above") > 0) & (F.col("above") * F.col("above") > 9 * F.col("variance")))
            .select("trend_id", "day", "requests", (F.col("total").cast("double") / 7).alias("baseline"),
                    (F.sqrt(F.col("variance").cast("double")) / 7).alias("spread")))


def regional_interest(phrases: DataFrame, requests: DataFrame, user_regions: DataFrame) -> DataFrame:
    """Per trend and region, the trend's share of the region's requests against its share everywhere.

    Requests with the same texts and the same regions are counted together
    first; both levels, a region and all regions as one, come from these counts,
    so a request of a user with several regions counts once overall.
    """
    lives = user_regions.groupBy("user_id").agg(F.collect_set("region_id").alias("regions"))
    per_request = (requests.select("request_id", "user_id", "text").distinct().join(lives, "user_id", "left")
                   .groupBy("request_id")
                   .agg(F.array_sort(F.collect_set("text")).alias("texts"),
                        F.array_sort(F.array_distinct(F.flatten(F.collect_set("regions")))).alias("regions")))
    counted = saved(per_request.where(F.size("regions") > 0).groupBy("texts", "regions")
                    .agg(F.count(F.lit(1)).alias("n")), "counted-requests")
    total = counted.agg(F.sum("n")).first()[0] or 0
    by_region = (counted.select(F.explode("regions").alias("region_id"), "n")
                 .groupBy("region_id").agg(F.sum("n").alias("region_requests")))
    reached = saved(counted.withColumn("text", F.explode("texts")).join(_distinct_phrases(phrases), "text")
                    .groupBy("texts", "regions").agg(F.first("n").alias("n"), F.collect_set("trend_id").alias("trends"))
                    .select(F.explode("trends").alias("trend_id"), "regions", "n")
                    .groupBy("trend_id", "regions").agg(F.sum("n").alias("n")), "trend-requests")
    everywhere = reached.groupBy("trend_id").agg((F.sum("n") / F.lit(total)).alias("overall_share"))
    share = F.col("requests") / F.col("region_requests")
    return (reached.select("trend_id", F.explode("regions").alias("region_id"), "n")
            .groupBy("trend_id", "region_id").agg(F.sum("n").alias("requests"))
            .join(by_region, "region_id").join(everywhere, "trend_id")
            .select("trend_id", "region_id", "requests", "region_requests", share.alias("share"),
                    (share / F.col("overall_share")).alias("interest")))


def recommend_trends(reached: DataFrame, k: int = 5, max_trends: int = 4000) -> DataFrame:
    """Up to ``k`` trends per user that they have not reached, by cosine similarity to those they have.

    ``reached`` has distinct ``user, item`` rows, or one row per ``user`` with its
    distinct ``items``.  Up to ``max_trends`` trends the
    similarity matrix goes to every task, which scores its users one batch at a
    time and keeps ``k`` of each; with more trends, users and similarities are joined.
    """
    if "items" not in reached.columns:
        reached = saved(reached.groupBy("user").agg(F.collect_set(F.col("item").cast("long")).alias("items")), "reached-items")
    pairs = reached.select("user", F.explode("items").alias("item"))
    users = saved(pairs.groupBy("item").agg(F.count(F.lit(1)).alias("users")), "trend-users")
    shared = cooccurrence_counts(reached)
    similar = saved(shared.join(users.toDF("item_a", "users_a"), "item_a").join(users.toDF("item_b", "users_b"), "item_b")
                    .select("item_a", "item_b", (F.col("shared") / F.sqrt(F.col("users_a") * F.col("users_b")))
                            .alias("similarity")), "similarities")
    result = "user_id long, rank int, trend_id long, score double"
    if users.count() > max_trends:
        scores = (pairs.join(similar, F.col("item") == F.col("item_a")).groupBy("user", "item_b")
                  .agg(F.sum("similarity").alias("score"))
                  .join(pairs.select("user", F.col("item").alias("item_b")), ["user", "item_b"], "left_anti"))
        best = Window.partitionBy("user").orderBy(F.round("score", 6).desc(), "item_b")
        return (scores.where(F.round("score", 6) > 0).withColumn("rank", F.row_number().over(best))
                .where(F.col("rank") <= k)
                .select(F.col("user").alias("user_id"), "rank", F.col("item_b").alias("trend_id"), "score"))

    items = np.array(sorted(r["item"] for r in users.select("item").collect()), np.int64)
    matrix = np.zeros((len(items), len(items)))
    rows = similar.toPandas()
    matrix[np.searchsorted(items, rows["item_a"]), np.searchsorted(items, rows["item_b"])] = rows["similarity"]
    # Sums of the rounded part are exact, so that scores do not depend on the order of adding up.
    coarse = np.round(matrix * 2.0 ** 30) / 2.0 ** 30
    known = reached.sparkSession.sparkContext.broadcast((items, coarse, matrix - coarse))

    def best_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, coarse, rest = known.value
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                lists = part.column(1)
                user = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                at = np.searchsorted(items, lists.flatten().to_numpy())
                held = np.zeros((len(part), len(items)))
                held[user, at] = 1
                scores = held @ coarse + held @ rest
                order = np.round(scores, 6)
                order[user, at] = 0
                # Equal scores keep the order of the trends' ids.
                top = np.argsort(-order, axis=1, kind="stable")[:, :k]
                who = np.repeat(np.arange(len(part)), top.shape[1])
                rank, top = np.tile(np.arange(1, top.shape[1] + 1, dtype=np.int32), len(part)), top.ravel()
                good = order[who, top] > 0
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(who[good])), pa.array(rank[good]), pa.array(items[top[good]]),
                     pa.array(scores[who, top][good])], ["user_id", "rank", "trend_id", "score"])

    return reached.select(F.col("user").cast("long").alias("user"), "items").mapInArrow(best_of, result)


def _comparable(texts: pa.Array) -> pa.Array:
    """Composed Unicode, lower case, no spaces at the ends."""
    return pa.array([None if t is None else unicodedata.normalize("NFC", t).lower().strip(" ")
                     for t in texts.to_pylist()], pa.string())


def suggest_phrases(phrases: DataFrame, requests: DataFrame) -> DataFrame:
    """For each searched text that equals no phrase, the nearest phrase within one edit of its comparable form.

    One edit leaves either the first or the second half of a phrase as it is, so
    a phrase is found by its length and one unchanged half at its end of the
    text; only these candidates are compared letter by letter.
    """
    def halves(text: str, size: Column) -> Column:
        """A phrase of ``size`` letters would share one of these halves with ``text``."""
        left = F.floor(size / 2).cast("int")
        right = (size - left).cast("int")
        return F.array(
            F.struct(size.alias("size"), F.lit(0).alias("side"), F.substring(F.col(text), F.lit(1), left).alias("half")),
            F.struct(size.alias("size"), F.lit(1).alias("side"),
                     F.when(right > 0, F.right(F.col(text), right)).otherwise("").alias("half")))

    comparable = F.arrow_udf(_comparable, "string")
    wanted = (phrases.where(F.col("text").isNotNull()).select(F.col("text").alias("phrase")).distinct()
              .withColumn("phrase_form", comparable("phrase")))
    index = wanted.withColumn("key", F.explode(halves("phrase_form", F.length("phrase_form"))))
    texts = saved(unmatched_search_texts(phrases, requests).select("text", "requests")
                  .withColumn("form", comparable("text")), "unmatched-texts")
    sizes = F.array(*(F.length("form") + d for d in (-1, 0, 1)))
    keyed = (texts.withColumn("near_size", F.explode(sizes)).where("near_size >= 0")
             .withColumn("key", F.explode(halves("form", F.col("near_size")))).drop("near_size"))
    return (keyed.join(broadcast_if_small(index.select("key.*", "phrase", "phrase_form")
                                          .select(F.struct("size", "side", "half").alias("key"), "phrase", "phrase_form")),
                       "key")
            .withColumn("distance", F.levenshtein("form", "phrase_form", 1)).where("distance >= 0")
            .groupBy("text").agg(F.min(F.struct("distance", "phrase")).alias("nearest"), F.first("requests").alias("requests"))
            .select("text", "nearest.phrase", "nearest.distance", "requests"))
