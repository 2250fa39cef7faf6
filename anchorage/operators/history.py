"""The trends mart's request counts as of every snapshot day, in one pass.

As of day ``d`` the mart sees the request rows with ``snapshot_date <= d``.
A trend fact comes from a pair of rows of one request -- one whose text
matches the phrase, one that names the user -- so the pair counts from the
later of the two rows' snapshot days on.  Counting pairs by that day gives
per-day deltas, and a running sum per trend and region gives every day's
count: one join over the requests instead of one mart per day.

Names do not depend on the day: the mart keeps, per trend and region id,
the smallest trend name and the smallest region name (nulls last), and
their repeats multiply every day's count alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anchorage.operators.facts import Tables, _phrase_counts, user_region_weights
from anchorage.operators.joins import broadcast_if_small
from anchorage.operators.trends import _phrase_numbers


def _smallest_name(names: DataFrame, key: str) -> DataFrame:
    """Per key: the smallest name (nulls last) and how many rows carry it."""
    counted = names.groupBy(key, "name").agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy(key).agg(
        F.min_by(F.struct("name", "n"), F.struct(F.col("name").isNull(), F.col("name"))).alias("b"))
    return best.select(key, F.col("b.name").alias("name"), F.col("b.n").alias("n"))


def mart_counts_by_snapshot(requests: DataFrame, t: Tables, phrases: DataFrame, as_of: dt.date) -> DataFrame:
    """``(snapshot_date, trend_id, region_id, request_count)`` for every snapshot day.

    ``requests`` has ``request_id, user_id, text, snapshot_date``; ``t`` gives
    the user side and the names (anchor tables); ``phrases`` the phrase list.
    A (trend, region) appears from the first day it has a fact row.
    """
    day = F.col("snapshot_date")
    numbers = _phrase_numbers(phrases)
    # Rows are dealt by request first, so that counting and joining them moves none again.
    texts = (requests.join(broadcast_if_small(numbers), "text").select("request_id", "phrase", day.alias("day_t"))
             .repartition("request_id").groupBy("request_id", "phrase", "day_t").agg(F.count(F.lit(1)).alias("n_t")))
    users = (requests.select("request_id", "user_id", day.alias("day_u")).repartition("request_id")
             .groupBy("request_id", "user_id", "day_u").agg(F.count(F.lit(1)).alias("n_u")))
    deltas = texts.join(users, "request_id").select(
        "phrase", "user_id", F.greatest("day_t", "day_u").alias("day"), (F.col("n_t") * F.col("n_u")).alias("n"))
    uw = user_region_weights(t, as_of).select("user_id", "region_id", "rows")
    trends_of = broadcast_if_small(_phrase_counts(phrases).join(numbers, "text").select("phrase", "trend_id", "n_p"))
    per_day = (deltas.join(uw, "user_id").groupBy("phrase", "region_id", "day")
               .agg(F.sum(F.col("n") * F.col("rows")).alias("rows"))
               .join(trends_of, "phrase").groupBy("trend_id", "region_id", "day")
               .agg(F.sum(F.col("rows") * F.col("n_p")).alias("rows")))
    tn = broadcast_if_small(_smallest_name(t["Trend_Name"], "trend_id"))
    rn = broadcast_if_small(_smallest_name(t["Region_Name"], "region_id"))
    named = (per_day.join(tn.select("trend_id", F.col("n").alias("n_tn")), "trend_id")
             .join(rn.select("region_id", F.col("n").alias("n_rn")), "region_id"))
    last_day = requests.agg(F.max("snapshot_date")).scalar()
    first_day = requests.agg(F.min("snapshot_date")).scalar()
    pairs = named.groupBy("trend_id", "region_id").agg(F.min("day").alias("start"))
    calendar = pairs.select("trend_id", "region_id",
                            F.explode(F.sequence(F.greatest("start", first_day), last_day)).alias("day"))
    w = (Window.partitionBy("trend_id", "region_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = (calendar.join(named.select("trend_id", "region_id", "day", "rows", "n_tn", "n_rn"),
                            ["trend_id", "region_id", "day"], "left")
              .withColumn("mult", F.max(F.col("n_tn") * F.col("n_rn")).over(Window.partitionBy("trend_id", "region_id")))
              .withColumn("cum", F.sum(F.coalesce("rows", F.lit(0))).over(w)))
    return (filled.where(F.col("cum") > 0)
            .select(F.col("day").alias("snapshot_date"), "trend_id", "region_id",
                    (F.col("cum") * F.col("mult")).cast("bigint").alias("request_count")))


def tie_spans(tie: DataFrame, key: str, value: str) -> DataFrame:
    """``key, value, valid_from, valid_until``: the spans of time in which each pair of an appended tie held.

    A load holds from its ``load_date`` until the next one, the last for good
    (``valid_until`` is null).  Spans of loads that follow each other are one, so
    loading an unchanged tie again changes nothing.  A load without any row
    leaves no trace in the tie and is not seen.
    """
    loads = tie.agg(F.array_sort(F.collect_set("load_date"))).scalar()
    in_order = Window.partitionBy(key, value).orderBy("load_no")
    return (tie.select(key, value, F.array_position(loads, F.col("load_date")).cast("int").alias("load_no")).distinct()
            .withColumn("run", F.col("load_no") - F.row_number().over(in_order))
            .groupBy(key, value, "run").agg(F.min("load_no").alias("first"), F.max("load_no").alias("last"))
            .select(key, value, F.get(loads, F.col("first") - 1).alias("valid_from"),
                    F.get(loads, F.col("last")).alias("valid_until")))
