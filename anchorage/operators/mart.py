"""Assembling the trends mart: one row per trend and region.

Summary side: ``trends_aggregate`` rows, one kept per ``(trend_id, region_id)``
(``first_per_group``).  Detail side: ``requests_aggregate`` rows labelled by
gender, summed per label (``gender_totals``) and per label and text
(``keyword_totals``), cut to the top ``k`` texts (``top_keywords``) and nested
as ``gender -> {request_count, popular_keys}`` (``gender_stats``).  The detail
is aggregated before it meets the summary (``attach_gender_stats``), so the
final join is between two tables of at most one row per trend and region.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anchorage.functions.json_layout import compact_json, pretty_gender_stats
from anchorage.functions.scalars import gender_label, gender_rank
from anchorage.operators.facts import Tables, labelled_keyword_counts, search_totals, trends_aggregate
from anchorage.session import saved

GENDER_STATS_TYPE = "map<string,struct<request_count:bigint,popular_keys:map<string,bigint>>>"


def first_per_group(summary: DataFrame, keys=("trend_id", "region_id"),
                    order=("trend_name", "region")) -> DataFrame:
    """Keep, per ``keys``, the whole row with the smallest ``order`` values.

    Strings compare by code point and nulls sort last.  Counts of the other
    rows are not added.
    """
    others = [c for c in summary.columns if c not in keys]
    rank = F.struct(*[x for c in order for x in (F.col(c).isNull(), F.col(c))])
    picked = (summary.groupBy(*keys)
              .agg(F.min_by(F.struct(*others), rank).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*summary.columns)


def filter_trend_region(detail: DataFrame, trend_id: int, region_id: int) -> DataFrame:
    """The rows of one trend and one region."""
    return detail.where((F.col("trend_id") == F.lit(trend_id)) & (F.col("region_id") == F.lit(region_id)))


def keyword_totals(detail: DataFrame) -> DataFrame:
    """Summed request counts per trend, region, gender label and text.

    Codes that share a label (2 and null both read 'female') are merged.
    """
    return (detail.groupBy("trend_id", "region_id", gender_label("gender_id").alias("gender"),
                           "request_text")
            .agg(F.sum("request_count").alias("request_count")))


def gender_totals(detail: DataFrame) -> DataFrame:
    """Summed request counts per trend, region and gender label, over all texts."""
    return (detail.groupBy("trend_id", "region_id", gender_label("gender_id").alias("gender"))
            .agg(F.sum("request_count").alias("request_count")))


def top_keywords(keywords: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most requested texts per trend, region and gender, ranked 1..k.

    Order: count descending, then text ascending by code point; ties at the
    cut lose on text order.  A null text is not ranked.  The filter on
    ``row_number`` lets Spark keep only the top ``k`` of each group inside
    every map task before the shuffle.
    """
    w = Window.partitionBy("trend_id", "region_id", "gender").orderBy(
        F.col("request_count").desc(), F.col("request_text").asc())
    return (keywords.where(F.col("request_text").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("trend_id", "region_id", "gender", F.col("rank").cast("int").alias("rank"),
                    "request_text", "request_count"))


def gender_stats(detail: DataFrame, k: int = 5) -> DataFrame:
    """``(trend_id, region_id, gender_stats)`` from request-count rows."""
    return gender_stats_from_keywords(keyword_totals(detail), k)


def gender_stats_from_keywords(keywords: DataFrame, k: int = 5) -> DataFrame:
    """``(trend_id, region_id, gender_stats)`` with the nested map of the mart.

    ``keywords`` holds one count per trend, region, gender label and text.
    Windows over each (trend, region, label) give both the label's total
    over all its rows and the rank of each text; the map lists 'male' before
    'female' and each ``popular_keys`` map in rank order; a label with no
    rows is absent.  A null text (a request whose copies disagree on their
    text) counts in the total but is not a popular key.
    """
    group = Window.partitionBy("trend_id", "region_id", "gender")
    ranked = (keywords
              .withColumn("total", F.sum("request_count").over(group))
              .where(F.col("request_text").isNotNull())
              .withColumn("rank", F.row_number().over(
                  group.orderBy(F.col("request_count").desc(), F.col("request_text").asc())))
              .where(F.col("rank") <= k))
    per_gender = (ranked.groupBy("trend_id", "region_id", "gender")
                  .agg(F.first("total").alias("total"),
                       F.array_sort(F.collect_list(F.struct("rank", "request_text", "request_count"))).alias("top"))
                  .select("trend_id", "region_id", "gender",
                          F.struct(
                              F.col("total").cast("bigint").alias("request_count"),
                              F.map_from_entries(F.transform(
                                  "top", lambda e: F.struct(e["request_text"], e["request_count"].cast("bigint"))
                              )).alias("popular_keys"),
                          ).alias("stats")))
    return (per_gender.groupBy("trend_id", "region_id")
            .agg(F.array_sort(F.collect_list(F.struct(gender_rank("gender").alias("o"), "gender", "stats")),
                              lambda a, b: a["o"] - b["o"]).alias("g"))
            .select("trend_id", "region_id",
                    F.map_from_entries(F.transform("g", lambda e: F.struct(e["gender"], e["stats"])))
                    .cast(GENDER_STATS_TYPE).alias("gender_stats")))


def attach_gender_stats(summary: DataFrame, stats: DataFrame) -> DataFrame:
    """Give each summary row the statistics of its trend and region; none gives an empty map.

    Detail pairs with no summary row produce nothing.
    """
    empty = F.create_map().cast(GENDER_STATS_TYPE)
    return (summary.join(stats, ["trend_id", "region_id"], "left")
            .withColumn("gender_stats", F.coalesce(F.col("gender_stats"), empty)))


def mart_sides(t: Tables, as_of: dt.date, k: int = 5, phrases: DataFrame | None = None,
               totals: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Summary and gender statistics per trend and region.

    With ``phrases`` both start from the same ``search_totals``, which are worked
    out and stored once unless they are given.
    """
    if phrases is not None and totals is None:
        totals = saved(search_totals(t, as_of, phrases), "search-totals")
    return (first_per_group(trends_aggregate(t, as_of, phrases, totals)),
            gender_stats_from_keywords(labelled_keyword_counts(t, phrases, totals), k))


def trends_mart_typed(t: Tables, as_of: dt.date, k: int = 5, phrases: DataFrame | None = None,
                      totals: DataFrame | None = None) -> DataFrame:
    """The mart with ids kept and gender statistics as a typed map (plus compact JSON).

    ``phrases``: the phrase list Contains was resolved from, when known; see
    ``facts.trend_user_counts``.  ``totals`` are ``facts.search_totals`` at hand already.
    """
    joined = attach_gender_stats(*mart_sides(t, as_of, k, phrases, totals))
    return joined.select(
        "trend_id", "region_id",
        F.col("trend_name").alias("trend"), "region",
        "request_count", "min_age", "avg_age", "max_age",
        "gender_stats",
        compact_json("gender_stats").alias("gender_stats_compact"),
    )


def mart_rows(typed: DataFrame) -> DataFrame:
    """The stored mart: names instead of ids, gender statistics as indented JSON."""
    return typed.select("trend", "region", "request_count", "min_age", "avg_age", "max_age",
                        pretty_gender_stats("gender_stats").alias("gender_stats"))


def mart_gender_consistency(typed: DataFrame) -> DataFrame:
    """Mart rows whose gender totals do not add up to their request count."""
    total = F.aggregate(F.map_values("gender_stats"), F.lit(0).cast("bigint"),
                        lambda acc, v: acc + v["request_count"])
    return (typed.select("trend_id", "region_id", "request_count", total.alias("gender_total"))
            .where(F.col("request_count") != F.col("gender_total")))
