"""Fact joins over the anchor model, and their aggregates.

Two fact joins feed the mart:

* trend facts -- ``Trend_Name ⋈ Contains ⋈ Requested ⋈ User_Birthdate ⋈
  User_Gender ⋈ Lives ⋈ Region_Name``;
* request facts -- ``Contains ⋈ Request_Text ⋈ Requested ⋈ User_Gender ⋈ Lives``.

Every join is an inner equi-join that keeps repeats, so a key held by two rows
on one side doubles the rows of the other.  The raw joins are available
(``trend_facts``, ``request_facts``), but the summaries never build them.
Instead each table is first counted per ``(key, value)`` -- a map-side combined
aggregation -- and the joins multiply the counts.  This computes exactly the
same counts, sums, minima and maxima, while

* repeated rows of one request id (re-extractions, copies) collapse before
  the join on ``request_id`` instead of multiplying into it, and
* a very active user reaches the join on ``user_id`` as at most one row per
  trend (or per trend and text), so no task receives a hot user's requests.

Only the fixed-size tables (trend phrases, trend and region names) are
broadcast, each behind a row-count check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anchorage.functions.scalars import age_years, gender_label, round_half_up
from anchorage.operators.joins import broadcast_if_small

Tables = Mapping[str, DataFrame]


def resolve_contains(phrases: DataFrame, request_text: DataFrame, trend_col: str = "trend_id") -> DataFrame:
    """Expand each ``(trend, phrase)`` to every request whose text equals it exactly.

    ``phrases`` has a trend key and ``text``; ``request_text`` has ``request_id``
    and ``text``.  Null texts match nothing, unmatched phrases vanish, a phrase
    in two trends counts for both, and repeats on either side multiply.  No
    trimming, case folding or Unicode normalisation.

    The phrase list is small and fixed, so it is broadcast (after a size
    check): the request side is never shuffled, and a phrase that holds a
    large share of all requests causes no skew.
    """
    p = phrases.where(F.col("text").isNotNull()).select(F.col(trend_col).cast("bigint").alias("trend_id"), "text")
    r = request_text.where(F.col("text").isNotNull()).select("request_id", "text")
    return r.join(broadcast_if_small(p), "text").select("trend_id", "request_id")


# ---------------------------------------------------------------------------
# raw fact rows


def _requests_with_users(t: Tables, users: DataFrame) -> DataFrame:
    """``Requested`` joined once to a user side that is complete already.

    The join comes before requests are expanded to trends, and the next join
    shuffles by request anyway, so Spark is free to split a very active user.
    """
    return t["Requested"].select("request_id", "user_id").join(users, "user_id")


def trend_facts(t: Tables) -> DataFrame:
    """Rows of the seven-table join behind the trends summary."""
    tn = t["Trend_Name"].select("trend_id", F.col("name").alias("trend_name"))
    rn = t["Region_Name"].select("region_id", F.col("name").alias("region"))
    users = (t["User_Birthdate"].select("user_id", "birthdate")
             .join(t["User_Gender"].select("user_id"), "user_id")
             .join(t["Lives"].select("user_id", "region_id"), "user_id")
             .join(broadcast_if_small(rn), "region_id"))
    facts = (_requests_with_users(t, users)
             .join(t["Contains"].select("trend_id", "request_id"), "request_id")
             .join(broadcast_if_small(tn), "trend_id"))
    return facts.select("trend_id", "trend_name", "request_id", "user_id", "birthdate", "region_id", "region")


def request_facts(t: Tables) -> DataFrame:
    """Rows of the five-table join behind the text counts."""
    users = (t["User_Gender"].select("user_id", "gender_id")
             .join(t["Lives"].select("user_id", "region_id"), "user_id"))
    facts = (_requests_with_users(t, users)
             .join(t["Request_Text"].select("request_id", "text"), "request_id")
             .join(t["Contains"].select("trend_id", "request_id"), "request_id"))
    return facts.select("trend_id", "request_id", "text", "user_id", "gender_id", "region_id")


# ---------------------------------------------------------------------------
# counted building blocks


def _count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _request_texts(t: Tables) -> DataFrame:
    """``(request_id, text, n_t)``: Request_Text rows per request and text."""
    return _count_by(t["Request_Text"], "request_id", "text", name="n_t")


def _request_users(t: Tables) -> DataFrame:
    """``(request_id, user_id, n_r)``: Requested rows per request and user."""
    return _count_by(t["Requested"], "request_id", "user_id", name="n_r")


def _phrase_counts(phrases: DataFrame, trend_col: str = "trend_id") -> DataFrame:
    """``(text, trend_id, n_p)``: how many phrase rows pair a text with a trend."""
    p = phrases.where(F.col("text").isNotNull()).select(F.col(trend_col).cast("bigint").alias("trend_id"), "text")
    return broadcast_if_small(_count_by(p, "text", "trend_id", name="n_p"))


def trend_user_counts(t: Tables) -> DataFrame:
    """``(trend_id, user_id, n)``: Contains ⋈ Requested rows per trend and user."""
    c = _count_by(t["Contains"], "request_id", "trend_id", name="n_c")
    return (c.join(_request_users(t), "request_id")
            .groupBy("trend_id", "user_id")
            .agg(F.sum(F.col("n_c") * F.col("n_r")).alias("n")))


def text_user_counts(t: Tables) -> DataFrame:
    """``(text, user_id, n)``: Request_Text ⋈ Requested rows per text and user (null texts dropped)."""
    x = _request_texts(t).where(F.col("text").isNotNull())
    return (x.join(_request_users(t), "request_id")
            .groupBy("text", "user_id")
            .agg(F.sum(F.col("n_t") * F.col("n_r")).alias("n")))


def trend_text_user_counts(t: Tables) -> DataFrame:
    """``(trend_id, text, user_id, n)``: Contains ⋈ Request_Text ⋈ Requested rows."""
    c = _count_by(t["Contains"], "request_id", "trend_id", name="n_c")
    return (c.join(_request_texts(t), "request_id").join(_request_users(t), "request_id")
            .groupBy("trend_id", "text", "user_id")
            .agg(F.sum(F.col("n_c") * F.col("n_t") * F.col("n_r")).alias("n")))


def _matched_texts(t: Tables) -> DataFrame:
    """``(matched_text, text, user_id, n_m, n_t, n_r)``: pairs of Request_Text rows of one request, with its users.

    ``matched_text`` is the text a phrase can match (never null); ``text`` is
    the text the request is counted under.  For a request whose rows agree,
    both are the same text.  ``n_m``, ``n_t`` and ``n_r`` count the rows with
    either text and of the user.
    """
    # Rows are dealt by request first, so that counting and joining them moves none again.
    x = _count_by(t["Request_Text"].select("request_id", "text").repartition("request_id"), "request_id", "text", name="n_t")
    # Every text of a request sees all of them, without joining the table to itself.
    of_request = F.collect_list(F.struct("text", "n_t")).over(Window.partitionBy("request_id"))
    m = (x.select("request_id", F.col("text").alias("matched_text"), F.col("n_t").alias("n_m"), of_request.alias("texts"))
         .where(F.col("matched_text").isNotNull()))
    users = _count_by(t["Requested"].select("request_id", "user_id").repartition("request_id"),
                      "request_id", "user_id", name="n_r")
    return m.join(users, "request_id").select("matched_text", "user_id", "n_m", "n_r", F.inline("texts"))


def matched_text_user_counts(t: Tables) -> DataFrame:
    """``(matched_text, text, user_id, n)``: the rows of ``_matched_texts`` counted."""
    return (_matched_texts(t).groupBy("matched_text", "text", "user_id")
            .agg(F.sum(F.col("n_m") * F.col("n_t") * F.col("n_r")).alias("n")))


# Columns of ``search_totals`` that add up; the ages' extremes are kept as such.
TOTAL_SUMS = ("request_count", "n_own", "ages", "age_sum")


def search_totals(t: Tables, as_of: dt.date, phrases: DataFrame) -> DataFrame:
    """Everything the mart needs of the requests, per trend, region, gender label and text.

    ``request_count`` counts request facts, ``n_own`` trend facts; ``ages``,
    ``age_sum``, ``min_age`` and ``max_age`` are those of the trend facts as in
    ``trend_region_totals`` and are zero or null where there are none.  Requests
    meet the user side once, as single rows, and are summed per text, region
    and gender before texts are expanded to trends.
    """
    ages = _user_ages(t, as_of)
    g = t["User_Gender"].groupBy("user_id", gender_label("gender_id").alias("gender")).agg(F.count(F.lit(1)).alias("n_g"))
    lv = _count_by(t["Lives"], "user_id", "region_id", name="n_l")
    users = (g.join(lv, "user_id").join(ages, "user_id", "left")
             .select("user_id", "region_id", "gender", (F.col("n_g") * F.col("n_l")).alias("w"),
                     *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_b", "n_age", "s_age")], "min_age", "max_age"))
    p = _phrase_counts(phrases)
    wanted = broadcast_if_small(phrases.where(F.col("text").isNotNull()).select(F.col("text").alias("matched_text")).distinct())
    own = F.col("text") == F.col("matched_text")
    facts = F.when(own, F.col("n_m") * F.col("n_r") * F.col("w")).otherwise(0)
    per_text = (_matched_texts(t).join(wanted, "matched_text", "left_semi").join(users, "user_id")
                .groupBy("matched_text", "text", "region_id", "gender")
                .agg(F.sum(F.col("n_m") * F.col("n_t") * F.col("n_r") * F.col("w")).alias("request_count"),
                     F.sum(facts * F.col("n_b")).alias("n_own"), F.sum(facts * F.col("n_age")).alias("ages"),
                     F.sum(facts * F.col("s_age")).alias("age_sum"),
                     F.min(F.when(own, F.col("min_age"))).alias("min_age"),
                     F.max(F.when(own, F.col("max_age"))).alias("max_age")))
    return (per_text.join(p.withColumnRenamed("text", "matched_text"), "matched_text")
            .groupBy("trend_id", "region_id", "gender", "text")
            .agg(*[F.sum(F.col(c) * F.col("n_p")).alias(c) for c in TOTAL_SUMS],
                 F.min("min_age").alias("min_age"), F.max("max_age").alias("max_age")))


def _user_ages(t: Tables, as_of: dt.date) -> DataFrame:
    """Per user: User_Birthdate rows, those with an age, and the sum and extremes of the ages."""
    return (t["User_Birthdate"].select("user_id", age_years("birthdate", as_of).alias("age"))
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_b"), F.count("age").alias("n_age"),
                 F.sum("age").alias("s_age"), F.min("age").alias("min_age"), F.max("age").alias("max_age")))


def user_region_weights(t: Tables, as_of: dt.date) -> DataFrame:
    """Per ``(user_id, region_id)``: how the user side multiplies a trend fact.

    ``w`` is (User_Gender rows) x (Lives rows for the region); ``rows`` is
    ``w`` x (User_Birthdate rows); ``ages``/``age_sum`` count and sum the
    non-null ages the same way; ``min_age``/``max_age`` are the extremes.
    """
    b = _user_ages(t, as_of)
    g = _count_by(t["User_Gender"], "user_id", name="n_g")
    lv = _count_by(t["Lives"], "user_id", "region_id", name="n_l")
    w = F.col("n_g") * F.col("n_l")
    return (b.join(g, "user_id").join(lv, "user_id")
            .select("user_id", "region_id",
                    (w * F.col("n_b")).alias("rows"),
                    (w * F.col("n_age")).alias("ages"),
                    (w * F.col("s_age")).alias("age_sum"),
                    "min_age", "max_age"))


def _name_counts(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.groupBy(key, F.col("name").alias(alias)).agg(F.count(F.lit(1)).alias(f"n_{alias}"))


def trends_aggregate(t: Tables, as_of: dt.date, phrases: DataFrame | None = None,
                     totals: DataFrame | None = None) -> DataFrame:
    """Per ``(trend_id, trend_name, region_id, region)``: request count and age range.

    ``request_count`` counts trend fact rows; ages are ``age_years`` at
    ``as_of``; ``avg_age`` is the mean over fact rows with an age (per request,
    not per user) rounded half away from zero.  Exactly the aggregate of
    ``trend_facts``, computed from counts.

    With ``phrases`` -- the list Contains was resolved from against
    Request_Text -- the tie is never built: requests are counted per text and
    user, joined to the user side and collapsed to ``(text, region)`` before
    the small phrase table expands texts to trends.  Phrases shared by many
    trends then multiply a table of texts and regions instead of the requests.
    ``totals`` are stored ``search_totals`` to take instead of the requests.
    """
    per_pair = trend_region_totals(t, as_of, phrases, totals)
    tn = broadcast_if_small(_name_counts(t["Trend_Name"], "trend_id", "trend_name"))
    rn = broadcast_if_small(_name_counts(t["Region_Name"], "region_id", "region"))
    mult = F.col("n_trend_name") * F.col("n_region")
    return (per_pair.join(rn, "region_id").join(tn, "trend_id")
            .select("trend_id", "trend_name",
                    (F.col("rows") * mult).alias("request_count"),
                    F.col("min_age").cast("int").alias("min_age"),
                    round_half_up(F.when(F.col("ages") > 0, F.col("age_sum") / F.col("ages"))).alias("avg_age"),
                    F.col("max_age").cast("int").alias("max_age"),
                    "region_id", "region"))


def trend_age_means(t: Tables, as_of: dt.date, phrases: DataFrame | None = None) -> DataFrame:
    """Per trend: the mean age over its trend fact rows, raw and rounded half up."""
    per_pair = trend_region_totals(t, as_of, phrases)
    tn = broadcast_if_small(_count_by(t["Trend_Name"], "trend_id", name="n_tn"))
    rn = broadcast_if_small(_count_by(t["Region_Name"], "region_id", name="n_rn"))
    mult = F.col("n_tn") * F.col("n_rn")
    per = (per_pair.join(rn, "region_id").join(tn, "trend_id")
           .groupBy("trend_id")
           .agg(F.sum(F.col("ages") * mult).alias("ages"), F.sum(F.col("age_sum") * mult).alias("age_sum")))
    raw = F.when(F.col("ages") > 0, F.col("age_sum") / F.col("ages"))
    return per.select("trend_id", raw.alias("raw_avg"), round_half_up(raw).alias("avg_age"))


def trend_region_totals(t: Tables, as_of: dt.date, phrases: DataFrame | None = None,
                        totals: DataFrame | None = None) -> DataFrame:
    """Per ``(trend_id, region_id)`` before names: fact rows, aged rows, age sum, extremes.

    Region ids without a Region_Name row are still present here.  With
    ``phrases`` the counts per ``(text, user)`` meet the user side and the
    broadcast phrase table in one stage, whose partial aggregate collapses the
    expansion to trends before anything is shuffled.  ``totals`` as in ``trends_aggregate``.
    """
    if totals is not None:
        return (totals.where("n_own > 0").groupBy("trend_id", "region_id")
                .agg(F.sum("n_own").alias("rows"), F.sum("ages").alias("ages"), F.sum("age_sum").alias("age_sum"),
                     F.min("min_age").alias("min_age"), F.max("max_age").alias("max_age")))
    uw = user_region_weights(t, as_of)
    if phrases is None:
        per_key, mult = trend_user_counts(t), F.col("n")
        joined = per_key.join(uw, "user_id")
    else:
        joined = text_user_counts(t).join(uw, "user_id").join(_phrase_counts(phrases), "text")
        mult = F.col("n") * F.col("n_p")
    return (joined.groupBy("trend_id", "region_id")
            .agg(F.sum(mult * F.col("rows")).alias("rows"),
                 F.sum(mult * F.col("ages")).alias("ages"),
                 F.sum(mult * F.col("age_sum")).alias("age_sum"),
                 F.min("min_age").alias("min_age"), F.max("max_age").alias("max_age")))


def _request_fact_counts(t: Tables, phrases: DataFrame | None, gender: Column, gender_name: str,
                         keys: list[str]) -> DataFrame:
    """Request fact rows counted by ``keys``, the user's gender given by ``gender``."""
    g = t["User_Gender"].groupBy("user_id", gender.alias(gender_name)).agg(F.count(F.lit(1)).alias("n_g"))
    lv = _count_by(t["Lives"], "user_id", "region_id", name="n_l")
    user_side = g.join(lv, "user_id").select("user_id", gender_name, "region_id",
                                              (F.col("n_g") * F.col("n_l")).alias("w"))
    if phrases is None:
        joined = trend_text_user_counts(t).join(user_side, "user_id")
        mult = F.col("n") * F.col("w")
    else:
        p = _phrase_counts(phrases).withColumnRenamed("text", "matched_text")
        joined = matched_text_user_counts(t).join(user_side, "user_id").join(p, "matched_text")
        mult = F.col("n") * F.col("w") * F.col("n_p")
    return (joined.groupBy(*keys)
            .agg(F.sum(mult).alias("request_count")))


def requests_aggregate(t: Tables, phrases: DataFrame | None = None) -> DataFrame:
    """Request fact rows counted by ``(text, gender_id, region_id, trend_id)``.

    A null ``gender_id`` forms its own group.  Exactly the aggregate of
    ``request_facts``, computed from counts; ``phrases`` as in
    ``trends_aggregate``.
    """
    counted = _request_fact_counts(t, phrases, F.col("gender_id"), "gender_id",
                                   ["text", "gender_id", "region_id", "trend_id"])
    return counted.select(F.col("text").alias("request_text"), "request_count", "gender_id", "region_id",
                          "trend_id")


def labelled_keyword_counts(t: Tables, phrases: DataFrame | None = None, totals: DataFrame | None = None) -> DataFrame:
    """Request fact rows per trend, region, gender label and text.

    The same counts as ``requests_aggregate`` summed over the codes of one
    label, computed in one pass instead of two; ``totals`` as in ``trends_aggregate``.
    """
    if totals is not None:
        return totals.select("trend_id", "region_id", "gender", F.col("text").alias("request_text"), "request_count")
    counted = _request_fact_counts(t, phrases, gender_label("gender_id"), "gender",
                                   ["trend_id", "region_id", "gender", "text"])
    return counted.select("trend_id", "region_id", "gender", F.col("text").alias("request_text"),
                          "request_count")
