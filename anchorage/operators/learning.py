"""Models learned from search behaviour, as aggregations and joins.

* ``gender_from_texts``: multinomial naive Bayes over the words users search,
  trained on users with a dictionary gender and applied to the rest.
* ``forecast_daily``: per series, a least-squares line over the daily counts
  times a day-of-week factor, extended a number of days ahead.

Both are plain grouped sums, so they scale with the data like any report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anchorage.functions.scalars import GENDER_CODES
from anchorage.operators.joins import broadcast_if_small
from anchorage.session import saved


def word_counts(requests: DataFrame, key: str = "user_id") -> DataFrame:
    """``(key, word, n)``: lower-cased words of the search texts of each ``key``, counted.

    Texts are counted before they are split, so a text searched often is split once.
    """
    words = F.explode(F.split(F.lower(F.col("text")), r"[\s\p{Punct}]+"))
    return (requests.where(F.col("text").isNotNull()).groupBy(key, "text").agg(F.count(F.lit(1)).alias("n"))
            .select(key, words.alias("word"), "n").where(F.length("word") > 0)
            .groupBy(key, "word").agg(F.sum("n").alias("n")))


def train_word_model(words: DataFrame, labels: DataFrame, smoothing: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Naive-Bayes tables from users with a known ``label``.

    ``words`` are counted per user, or per label already.
    Returns ``(log_likelihoods(label, word, log_p), priors(label, log_prior, log_unseen))``
    with Laplace smoothing; ``log_unseen`` scores a word never seen with the label.
    """
    labelled = words if "label" in words.columns else words.join(labels.select("user_id", "label"), "user_id")
    per_word = saved(labelled.groupBy("label", "word").agg(F.sum("n").alias("n")), "label-words")
    vocab = per_word.select("word").distinct().count()
    per_label = per_word.groupBy("label").agg(F.sum("n").alias("total"))
    users = labels.groupBy("label").agg(F.count(F.lit(1)).alias("users"))
    all_users = labels.count()
    priors = per_label.join(users, "label").select(
        "label",
        F.log(F.col("users") / F.lit(all_users)).alias("log_prior"),
        F.log(F.lit(smoothing) / (F.col("total") + F.lit(smoothing * vocab))).alias("log_unseen"),
        "total")
    likelihoods = per_word.join(per_label, "label").select(
        "label", "word",
        (F.log(F.col("n") + F.lit(smoothing)) - F.log(F.col("total") + F.lit(smoothing * vocab))).alias("log_p"))
    return likelihoods, priors.drop("total")


def apply_word_model(words: DataFrame, likelihoods: DataFrame, priors: DataFrame,
                     labels: tuple[str, ...] = tuple(GENDER_CODES)) -> DataFrame:
    """``(user_id, label, probability)``: the most likely label of each user and its posterior.

    Score = log prior + sum over the user's words of ``n * log p(word | label)``,
    where a word never seen with the label scores ``log_unseen``: every word is
    first charged ``log_unseen`` and the seen ones add their gain over it.
    """
    pri = broadcast_if_small(priors)
    user_totals = words.groupBy("user_id").agg(F.sum("n").alias("n_all"))
    gains = (words.join(likelihoods, "word")
             .join(pri.select("label", "log_unseen"), "label")
             .groupBy("user_id", "label")
             .agg(F.sum(F.col("n") * (F.col("log_p") - F.col("log_unseen"))).alias("gain")))
    per_label = user_totals.select("user_id", "n_all",
                                   F.explode(F.array(*[F.lit(x) for x in labels])).alias("label"))
    scores = (per_label.join(pri, "label").join(gains, ["user_id", "label"], "left")
              .select("user_id", "label",
                      (F.col("log_prior") + F.col("n_all") * F.col("log_unseen")
                       + F.coalesce("gain", F.lit(0.0))).alias("score")))
    w = Window.partitionBy("user_id")
    best = (scores.withColumn("top", F.max("score").over(w))
            .withColumn("z", F.sum(F.exp(F.col("score") - F.col("top"))).over(w))
            .withColumn("pick", F.row_number().over(w.orderBy(F.col("score").desc(), F.col("label"))))
            .where(F.col("pick") == 1))
    return best.select("user_id", "label", (F.lit(1.0) / F.col("z")).alias("probability"))


def dictionary_labels(users: DataFrame) -> DataFrame:
    """``(user_id, label)`` for users whose gender is exactly a dictionary value (one label per user)."""
    known = users.where(F.col("gender").isin(*GENDER_CODES)).select("user_id", F.col("gender").alias("label"))
    return known.groupBy("user_id").agg(F.min("label").alias("label"))


def forecast_daily(daily: DataFrame, key: str, last_day: dt.date, horizon: int = 7,
                   history: int = 28, complete_until: dt.date | None = None) -> DataFrame:
    """Forecast ``count`` per ``key`` for the ``horizon`` days after ``last_day``.

    ``daily`` has ``key``, ``day`` and ``count``; days without a row count
    zero.  ``complete_until`` (default ``last_day``) is the last day whose
    counts are in; later ones are not read as falling demand.  Over the
    ``history`` days up to it, each series gets a least-squares
    line and a day-of-week factor (mean of that weekday over the overall
    mean); the forecast is the line's value times the factor, never negative.
    """
    complete_until = complete_until or last_day
    first_day = complete_until - dt.timedelta(days=history - 1)
    keys = daily.select(key).distinct()
    calendar = keys.select(key, F.explode(F.sequence(F.lit(first_day), F.lit(complete_until))).alias("day"))
    filled = (calendar.join(daily.select(key, "day", "count"), [key, "day"], "left")
              .select(key, "day", F.coalesce("count", F.lit(0)).cast("double").alias("y"),
                      F.datediff("day", F.lit(first_day)).cast("double").alias("x"),
                      F.dayofweek("day").alias("dow")))
    line = filled.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
    slope: Column = ((F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy"))
                     / (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")))
    line = line.select(key, slope.alias("slope"),
                       ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("intercept"),
                       (F.col("sy") / F.col("n")).alias("mean"))
    weekday = filled.groupBy(key, "dow").agg(F.avg("y").alias("dow_mean"))
    ahead = keys.select(key, F.explode(F.sequence(F.lit(last_day + dt.timedelta(days=1)),
                                                  F.lit(last_day + dt.timedelta(days=horizon)))).alias("day"))
    out = (ahead.withColumn("x", F.datediff("day", F.lit(first_day)).cast("double"))
           .withColumn("dow", F.dayofweek("day"))
           .join(line, key).join(weekday, [key, "dow"], "left"))
    factor = F.when(F.col("mean") > 0, F.coalesce("dow_mean", F.lit(0.0)) / F.col("mean")).otherwise(F.lit(0.0))
    value = F.greatest(F.lit(0.0), (F.col("intercept") + F.col("slope") * F.col("x")) * factor)
    return out.select(key, "day", value.alias("forecast"))
