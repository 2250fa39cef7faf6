"""Reports of the trends mart and its parts, over the raw search-trends tables.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.  The six
raw tables stand for one snapshot's datasets; the anchor model over them is
built lazily (``anchor_tables``), so each report reads only what it uses.
Ages are taken at ``AS_OF``, the snapshot's reference date, and load stamps
at ``LOAD_TS``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorage.functions import scalars as S
from anchorage.functions.scalars import GENDER_CODES, round_half_up
from anchorage.operators import facts, mart
from anchorage.operators.model import anchor_tables
from anchorage.operators.ordering import with_row_number
from anchorage.plans.jobs import build_trends_mart, load_warehouse
from anchorage.session import run_dir
from anchorage.sources.tables import load_search_tables, snapshot_datasets
from anchorage.sources.warehouse import Warehouse

AS_OF = dt.date(2024, 12, 15)
LOAD_TS = dt.datetime(2024, 12, 15, 12, 0, 0)
TOP_K = 5


def model(spark: SparkSession, data_dir: str, unknown: str = "null") -> dict[str, DataFrame]:
    """The anchor model of the raw tables, unknown codes stored as null."""
    return anchor_tables(snapshot_datasets(load_search_tables(spark, data_dir)), LOAD_TS, unknown=unknown)


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrase list Contains is resolved from: ``(trend_id, text)``."""
    return load_search_tables(spark, data_dir).phrases.select("trend_id", "text")


# -- joins ---------------------------------------------------------------------


def resolve_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (trend, request) pair whose phrase and request text are exactly equal."""
    t = load_search_tables(spark, data_dir)
    return facts.resolve_contains(t.phrases, t.requests.select("request_id", "text"))


def join_trend_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of the seven-table join behind the trends summary."""
    return facts.trend_facts(model(spark, data_dir))


def join_request_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of the five-table join behind the text counts."""
    return facts.request_facts(model(spark, data_dir))


# -- summaries -----------------------------------------------------------------


def trends_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request count and age range per trend and region names."""
    return facts.trends_aggregate(model(spark, data_dir), AS_OF, phrases(spark, data_dir))


def requests_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request fact rows counted by text, gender code, region and trend."""
    return facts.requests_aggregate(model(spark, data_dir), phrases(spark, data_dir))


def first_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trends-summary row per trend and region id."""
    return mart.first_per_group(trends_aggregate(spark, data_dir))


def filter_trend_region(spark: SparkSession, data_dir: str, trend_id: int = 10, region_id: int = 1) -> DataFrame:
    """The text counts of one trend and one region."""
    return mart.filter_trend_region(requests_aggregate(spark, data_dir), trend_id, region_id)


def gender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request counts per trend, region and gender label, before the top-k cut."""
    return mart.gender_totals(requests_aggregate(spark, data_dir))


def keyword_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request counts per trend, region, gender label and text."""
    return mart.keyword_totals(requests_aggregate(spark, data_dir))


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most requested texts per trend, region and gender label."""
    return mart.top_keywords(mart.keyword_totals(requests_aggregate(spark, data_dir)), TOP_K)


def gender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender label -> (total, popular texts) per trend and region, as a typed map."""
    return mart.gender_stats(requests_aggregate(spark, data_dir), TOP_K)


def gender_stats_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested gender statistics as the mart's indented JSON text."""
    from anchorage.functions.json_layout import pretty_gender_stats

    return gender_stats(spark, data_dir).select(
        "trend_id", "region_id", pretty_gender_stats("gender_stats").alias("gender_stats"))


def attach_gender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows with the compact JSON of their trend and region's gender statistics."""
    from anchorage.functions.json_layout import compact_json

    joined = mart.attach_gender_stats(*mart.mart_sides(model(spark, data_dir), AS_OF, TOP_K, phrases(spark, data_dir)))
    return joined.select("trend_id", "region_id", "trend_name", "region", "request_count", "min_age",
                         "avg_age", "max_age", compact_json("gender_stats").alias("gender_stats"))


def trends_mart_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart with ids and the gender statistics as a typed map plus compact JSON."""
    return mart.trends_mart_typed(model(spark, data_dir), AS_OF, TOP_K, phrases(spark, data_dir))


def trends_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship job: load the 16 anchor tables, then build and write the mart.

    Per trend and region: request count, min / rounded mean / max requester
    age, and the top five texts per gender as indented JSON.
    """
    wh = Warehouse(spark, run_dir(spark, "warehouse"))
    datasets = snapshot_datasets(load_search_tables(spark, data_dir))
    load_warehouse(datasets, wh, LOAD_TS, unknown="null")
    resolved_from = datasets["CONTAINS"].select(F.col("trendId").alias("trend_id"), "text")
    return build_trends_mart(wh, AS_OF, TOP_K, phrases=resolved_from)


def mart_gender_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows whose gender totals differ from their request count."""
    return mart.mart_gender_consistency(trends_mart_typed(spark, data_dir))


def ordered_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text counts in ascending gender code, then region order, with 1-based positions."""
    return with_row_number(requests_aggregate(spark, data_dir),
                           ["gender_id", "region_id", "trend_id", "request_text"])


# -- scalar reports ------------------------------------------------------------


def age_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's age at the reference date as calendar-year boundaries crossed."""
    users = load_search_tables(spark, data_dir).users
    return users.select("user_id", "birthdate", S.age_years("birthdate", AS_OF).alias("age"))


def round_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean requester age per trend over the trend facts, raw and rounded half up."""
    return facts.trend_age_means(model(spark, data_dir), AS_OF, phrases(spark, data_dir))


def encode_knot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender codes by exact dictionary lookup, off-dictionary values stored as null."""
    users = load_search_tables(spark, data_dir).users
    return users.select("user_id", S.encode_knot("gender", GENDER_CODES, unknown="null",
                                                 what="gender").alias("gender_id"))


def encode_knot_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender codes without the null option: an off-dictionary value fails the job."""
    users = load_search_tables(spark, data_dir).users
    return users.select("user_id", S.encode_knot("gender", GENDER_CODES, unknown="error",
                                                 what="gender").alias("gender_id"))


def gender_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender codes and labels: code 1 is male, anything else (null included) female."""
    coded = encode_knot(spark, data_dir)
    return coded.select("user_id", "gender_id", S.gender_label("gender_id").alias("gender"))


def trend_mart_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart's request count per trend and region as of each snapshot day."""
    from anchorage.operators.history import mart_counts_by_snapshot

    tables = load_search_tables(spark, data_dir)
    requests = tables.requests.select("request_id", "user_id", "text", "snapshot_date")
    return mart_counts_by_snapshot(requests, model(spark, data_dir), phrases(spark, data_dir), AS_OF)
