"""Reports of the load: the anchor tables as written, appends, SQL over the warehouse.

Each report writes to a fresh warehouse folder below the session's shared
folder (``spark.checkpoint.dir``) and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorage.functions.scalars import load_stamp, timestamp_literal
from anchorage.operators.anchor import REQUEST_TABLES, TABLE_ORDER, decompose, tagged_union, typed_dataset
from anchorage.operators.reach import reach_by_period
from anchorage.plans import upkeep
from anchorage.plans.jobs import add_to_reach, build_trends_mart, load_request_day, load_warehouse as load_job
from anchorage.plans.quarantine import load_with_quarantine as quarantine_job
from anchorage.plans.reports import AS_OF, LOAD_TS, phrases
from anchorage.session import run_dir
from anchorage.sources.tables import load_search_tables, snapshot_datasets
from anchorage.sources.warehouse import Warehouse

SQL_DIR = Path(__file__).with_name("sql")
TRENDS_SUMMARY_SQL_FILE = SQL_DIR / "trends_summary.sql"
SUMMARY_NAMES = ("trend_id", "trend_name", "request_count", "min_age", "avg_age", "max_age",
                 "region_id", "region")


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, run_dir(spark, name))


def _datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return snapshot_datasets(load_search_tables(spark, data_dir))


def _load_some(spark: SparkSession, data_dir: str, names, dataset: str, unknown: str = "null"):
    wh = _warehouse(spark, "warehouse")
    ds = typed_dataset(_datasets(spark, data_dir)[dataset], dataset)
    tables = decompose({dataset: ds}, LOAD_TS, unknown=unknown, tables=names)
    for n in names:
        wh.write(n, tables[n])
    return wh


def load_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and Region_Name written from the region nodes, as one tagged set."""
    names = ("Region", "Region_Name")
    wh = _load_some(spark, data_dir, names, "Region")
    return tagged_union(wh.tables(names), ["region_id", "name", "load_date"])


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five user tables written from the user nodes, as one tagged set."""
    names = ("User", "User_Username", "User_Birthdate", "User_Regdate", "User_Gender")
    wh = _load_some(spark, data_dir, names, "User")
    return tagged_union(wh.tables(names),
                        ["user_id", "username", "birthdate", "reg_date", "gender_id", "load_date"])


def load_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three trend tables written from the trend nodes, as one tagged set."""
    names = ("Trend", "Trend_Name", "Trend_Status")
    wh = _load_some(spark, data_dir, names, "Trend")
    return tagged_union(wh.tables(names), ["trend_id", "name", "status_id", "load_date"])


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four request tables written from the REQUESTED edges, as one tagged set."""
    wh = _load_some(spark, data_dir, REQUEST_TABLES, "REQUESTED")
    return tagged_union(wh.tables(REQUEST_TABLES), ["request_id", "user_id", "text", "date", "load_date"])


def load_lives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tie Lives written from the LIVES_IN edges."""
    wh = _load_some(spark, data_dir, ("Lives",), "LIVES_IN")
    return wh.read("Lives")


def load_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tie Contains, resolved after the request tables against every Request_Text row."""
    from anchorage.operators.anchor import stamp_load_date
    from anchorage.operators.facts import resolve_contains

    wh = _load_some(spark, data_dir, REQUEST_TABLES, "REQUESTED")
    phrases = typed_dataset(_datasets(spark, data_dir)["CONTAINS"], "CONTAINS")
    contains = resolve_contains(phrases, wh.read("Request_Text"), trend_col="trendId")
    wh.write("Contains", stamp_load_date({"Contains": contains}, LOAD_TS)["Contains"])
    return wh.read("Contains")


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 16 anchor tables written from one snapshot; their row counts."""
    return load_job(_datasets(spark, data_dir), _warehouse(spark, "warehouse"), LOAD_TS, unknown="null")


def load_warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same snapshot loaded twice in append mode; row counts after the second load."""
    wh = _warehouse(spark, "warehouse")
    ds = _datasets(spark, data_dir)
    load_job(ds, wh, LOAD_TS, unknown="null", mode="append")
    return load_job(ds, wh, LOAD_TS, unknown="null", mode="append")


def load_snapshot_days(spark: SparkSession, data_dir: str, rerun: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Daily loads over the snapshot span, one day loaded twice as after a stop; final row counts.

    Node tables and Lives are loaded once from their whole tables; each day
    then adds that snapshot day's request batches and rebuilds the day's
    Contains, replacing the day's rows when it is loaded again.
    """
    wh = _warehouse(spark, "warehouse")
    tables = load_search_tables(spark, data_dir)
    ds = snapshot_datasets(tables)
    typed = {n: typed_dataset(df, n) for n, df in ds.items() if n != "REQUESTED"}
    base = decompose(typed, LOAD_TS, unknown="null")
    for name in TABLE_ORDER:
        if name in base:
            wh.write(name, base[name])
    days = sorted(r[0] for r in tables.requests.select("snapshot_date").distinct().collect())
    if rerun in days:
        days.insert(days.index(rerun) + 1, rerun)
    for day in days:
        day_rows = tables.requests.where(F.col("snapshot_date") == F.lit(day.isoformat()).cast("date"))
        day_ds = snapshot_datasets(tables.replace(requests=day_rows))
        load_request_day(day_ds, wh, day, LOAD_TS, unknown="null")
    return wh.row_counts()


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot loaded on two days in append mode, then cleared of repeated rows; rows before and after."""
    wh = _warehouse(spark, "warehouse")
    ds = _datasets(spark, data_dir)
    for day in (14, 15):
        load_job(ds, wh, dt.datetime(2024, 12, day, 12), unknown="null", mode="append")
    return upkeep.compact_warehouse(wh)


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users registered in 2015 stand for those who asked to be forgotten: erased, and the mart rebuilt without them."""
    wh = _warehouse(spark, "warehouse")
    load_job(_datasets(spark, data_dir), wh, LOAD_TS, unknown="null")
    listed = load_search_tables(spark, data_dir).users.where(F.year("reg_date") == 2015).select("user_id")
    changed = upkeep.erase_users(wh, listed)
    build_trends_mart(wh, AS_OF, phrases=phrases(spark, data_dir))
    return changed


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The good rows loaded, the bad ones put aside; how many of each id are bad, and why."""
    return quarantine_job(load_search_tables(spark, data_dir), _warehouse(spark, "warehouse"), LOAD_TS)


def trend_reach_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users a trend reached in 1, 7 and 28 days, from daily summaries to which the last snapshot is added by itself."""
    wh = _warehouse(spark, "warehouse")
    t = load_search_tables(spark, data_dir)
    newest = F.col("snapshot_date").eqNullSafe(t.requests.agg(F.max("snapshot_date")).scalar())
    add_to_reach(wh, t.phrases, t.requests.where(~newest))
    return reach_by_period(add_to_reach(wh, t.phrases, t.requests.where(newest)))


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lives appended twice (the second time with its columns in another order) and once empty."""
    wh = _warehouse(spark, "warehouse")
    lives = load_search_tables(spark, data_dir).user_regions
    first = lives.select("user_id", "region_id",
                         timestamp_literal(load_stamp("2024-12-15 12:00:00")).alias("load_date"))
    second = lives.select(timestamp_literal(load_stamp("2024-12-16 12:00:00")).alias("load_date"),
                          "region_id", "user_id")
    wh.append("Lives", first)
    wh.append("Lives", second)
    wh.append("Lives", first.limit(0))
    return wh.read("Lives")


def run_sql(spark: SparkSession, data_dir: str, text: str = "o'vera, \"tolmi\"") -> DataFrame:
    """Request ids whose text equals a bound parameter; the value never enters the SQL text."""
    load_search_tables(spark, data_dir).requests.createOrReplaceTempView("search_requests")
    return spark.sql("SELECT request_id FROM search_requests WHERE text = :text", args={"text": text})


def run_sql_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored trends-summary SQL file over the anchor tables, columns renamed by position."""
    from anchorage.plans.reports import model

    for name, df in model(spark, data_dir).items():
        df.createOrReplaceTempView(name)
    sql = TRENDS_SUMMARY_SQL_FILE.read_text(encoding="utf-8")
    return spark.sql(sql, args={"as_of": dt.date(2024, 12, 15)}).toDF(*SUMMARY_NAMES)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each input table, repeated and null-bearing rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in load_search_tables(spark, data_dir).by_name().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_table(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Up to ``limit`` rows of the requests table, for a look."""
    return load_search_tables(spark, data_dir).requests.limit(limit)
