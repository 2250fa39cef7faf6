"""The search-trends tables as stored in Parquet, and their snapshot view.

The raw tables use snake_case column names (``user_id``, ``reg_date``); the
snapshot datasets that the extract writes and the load reads use the graph's
property names (``userId``, ``regDate``).  ``snapshot_datasets`` maps one to
the other without touching any value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = ("geo_regions", "search_trends", "trend_phrases", "site_users", "user_regions", "search_requests")

# Snapshot dataset -> (raw table, {raw column: dataset column}) for the renamed columns;
# node datasets keep every other column under its raw name.
DATASET_SOURCES: dict[str, tuple[str, dict[str, str]]] = {
    "Region": ("geo_regions", {"region_id": "regionId"}),
    "User": ("site_users", {"user_id": "userId", "reg_date": "regDate"}),
    "Trend": ("search_trends", {"trend_id": "trendId"}),
    "LIVES_IN": ("user_regions", {"user_id": "userId", "region_id": "regionId"}),
    "CONTAINS": ("trend_phrases", {"trend_id": "trendId"}),
    "REQUESTED": ("search_requests", {"user_id": "userId", "request_id": "requestId",
                                      "request_date": "requestDate"}),
}

# Columns of the edge datasets, in file order.
EDGE_COLUMNS: dict[str, tuple[str, ...]] = {
    "LIVES_IN": ("userId", "regionId"),
    "CONTAINS": ("trendId", "text"),
    "REQUESTED": ("userId", "requestId", "text", "requestDate"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SearchTables:
    """The six raw tables of the search-trends graph."""

    regions: DataFrame
    trends: DataFrame
    phrases: DataFrame
    users: DataFrame
    user_regions: DataFrame
    requests: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "geo_regions": self.regions,
            "search_trends": self.trends,
            "trend_phrases": self.phrases,
            "site_users": self.users,
            "user_regions": self.user_regions,
            "search_requests": self.requests,
        }

    def replace(self, **changes: DataFrame) -> "SearchTables":
        fields = {k: getattr(self, k) for k in
                  ("regions", "trends", "phrases", "users", "user_regions", "requests")}
        fields.update(changes)
        return SearchTables(**fields)


def load_search_tables(spark: SparkSession, data_dir: str) -> SearchTables:
    """Read the six raw tables from ``data_dir``."""
    def r(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    return SearchTables(
        regions=r("geo_regions"),
        trends=r("search_trends"),
        phrases=r("trend_phrases"),
        users=r("site_users"),
        user_regions=r("user_regions"),
        requests=r("search_requests"),
    )


def snapshot_datasets(tables: SearchTables) -> dict[str, DataFrame]:
    """The six snapshot datasets over the raw tables, under the graph's names."""
    raw = tables.by_name()
    out: dict[str, DataFrame] = {}
    for dataset, (table, renames) in DATASET_SOURCES.items():
        df = raw[table]
        if dataset in EDGE_COLUMNS:
            back = {v: k for k, v in renames.items()}
            df = df.select(*[F.col(back.get(c, c)).alias(c) for c in EDGE_COLUMNS[dataset]])
        else:
            df = df.select(*[F.col(c).alias(renames.get(c, c)) for c in df.columns])
        out[dataset] = df
    return out
