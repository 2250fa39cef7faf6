"""The anchor model: specs, projection with renames, knot coding, load stamps.

An *anchor* holds an entity's key, an *attribute* the key and one value, a
*knotted attribute* the key and a code from a small dictionary, and a *tie*
links two anchors.  Every table ends with ``load_date``.  Each snapshot
dataset is split into its narrow tables by one spec-driven ``decompose``;
nothing is filtered or deduplicated, so every table has one row per input row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.functions.scalars import GENDER_CODES, STATUS_CODES, encode_knot, load_stamp, timestamp_literal

# Declared column types of the snapshot datasets (graph property names).
DATASET_TYPES: dict[str, dict[str, str]] = {
    "Region": {"regionId": "bigint", "name": "string"},
    "User": {"userId": "bigint", "username": "string", "birthdate": "date", "regDate": "date",
             "gender": "string"},
    "Trend": {"trendId": "bigint", "name": "string", "status": "string"},
    "LIVES_IN": {"userId": "bigint", "regionId": "bigint"},
    "CONTAINS": {"trendId": "bigint", "text": "string"},
    "REQUESTED": {"userId": "bigint", "requestId": "bigint", "text": "string",
                  "requestDate": "timestamp_ntz"},
}

# Declared types of the anchor-model columns.
COLUMN_TYPES: dict[str, str] = {
    "region_id": "bigint", "name": "string", "user_id": "bigint", "username": "string",
    "birthdate": "date", "reg_date": "date", "gender_id": "int", "trend_id": "bigint",
    "status_id": "int", "request_id": "bigint", "text": "string", "date": "timestamp_ntz",
    "load_date": "timestamp_ntz",
}

KNOTS: dict[str, dict[str, int]] = {"gender": GENDER_CODES, "status": STATUS_CODES}


@dataclass(frozen=True)
class AnchorTable:
    """One narrow table: which dataset columns it takes and how they are renamed."""

    name: str
    kind: str  # anchor | attribute | knotted | tie
    dataset: str
    columns: tuple[str, ...]
    renames: Mapping[str, str] = field(default_factory=dict)
    knot: str | None = None  # dataset column coded through KNOTS[knot]

    @property
    def output_columns(self) -> tuple[str, ...]:
        return tuple(self.renames.get(c, c) for c in self.columns) + ("load_date",)


# The 16 tables of the anchor model, their source columns and renames.
ANCHOR_MODEL: tuple[AnchorTable, ...] = (
    AnchorTable("Region", "anchor", "Region", ("regionId",), {"regionId": "region_id"}),
    AnchorTable("Region_Name", "attribute", "Region", ("regionId", "name"), {"regionId": "region_id"}),
    AnchorTable("User", "anchor", "User", ("userId",), {"userId": "user_id"}),
    AnchorTable("User_Username", "attribute", "User", ("userId", "username"), {"userId": "user_id"}),
    AnchorTable("User_Birthdate", "attribute", "User", ("userId", "birthdate"), {"userId": "user_id"}),
    AnchorTable("User_Regdate", "attribute", "User", ("userId", "regDate"),
                {"userId": "user_id", "regDate": "reg_date"}),
    AnchorTable("User_Gender", "knotted", "User", ("userId", "gender"),
                {"userId": "user_id", "gender": "gender_id"}, knot="gender"),
    AnchorTable("Trend", "anchor", "Trend", ("trendId",), {"trendId": "trend_id"}),
    AnchorTable("Trend_Name", "attribute", "Trend", ("trendId", "name"), {"trendId": "trend_id"}),
    AnchorTable("Trend_Status", "knotted", "Trend", ("trendId", "status"),
                {"trendId": "trend_id", "status": "status_id"}, knot="status"),
    AnchorTable("Request", "anchor", "REQUESTED", ("requestId",), {"requestId": "request_id"}),
    AnchorTable("Request_Text", "attribute", "REQUESTED", ("requestId", "text"), {"requestId": "request_id"}),
    AnchorTable("Request_Date", "attribute", "REQUESTED", ("requestId", "requestDate"),
                {"requestId": "request_id", "requestDate": "date"}),
    AnchorTable("Requested", "tie", "REQUESTED", ("userId", "requestId"),
                {"userId": "user_id", "requestId": "request_id"}),
    AnchorTable("Lives", "tie", "LIVES_IN", ("userId", "regionId"),
                {"userId": "user_id", "regionId": "region_id"}),
    AnchorTable("Contains", "tie", "CONTAINS", ("trendId", "request_id"), {"trendId": "trend_id"}),
)

ANCHOR_TABLES: dict[str, AnchorTable] = {t.name: t for t in ANCHOR_MODEL}
TABLE_ORDER: tuple[str, ...] = tuple(t.name for t in ANCHOR_MODEL)
REQUEST_TABLES: tuple[str, ...] = ("Request", "Request_Text", "Request_Date", "Requested")


def project_rename(df: DataFrame, columns: Iterable[str], renames: Mapping[str, str]) -> DataFrame:
    """Pick ``columns`` in order and rename those listed in ``renames``; others keep their names."""
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in columns])


def stamp_load_date(tables: Mapping[str, DataFrame] | Iterable[DataFrame],
                    load_ts: dt.datetime | str | None = None):
    """Add ``load_date`` -- the load time truncated to the second -- to each table.

    Every table stamped in one call gets the same value.  Takes a mapping or a
    sequence and returns the same shape.
    """
    stamp = timestamp_literal(load_stamp(load_ts))
    if isinstance(tables, Mapping):
        return {k: v.withColumn("load_date", stamp) for k, v in tables.items()}
    return [v.withColumn("load_date", stamp) for v in tables]


def typed_dataset(df: DataFrame, dataset: str) -> DataFrame:
    """Cast the declared columns of a snapshot dataset to their types, by name."""
    types = DATASET_TYPES[dataset]
    return df.select(*[F.col(c).cast(t).alias(c) if c in types else F.col(c) for c, t in
                       ((c, types.get(c)) for c in df.columns)])


def anchor_table(spec: AnchorTable, dataset: DataFrame, unknown: str = "error") -> DataFrame:
    """Build one narrow table from its dataset (without ``load_date``)."""
    cols = []
    for c in spec.columns:
        out = spec.renames.get(c, c)
        expr = F.col(c)
        if spec.knot is not None and c == spec.knot:
            expr = encode_knot(expr, KNOTS[spec.knot], unknown=unknown, what=spec.knot)
        cols.append(expr.cast(COLUMN_TYPES[out]).alias(out))
    return dataset.select(*cols)


def decompose(datasets: Mapping[str, DataFrame], load_ts: dt.datetime | str | None = None,
              unknown: str = "error", tables: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Split snapshot datasets into their anchor-model tables, stamped with ``load_date``.

    ``Contains`` is not produced here: it needs the request texts of the
    warehouse (see ``resolve_contains``).  ``unknown`` decides what an
    off-dictionary gender or status does: ``'error'`` fails, ``'null'`` stores null.
    """
    wanted = [t for t in (tables or TABLE_ORDER) if t != "Contains"]
    out = {}
    for name in wanted:
        spec = ANCHOR_TABLES[name]
        if spec.dataset in datasets:
            out[name] = anchor_table(spec, datasets[spec.dataset], unknown=unknown)
    return stamp_load_date(out, load_ts)


def tagged_union(tables: Mapping[str, DataFrame], columns: Iterable[str]) -> DataFrame:
    """Stack several narrow tables as one, tagged by ``table_name``; missing columns are null."""
    columns = list(columns)
    parts = []
    for name, df in tables.items():
        parts.append(df.select(
            F.lit(name).alias("table_name"),
            *[(F.col(c) if c in df.columns else F.lit(None).cast(COLUMN_TYPES.get(c, "string"))).alias(c)
              for c in columns],
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
