"""A hand-checkable search-trends snapshot, in the raw-table layout.

All names and texts are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

SCHEMAS = {
    "geo_regions": "region_id bigint, name string, timezone string, population bigint",
    "search_trends": "trend_id bigint, name string, category string, status string, created_at timestamp_ntz",
    "trend_phrases": "trend_id bigint, text string",
    "site_users": ("user_id bigint, username string, locale string, birthdate date, reg_date date, gender string, "
                   "last_login timestamp_ntz"),
    "user_regions": "user_id bigint, region_id bigint",
    "search_requests": ("user_id bigint, request_id bigint, text string, request_date timestamp_ntz, "
                        "snapshot_date date, batch_no int"),
}

D = dt.date
T = dt.datetime


def golden_rows() -> dict[str, list[tuple]]:
    created = T(2024, 1, 1)
    requests = [
        (1, 1, "футбол"), (2, 2, "футбол"), (3, 3, "a"), (3, 4, "b"), (3, 5, "c"), (3, 6, "d"), (3, 7, "e"),
        (3, 8, "f"), (3, 9, "f"), (4, 10, "футбол"), (1, 11, "orphan"), (1, 12, "rain"), (1, 13, "rain"),
    ]
    return {
        "geo_regions": [(1, "Москва", "UTC+3", 1000), (2, "Kazan", "UTC+3", None), (3, "Omsk", "UTC+6", 5)],
        "search_trends": [(10, "Sport", "sport", "active", created), (20, "Weather", None, "inactive", created),
                          (30, "Unused", "misc", "active", created)],
        "trend_phrases": [(10, "футбол"), (10, "a"), (10, "b"), (10, "c"), (10, "d"), (10, "e"), (10, "f"),
                          (20, "футбол"), (20, "rain"), (30, "never")],
        "site_users": [(1, "u1", "ru", D(2000, 12, 31), D(2020, 1, 1), "Female", None),
                       (2, "u2", None, D(1999, 1, 1), D(2020, 2, 1), "Male", T(2024, 12, 1, 8)),
                       (3, "u3", "en", D(1980, 6, 15), D(2021, 3, 1), "Male", None),
                       (4, "u4", None, D(1990, 5, 5), D(2022, 4, 1), "Female", None)],
        "user_regions": [(1, 1), (2, 1), (3, 2)],
        "search_requests": [(u, r, x, T(2024, 12, 1, 10, r - 1), D(2024, 12, 2), 1) for u, r, x in requests],
    }


def write_tables(spark: SparkSession, root: str, rows: dict[str, list[tuple]] | None = None) -> str:
    rows = rows or golden_rows()
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.mode("overwrite") \
            .parquet(f"{root}/{name}.parquet")
    return root


EXPECTED_MART = {
    ("Sport", "Москва"): (2, 24, 25.0, 25,
                          '{"male":{"request_count":1,"popular_keys":{"футбол":1}},'
                          '"female":{"request_count":1,"popular_keys":{"футбол":1}}}'),
    ("Sport", "Kazan"): (7, 44, 44.0, 44,
                         '{"male":{"request_count":7,"popular_keys":{"f":2,"a":1,"b":1,"c":1,"d":1}}}'),
    ("Weather", "Москва"): (4, 24, 24.0, 25,
                            '{"male":{"request_count":1,"popular_keys":{"футбол":1}},'
                            '"female":{"request_count":3,"popular_keys":{"rain":2,"футбол":1}}}'),
}

WEATHER_MOSCOW_JSON = """{
  "male": {
    "request_count": 1,
    "popular_keys": {
      "футбол": 1
    }
  },
  "female": {
    "request_count": 3,
    "popular_keys": {
      "rain": 2,
      "футбол": 1
    }
  }
}"""
