"""The anchor-model warehouse: typed Parquet tables under one root folder.

Each table lives in ``<root>/<Table>/``.  Writes bind columns by name and cast
them to the declared types; ``append`` keeps earlier rows, ``overwrite``
replaces the table.  SQL runs over the tables registered as views, with
parameters bound by Spark rather than pasted into the text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorage.operators.anchor import ANCHOR_TABLES, COLUMN_TYPES, TABLE_ORDER


# Says in which folder a replaced table now lies; a replacement adds its rows in one write.
VERSIONS_TABLE = "Table_Versions"
# Tables written at once; each is its own Spark job.
REPLACE_THREADS = 8


class Warehouse:
    """A set of named Parquet tables below ``root``.

    A table lies in the folder of its name until ``replace_tables`` puts a new
    version beside it.  Versions are looked up when the object is made.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._folders = self._latest_folders()

    def path(self, name: str) -> str:
        return f"{self.root}/{self._folders.get(name, name)}"

    def _latest_folders(self) -> dict[str, str]:
        try:
            versions = self.spark.read.parquet(f"{self.root}/{VERSIONS_TABLE}")
        except AnalysisException:
            return {}
        return {r["table_name"]: r["folder"] for r in versions.groupBy("table_name")
                .agg(F.max_by("folder", "version").alias("folder")).collect()}

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables at once, also by what was computed from them.

        All new versions are written beside the old ones first; then one small
        write makes them current together.  A run stopped before that leaves the
        old tables in use, and no stored row is lost at any point.  The earlier
        folders stay until somebody removes them.
        """
        def write(name: str, df: DataFrame) -> None:
            self.conform(name, df).write.parquet(f"{self.root}/{folders[name]}")

        run = uuid.uuid4().hex[:12]
        folders = {name: f"{name}-{run}" for name in tables}
        with ThreadPoolExecutor(max_workers=REPLACE_THREADS) as pool:
            for done in [pool.submit(write, name, df) for name, df in tables.items()]:
                done.result()
        rows = self.spark.createDataFrame(list(folders.items()), "table_name string, folder string")
        (rows.coalesce(1).withColumn("version", F.unix_micros(F.current_timestamp()))
         .write.mode("append").parquet(f"{self.root}/{VERSIONS_TABLE}"))
        self._folders |= folders

    # -- schema -------------------------------------------------------------

    @staticmethod
    def columns_of(name: str, df: DataFrame | None = None) -> list[str]:
        spec = ANCHOR_TABLES.get(name)
        if spec is not None:
            return list(spec.output_columns)
        if df is None:
            raise KeyError(name)
        return list(df.columns)

    def conform(self, name: str, df: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
        """Select the table's columns by name, in table order, cast to their types."""
        cols = self.columns_of(name, df) + [c for c in extra if c not in self.columns_of(name, df)]
        missing = [c for c in cols if c not in df.columns]
        if missing:
            raise ValueError(f"table {name}: input lacks columns {missing}")
        return df.select(*[F.col(c).cast(COLUMN_TYPES[c]).alias(c) if c in COLUMN_TYPES else F.col(c)
                           for c in cols])

    # -- reads --------------------------------------------------------------

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as exc:
            raise FileNotFoundError(f"warehouse table {name} not found at {self.path(name)}") from exc

    def tables(self, names: Iterable[str] = TABLE_ORDER) -> dict[str, DataFrame]:
        return {n: self.read(n) for n in names}

    def row_counts(self, names: Iterable[str] = TABLE_ORDER) -> DataFrame:
        """``(table_name, row_count)`` for each table."""
        parts = [self.read(n).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(n).alias("table_name"), "row_count") for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def preview(self, name: str, limit: int = 10) -> DataFrame:
        """Up to ``limit`` rows of a table, for a look."""
        return self.read(name).limit(limit)

    # -- writes -------------------------------------------------------------

    def write(self, name: str, df: DataFrame, mode: str = "overwrite",
              partition_by: Iterable[str] = ()) -> None:
        """Write a table.  ``append`` binds by name and never touches earlier rows.

        An empty input in append mode writes nothing.  With ``partition_by``
        and ``overwrite``, only the partitions present in ``df`` are replaced.
        """
        if mode not in ("overwrite", "append"):
            raise ValueError("mode must be 'overwrite' or 'append'")
        partition_by = list(partition_by)
        data = self.conform(name, df, extra=partition_by)
        if mode == "append" and data.isEmpty():
            return
        writer = data.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(name))

    def write_partition(self, name: str, df: DataFrame, column: str, value: str) -> None:
        """Replace all rows of one partition by those of ``df``, which may be none."""
        data = self.conform(name, df, extra=[column]).drop(column)
        data.write.mode("overwrite").parquet(f"{self.path(name)}/{column}={value}")

    def append(self, name: str, df: DataFrame) -> None:
        self.write(name, df, mode="append")

    def write_all(self, tables: Mapping[str, DataFrame], mode: str = "overwrite") -> None:
        for name, df in tables.items():
            self.write(name, df, mode=mode)

    # -- SQL ----------------------------------------------------------------

    def register_views(self, names: Iterable[str] | None = None) -> None:
        """Register tables as temporary views under their names."""
        for n in (names if names is not None else self.present()):
            self.read(n).createOrReplaceTempView(n)

    def present(self) -> list[str]:
        return [n for n in TABLE_ORDER if self.exists(n)]

    def run_sql(self, text: str, args: Mapping[str, object] | None = None) -> DataFrame:
        """Run SQL over the registered tables; ``:name`` markers are bound from ``args``."""
        self.register_views()
        return self.spark.sql(text, args=dict(args or {}))

    def run_sql_file(self, file: str | Path, names: Iterable[str] | None = None,
                     args: Mapping[str, object] | None = None) -> DataFrame:
        """Run a stored SQL file and, if given, rename its result columns by position."""
        df = self.run_sql(Path(file).read_text(encoding="utf-8"), args)
        return df.toDF(*names) if names is not None else df
