"""Session-level helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their snapshots, warehouse tables and lineage cuts below it, so
    every executor can read what another one wrote.  The setting belongs to
    the cluster; this library never invents one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/anchorage/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and return a DataFrame over the written table.

    The result has no lineage: whatever reads it later, also after an executor
    was lost, starts from files every executor can reach.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Save the state of one iteration, so that a chain of joins does not grow the plan."""
    return saved(df, "state")


# Target size of one shuffle partition after adaptive coalescing.
PARTITION_BYTES = 128 * 1024 * 1024
# How much larger than the input the widest shuffle of the jobs gets (request
# rows expanded to trend pairs before they are counted).
SHUFFLE_EXPANSION = 4


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``cores`` cores.

    Shuffles start with enough partitions that none exceeds the target size
    even at the widest step; adaptive execution then coalesces small ones and
    splits skewed join partitions.  Scans read up to 256 MiB per split.
    """
    wanted = -(-input_bytes * SHUFFLE_EXPANSION // PARTITION_BYTES)
    partitions = max(2 * cores, wanted)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(2 * PARTITION_BYTES),
    }


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files below ``path``, from the file system's own summary."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def apply_scale_settings(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Apply ``scale_settings`` for the tables in ``data_dir``; returns what was set."""
    settings = scale_settings(input_bytes(spark, data_dir), spark.sparkContext.defaultParallelism)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
