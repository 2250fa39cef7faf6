"""What changed between two snapshots, row by row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.session import run_dir

# The column by which each dataset's changes are reported.
CHANGE_KEYS = {"Region": "regionId", "User": "userId", "Trend": "trendId", "LIVES_IN": "userId",
               "CONTAINS": "trendId", "REQUESTED": "requestId"}
# A row repeated more often than this is written out in several steps.
REPEAT_STEP = 10_000


def surplus_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that stand more often in one table than in the other, as often as they do so.

    ``side`` says where: ``old`` or ``new``.  Whole rows are compared, nulls being
    equal.  Copies are counted in a partial aggregate before anything moves.
    """
    columns = new.columns
    sides = (old.select(*columns, F.lit(-1).alias("_more"))
             .unionByName(new.select(*columns, F.lit(1).alias("_more"))))
    counted = sides.groupBy(columns).agg(F.sum("_more").alias("_more")).where(F.col("_more") != 0)
    left = F.abs("_more")
    steps = F.sequence(F.lit(0).cast("long"), left - 1, F.lit(REPEAT_STEP).cast("long"))
    repeats = F.array_repeat(F.lit(0), F.least(left - F.col("_step"), F.lit(REPEAT_STEP)).cast("int"))
    return (counted.withColumn("_step", F.explode(steps)).withColumn("_copy", F.explode(repeats))
            .select(*columns, F.when(F.col("_more") > 0, "new").otherwise("old").alias("side")))


def snapshot_changes(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """``dataset, id, added, removed, changed`` for every id with rows that only one snapshot has.

    The surplus rows of each dataset are written below the session's shared
    folder, old and new apart.  Rows of one id that left and others that came
    count as changed, as far as they match in number.
    """
    root = run_dir(next(iter(new.values())).sparkSession, "snapshot-changes")
    found = None
    for dataset, key in CHANGE_KEYS.items():
        surplus_rows(old[dataset], new[dataset]).write.partitionBy("side").parquet(f"{root}/{dataset}")
        rows = (new[dataset].sparkSession.read.schema(new[dataset].schema.add("side", "string"))
                .parquet(f"{root}/{dataset}"))
        counts = (rows.groupBy(F.lit(dataset).alias("dataset"), F.col(key).alias("id"))
                  .agg(F.count_if(F.col("side") == "new").alias("came"), F.count_if(F.col("side") == "old").alias("went")))
        found = counts if found is None else found.unionByName(counts)
    changed = F.least("came", "went")
    return found.select("dataset", "id", (F.col("came") - changed).alias("added"),
                        (F.col("went") - changed).alias("removed"), changed.alias("changed"))
