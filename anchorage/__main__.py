"""Run one report: ``python -m anchorage <report> <data_dir> [<output_dir>]``.

Without an output folder the first rows are printed; with one the result is
written there as Parquet.  Shuffle settings are sized from the input's size.
The session's ``spark.checkpoint.dir`` must name a folder every executor can
reach; jobs write their snapshots and warehouse tables below it.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from anchorage.plans.catalog import REPORTS
from anchorage.session import apply_scale_settings


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in REPORTS:
        print(__doc__)
        print("reports:", ", ".join(sorted(REPORTS)))
        return 2
    spark = SparkSession.builder.appName(f"anchorage {argv[0]}").getOrCreate()
    apply_scale_settings(spark, argv[1])
    df = REPORTS[argv[0]](spark, argv[1])
    if len(argv) > 2:
        df.write.mode("overwrite").parquet(argv[2])
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
