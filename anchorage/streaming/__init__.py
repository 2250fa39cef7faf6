"""Reports kept current from a stream of request batches (Structured Streaming).

Request batches land as Parquet files in a folder; ``request_stream`` reads
them in arrival order.  Every query keeps its progress and state in a
checkpoint folder and writes each micro-batch under its batch id, replacing
that folder if the batch is replayed, so a query restarted after a stop
resumes from the last committed batch and counts no row twice.

* ``dedupe_requests_stream`` -- one row per request id, the first extraction;
  the rows passed so far are the record of the ids seen.
* ``hourly_trend_requests_stream`` -- pairs per trend and hour of request
  time; without a lateness bound every row counts, with one
  (``watermark``) windows close and later rows are dropped.
* ``trends_mart_stream`` -- the typed trends mart, brought up to date after
  each micro-batch by what the batch adds to its totals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from anchorage.operators.facts import TOTAL_SUMS, _phrase_counts
from anchorage.session import saved

REQUEST_SCHEMA = ("user_id bigint, request_id bigint, text string, request_date timestamp_ntz, "
                  "snapshot_date date, batch_no int")


def request_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The request batches landing in ``landing_dir``, oldest file first."""
    return (spark.readStream.schema(REQUEST_SCHEMA)
            .option("maxFilesPerTrigger", str(files_per_batch))
            .parquet(landing_dir))


def _write_batches(sink_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")
    return write


def _run(stream_writer, checkpoint_dir: str) -> StreamingQuery:
    query = stream_writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _latest_per_key(spark: SparkSession, sink_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The last written version of each key across all micro-batch folders."""
    try:
        changes = spark.read.parquet(sink_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (changes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .drop("_r", "batch_id"))


def _earlier_batches(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    """The rows written for the micro-batches before ``batch_id``, without their batch id."""
    try:
        written = spark.read.schema(f"{schema}, batch_id long").parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return written.where(F.col("batch_id") < batch_id).drop("batch_id")


def hourly_trend_requests_stream(stream: DataFrame, phrases: DataFrame, sink_dir: str, checkpoint_dir: str,
                                 watermark: str | None = None) -> DataFrame:
    """Run the hourly counts to the end of the available input; returns the final counts.

    Without ``watermark`` the aggregate keeps every window open and emits
    updates, so a late row still counts.  With ``watermark`` (e.g. ``'2 days'``)
    a window is emitted once, when event time has passed its end by the
    bound, and rows for an emitted window are dropped.
    """
    rows = stream.where(F.col("text").isNotNull() & F.col("request_date").isNotNull())
    if watermark:
        # Event-time watermarks need a zoned timestamp; the wall-clock value is
        # read in the session time zone and converted back on output.
        rows = rows.withColumn("request_date", F.col("request_date").cast("timestamp")) \
            .withWatermark("request_date", watermark)
    pairs = rows.select("text", "request_date").join(_phrase_counts(phrases), "text")
    counts = (pairs.groupBy("trend_id", F.window("request_date", "1 hour").alias("w"))
              .agg(F.sum("n_p").alias("requests"))
              .select("trend_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("w.end").cast("timestamp_ntz").alias("window_end"), "requests"))
    mode = "append" if watermark else "update"
    _run(counts.writeStream.outputMode(mode).foreachBatch(_write_batches(sink_dir)), checkpoint_dir)
    schema = "trend_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, requests bigint"
    return _latest_per_key(stream.sparkSession, sink_dir, ["trend_id", "window_start"], schema)


def trends_mart_stream(stream: DataFrame, totals_of: Callable[[DataFrame], DataFrame],
                       build_mart: Callable[[DataFrame], DataFrame], store_dir: str,
                       mart_dir: str, checkpoint_dir: str) -> DataFrame:
    """Keep a mart current: after each micro-batch, add the batch to its totals and rewrite it.

    ``totals_of`` maps requests to their ``facts.search_totals``, ``build_mart``
    such totals to the mart.  A batch adds the totals of its requests; if some of
    them came before, all rows of these ids count together, so their earlier
    totals are taken back.  Requests and totals are kept under their batch id
    (replayed batches overwrite themselves), so a restart resumes with neither
    lost nor doubled rows.  Late rows count like any other.
    """
    spark = stream.sparkSession
    requests_dir, totals_dir = store_dir + "/requests", store_dir + "/totals"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{requests_dir}/batch_id={batch_id}")
        new = spark.read.schema(REQUEST_SCHEMA).parquet(f"{requests_dir}/batch_id={batch_id}")
        earlier = _earlier_batches(spark, requests_dir, REQUEST_SCHEMA, batch_id)
        # The ids are looked up first: few come again, so few whole rows have to move.
        again = saved(earlier.select("request_id").join(new.select("request_id"), "request_id", "left_semi").distinct(), "ids")
        before = saved(earlier.join(again, "request_id", "left_semi"), "earlier-rows")
        # More rows of an id never undo a pair of request and user, so extremes stay.
        taken_back = totals_of(before).withColumns({c: -F.col(c) for c in TOTAL_SUMS})
        totals_of(new.unionByName(before)).unionByName(taken_back).write.mode("overwrite").parquet(
            f"{totals_dir}/batch_id={batch_id}")
        totals = (spark.read.parquet(totals_dir).groupBy("trend_id", "region_id", "gender", "text")
                  .agg(*[F.sum(c).alias(c) for c in TOTAL_SUMS], F.min("min_age").alias("min_age"),
                       F.max("max_age").alias("max_age")))
        build_mart(totals).write.mode("overwrite").parquet(mart_dir)

    _run(stream.writeStream.foreachBatch(refresh), checkpoint_dir)
    return spark.read.parquet(mart_dir)
