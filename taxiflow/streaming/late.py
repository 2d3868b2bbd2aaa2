"""Report, per micro-batch, which late trips the watermark keeps out of which windows.

A windowed aggregation in append mode drops a trip from a window when the window's end
is at or before the watermark that batch uses for late rows. Since Spark 3.4 that is the
watermark of the previous batch, so a trip arriving in batch ``n`` is kept out of window
``w`` when ``w.end <= max(event time of batches before n - 1) - delay``.

The report runs beside the window branch as its own checkpointed query. Each micro-batch
records its greatest event time (one row per batch) and writes the dropped
(trip, window) pairs under its batch id with overwrite, so a replayed batch replaces its
earlier attempt. Reading the marks of earlier batches is one small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxiflow.operators.windows import EVENT_TIME, WATERMARK_DELAY, WINDOW_SIZE, WINDOW_SLIDE
from taxiflow.session import path_exists
from taxiflow.streaming import sinks
from taxiflow.streaming.pipeline import AppPaths, enriched_stream

LATE_COLUMNS = [
    "batch_id", "late_watermark", "tenant_id", "topic", "partition", "offset",
    "tpep_dropoff_datetime", "window_start", "window_end",
]


def _late_watermark(spark: SparkSession, marks: str, batch_id: int, delay: str):
    """The watermark batch ``batch_id`` uses for late rows, or None before there is one."""
    if not path_exists(spark, marks):
        return None
    row = (
        spark.read.parquet(marks)
        .where(F.col("batch") < batch_id - 1)
        .agg((F.max("max_event") - F.expr(f"INTERVAL {delay}")).alias("wm"))
        .first()
    )
    return row.wm


def _report_batch(paths: AppPaths, delay: str, size: str, slide: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marks = paths.sink("late_marks")
        watermark = _late_watermark(spark, marks, batch_id, delay)
        trips = batch.select("tenant_id", "topic", "partition", "offset", EVENT_TIME).persist()  # decoded once for both writes
        try:
            if watermark is not None:
                windows = trips.where(F.col(EVENT_TIME).isNotNull()).select("*", F.window(EVENT_TIME, size, slide).alias("w"))
                dropped = windows.where(F.col("w.end") <= F.lit(watermark)).select(
                    F.lit(batch_id).cast("bigint").alias("batch_id"),
                    F.lit(watermark).alias("late_watermark"),
                    "tenant_id", "topic", "partition", "offset", EVENT_TIME,
                    F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"),
                )
                dropped.write.mode("overwrite").parquet(f"{paths.sink('late')}/batch={batch_id}")
            trips.agg(F.max(EVENT_TIME).alias("max_event")).where(F.col("max_event").isNotNull()).write.mode(
                "overwrite"
            ).parquet(f"{marks}/batch={batch_id}")
        finally:
            trips.unpersist()

    return run


def start_late_report(
    messages: DataFrame,
    paths: AppPaths,
    delay: str = WATERMARK_DELAY,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the report of (late trip, window) pairs the window branch drops."""
    return sinks.to_batches(enriched_stream(messages), _report_batch(paths, delay, size, slide), paths.checkpoint("late"), available_now=available_now)


def read_late_report(spark: SparkSession, paths: AppPaths) -> DataFrame:
    if not path_exists(spark, paths.sink("late")):
        schema = "batch_id bigint, late_watermark timestamp, tenant_id string, topic string, partition int, offset bigint, tpep_dropoff_datetime timestamp, window_start timestamp, window_end timestamp"
        return spark.createDataFrame([], schema)
    return spark.read.parquet(paths.sink("late")).select(*LATE_COLUMNS)
