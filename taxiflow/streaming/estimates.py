"""Live estimates for trips under way, kept right when messages arrive late.

Every micro-batch adds its trips to the stored slots and estimates again the slots it touched. A
trip's estimate is thus there with its own batch, and the last one for a slot is what one run over
all messages gives. A batch that is run again after a failure replaces its earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxiflow.operators.estimates import ESTIMATES, ROWS, SLOT, estimate_slots, slot_rows
from taxiflow.streaming import sinks
from taxiflow.streaming.pipeline import AppPaths, enriched_stream

SLOTS_PER_DAY = 72


def _on_trips(paths: AppPaths):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark, slots = batch.sparkSession, paths.sink("slots")
        rows = slot_rows(batch).withColumn("day", F.floor(F.col("slot") / SLOTS_PER_DAY))
        rows.write.mode("overwrite").partitionBy("day").parquet(f"{slots}/batch={batch_id}")
        stored = spark.read.schema(f"{ROWS}, batch long, day long").parquet(slots).where(F.col("batch") <= batch_id)
        new = stored.where(F.col("batch") == batch_id)
        # Folder names, one per calendar day: only those days are read again.
        days = [r[0] for r in new.select("day").distinct().collect()]
        again = stored.where(F.col("day").isin(days)).drop("batch", "day").join(new.select(*SLOT).distinct(), SLOT, "left_semi")
        estimate_slots(again).write.mode("overwrite").parquet(f"{paths.sink('estimates')}/batch={batch_id}")

    return run


def start_estimates(messages: DataFrame, paths: AppPaths, available_now: bool = True) -> StreamingQuery:
    return sinks.to_batches(enriched_stream(messages), _on_trips(paths), paths.checkpoint("estimates"), available_now=available_now)


def read_estimates(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """The latest estimate of every trip: for each slot, those of the last batch that touched it."""
    every = spark.read.schema(f"{ESTIMATES}, batch long").parquet(paths.sink("estimates"))
    last = every.groupBy(*SLOT).agg(F.max("batch").alias("batch"))
    return every.join(last, [*SLOT, "batch"], "left_semi").drop("slot", "batch")
