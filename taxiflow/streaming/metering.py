"""Meter the message stream: one record per envelope, however often the broker delivers it.

A replayed envelope keeps its topic, partition and offset. These are remembered until the watermark on
arrival time passes them, so the state does not grow with the topic's history. A replay that comes
later than ``REPLAY_DELAY`` after the newest message is behind the watermark and dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxiflow.sources.messages import tenant_of_topic
from taxiflow.streaming import sinks
from taxiflow.streaming.pipeline import AppPaths

REPLAY_DELAY = "1 day"
METER_SCHEMA = "tenant_id string, topic string, partition int, offset bigint, timestamp timestamp, n_bytes int"


def start_meter(messages: DataFrame, paths: AppPaths, delay: str = REPLAY_DELAY, available_now: bool = True) -> StreamingQuery:
    """Write one meter record per envelope, by tenant."""
    sent = messages.select(
        tenant_of_topic(F.col("topic")).alias("tenant_id"), "topic", "partition", "offset", "timestamp", F.octet_length("value").alias("n_bytes")
    )
    once = sent.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    return sinks.to_parquet(once, paths.sink("meter"), paths.checkpoint("meter"), partition_by=("tenant_id",), available_now=available_now)


def daily_usage(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """Envelopes and payload bytes per tenant and UTC day of arrival."""
    meter = spark.read.schema(METER_SCHEMA).parquet(paths.sink("meter"))
    return meter.groupBy("tenant_id", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("messages"), F.sum("n_bytes").alias("message_bytes")
    )
