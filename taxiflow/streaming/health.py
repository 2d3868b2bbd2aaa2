"""Pipeline health measured on the running stream.

Each message is stamped on arrival (``arrived_at``, the start of its micro-batch) and,
when delivered, on completion (``completed_at``, the wall clock when the decoded trips go to
the sink); both stamps are stored with the trip. The
per-batch counts go to a metrics table, one folder per batch id, so a batch replayed
after a failure overwrites its own row set and is never counted twice; the same counts
are attached to the running query with ``DataFrame.observe`` for live monitoring.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxiflow.operators import metrics
from taxiflow.operators.trips import decode_messages, with_validity
from taxiflow.functions.enrich import enrich
from taxiflow.streaming import sinks
from taxiflow.streaming.pipeline import STORE_ORDER, STORED_COLUMNS, AppPaths

BATCH_COUNTS = [
    "received_events",
    "input_events",
    "input_event_bytes",
    "output_events",
    "deserialization_errors",
    "processing_errors",
    "processing_ms_sum",
]


def stamped_outcomes(messages: DataFrame) -> DataFrame:
    """One row per message: outcome flags, payload bytes, the trip fields and ``arrived_at``."""
    decoded = with_validity(decode_messages(messages, keep=("value",)))
    rows = enrich(decoded.drop("corrupt"))
    valid = F.col("reason").isNull()
    delivered = valid & F.coalesce(metrics.delivery_rule(), F.lit(False))
    return rows.select(
        "*",
        valid.alias("valid"),
        delivered.alias("delivered"),
        F.octet_length("value").alias("payload_bytes"),
        F.current_timestamp().alias("arrived_at"),
    )


def live_counts() -> list[F.Column]:
    """The outcome counts as aggregate expressions, for ``observe`` on the stream."""
    return metrics.outcome_counts()


def _batch_writer(paths: AppPaths):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*STORED_COLUMNS, *STORE_ORDER, "valid", "delivered", "payload_bytes", "arrived_at")
        # One file may hold the whole batch; dealt by envelope, no task holds or reads back more than its share.
        batch = batch.repartition("tenant_id", "partition", "offset")
        batch.persist()  # without the payloads, which are most of a message
        try:
            batch.count()  # decodes the batch; what is left is handing it over
            done = F.timestamp_micros(F.lit(time.time_ns() // 1000))
            delivered = batch.where(F.col("delivered")).select(*STORED_COLUMNS, *STORE_ORDER, "arrived_at", done.alias("completed_at"))
            delivered.write.mode("overwrite").parquet(f"{paths.sink('delivered')}/batch_id={batch_id}")
            per_tenant = batch.groupBy("tenant_id").agg(
                F.count(F.lit(1)).alias("received_events"),
                F.count_if("valid").alias("input_events"),
                F.coalesce(F.sum(F.when(F.col("valid"), F.col("payload_bytes"))), F.lit(0)).cast("bigint").alias("input_event_bytes"),
                F.count_if("delivered").alias("output_events"),
                F.count_if(~F.col("valid")).alias("deserialization_errors"),
                F.count_if(F.col("valid") & ~F.col("delivered")).alias("processing_errors"),
                F.sum(
                    F.when(F.col("delivered"), (F.unix_micros(done) - F.unix_micros("arrived_at")) / F.lit(1000.0))
                ).alias("processing_ms_sum"),
                F.max(F.when(F.col("delivered"), F.col("arrived_at"))).alias("arrived_at"),
            )
            per_tenant.withColumn("completed_at", done).write.mode("overwrite").parquet(
                f"{paths.sink('metrics')}/batch_id={batch_id}"
            )
        finally:
            batch.unpersist()

    return write


LIVE_METRICS = "stream_health"


def start_health(messages: DataFrame, paths: AppPaths, available_now: bool = True) -> StreamingQuery:
    """Deliver valid trips and record per-batch health counts.

    The live counts of each micro-batch appear in the query's progress under
    ``observedMetrics[LIVE_METRICS]`` (``query.lastProgress``).
    """
    stamped = stamped_outcomes(messages).observe(LIVE_METRICS, *live_counts())
    return sinks.to_batches(stamped, _batch_writer(paths), paths.checkpoint("health"), available_now=available_now)


def health_report(metrics_table: DataFrame) -> DataFrame:
    """Per tenant: counts summed over batches, mean processing time and success rate."""
    agg = metrics_table.groupBy("tenant_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in BATCH_COUNTS[:-1]],
        F.sum("processing_ms_sum").alias("processing_ms_sum"),
    )
    return agg.select(
        "tenant_id",
        "received_events",
        "input_events",
        "input_event_bytes",
        "output_events",
        "deserialization_errors",
        "processing_errors",
        F.try_divide(F.col("processing_ms_sum"), F.col("output_events").cast("double")).alias("avg_processing_ms"),
        F.try_divide(F.col("output_events").cast("double"), F.col("received_events").cast("double")).alias("success_rate"),
    )


def latency_report(metrics_table: DataFrame) -> DataFrame:
    """Per tenant: delivered messages and their mean and worst batch latency in milliseconds."""
    per_batch = metrics_table.select(
        "tenant_id",
        "output_events",
        "processing_ms_sum",
        F.try_divide(F.col("processing_ms_sum"), F.col("output_events").cast("double")).alias("batch_ms"),
    )
    return per_batch.groupBy("tenant_id").agg(
        F.sum("output_events").cast("bigint").alias("delivered"),
        F.try_divide(F.sum("processing_ms_sum"), F.sum("output_events").cast("double")).alias("avg_latency_ms"),
        F.max("batch_ms").alias("max_latency_ms"),
    )
