"""Error-rate alerts on the message stream, each triggering an analysis of the stored trips.

The alert stream counts received and failed messages per tenant and arrival hour
(a watermarked tumbling window, append mode, so each hour is decided once, when it
closes). Every micro-batch of closed hours is handed to ``foreachBatch``: the hours
above the threshold become alerts, and for each alert the tenant's stored trips of that
day are summarised and stored beside it, under the batch id with overwrite.

The analysis aggregates the stored trips per tenant and day first and only then joins
the alerts, so the join has one row per tenant day on the trip side, whatever the trip
volume. Only trips of the alerting tenants' days are aggregated, and a batch without
alerts reads no trips.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxiflow.operators import metrics
from taxiflow.operators.trips import decode_messages, with_validity
from taxiflow.session import path_exists
from taxiflow.streaming import sinks
from taxiflow.streaming.pipeline import AppPaths

ALERT_THRESHOLD = 0.05
ALERT_DELAY = "10 minutes"
ANALYSIS_SCHEMA = (
    "tenant_id string, hour_start timestamp, received bigint, errors bigint, error_rate double, trip_date date, "
    "stored_trips bigint, avg_fare_amount double, avg_driving_time_per_km double, avg_fare_per_km double, "
    "negative_durations bigint"
)
ANALYSIS_COLUMNS = [field.split()[0] for field in ANALYSIS_SCHEMA.split(", ")]


def hourly_error_stream(messages: DataFrame, delay: str = ALERT_DELAY) -> DataFrame:
    """Received and failed messages per tenant and closed arrival hour."""
    rows = metrics.outcomes(with_validity(decode_messages(messages, keep=("value",))))
    hours = rows.withWatermark("timestamp", delay).groupBy("tenant_id", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("received"), F.count_if(~F.col("valid")).alias("errors")
    )
    return hours.select(
        "tenant_id", F.col("w.start").alias("hour_start"), "received", "errors",
        (F.col("errors") / F.col("received")).alias("error_rate"),
    )


def day_summary(trips: DataFrame) -> DataFrame:
    """Stored trips summarised per tenant and dropoff day."""
    return trips.groupBy("tenant_id", F.to_date("tpep_dropoff_datetime").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("stored_trips"),
        F.avg("fare_amount").alias("avg_fare_amount"),
        F.avg("driving_time_per_km").alias("avg_driving_time_per_km"),
        F.avg("fare_per_km").alias("avg_fare_per_km"),
        F.count_if(F.col("driving_time") < 0).alias("negative_durations"),
    )


def analyse(alerts: DataFrame, trips: DataFrame) -> DataFrame:
    """Each alert with the summary of its tenant's stored trips of the alert's day."""
    keyed = alerts.select("*", F.to_date("hour_start").alias("trip_date"))
    days = keyed.select(F.col("tenant_id").alias("_tenant"), F.col("trip_date").alias("_day")).distinct()
    on_day = (F.col("tenant_id") == F.col("_tenant")) & (F.to_date("tpep_dropoff_datetime") == F.col("_day"))
    summary = day_summary(trips.join(days, on_day, "left_semi"))
    return keyed.join(summary, ["tenant_id", "trip_date"], "left").select(*ANALYSIS_COLUMNS)


def _on_alerts(paths: AppPaths, trips: Callable[[], DataFrame], threshold: float):
    def run(batch: DataFrame, batch_id: int) -> None:
        alerts = batch.where(F.col("error_rate") > F.lit(threshold)).persist()
        try:
            if not alerts.isEmpty():
                analyse(alerts, trips()).write.mode("overwrite").parquet(f"{paths.sink('alert_analysis')}/batch={batch_id}")
        finally:
            alerts.unpersist()

    return run


def start_alert_analysis(
    messages: DataFrame,
    paths: AppPaths,
    trips: Callable[[], DataFrame],
    threshold: float = ALERT_THRESHOLD,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the alert stream; ``trips`` returns the current stored trip table when called."""
    return sinks.to_batches(
        hourly_error_stream(messages), _on_alerts(paths, trips, threshold), paths.checkpoint("alerts"), available_now=available_now
    )


def read_alert_analysis(spark, paths: AppPaths) -> DataFrame:
    """Every alert raised so far with its analysis; empty when none was."""
    if not path_exists(spark, paths.sink("alert_analysis")):
        return spark.createDataFrame([], ANALYSIS_SCHEMA)
    return spark.read.schema(ANALYSIS_SCHEMA).parquet(paths.sink("alert_analysis"))
