"""Error rates followed live: an alert per bad hour, and one incident per unbroken run of them.

Each micro-batch stores its counts per tenant and arrival hour. Once an hour is ``SETTLE`` past, its
counts are taken as final and it is decided: a share of failed messages above the threshold is an
alert, the first alert of a run opens an incident, and the first good or empty hour after it closes
it. Each such change is one event on the alert sink. A batch writes the events that earlier batches
have not written, so one that is run again after a failure repeats none.

Counts are sums per hour, so neither events nor reports depend on how many messages an hour has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxiflow.operators import metrics
from taxiflow.operators.trips import decode_messages, with_validity
from taxiflow.session import path_exists
from taxiflow.streaming import sinks
from taxiflow.streaming.pipeline import AppPaths

THRESHOLD = 0.05
HOUR = "1 hour"
SETTLE = "10 minutes"
COUNTS = "tenant_id string, hour_start timestamp, received long, errors long, last timestamp, batch long"
EVENTS = "event string, tenant_id string, hour_start timestamp, error_rate double, batch long"
ALERT_COLUMNS = ["tenant_id", "hour_start", "received", "errors", "error_rate"]


def _later(time: Column, by: str) -> Column:
    return time + F.expr(f"INTERVAL {by}")


def rated_hours(counts: DataFrame) -> DataFrame:
    """Counts of all batches added up per tenant and hour, with the error rate."""
    hours = counts.groupBy("tenant_id", "hour_start").agg(F.sum("received").alias("received"), F.sum("errors").alias("errors"))
    return hours.select("*", (F.col("errors") / F.col("received")).alias("error_rate"))


def incidents(alerts: DataFrame) -> DataFrame:
    """Longest unbroken runs of a tenant's alert hours; ``ends_at`` is the end of the last."""
    hours = F.floor(F.unix_seconds("hour_start") / 3600)
    run = hours - F.row_number().over(Window.partitionBy("tenant_id").orderBy("hour_start"))
    return alerts.withColumn("_run", run).groupBy("tenant_id", "_run").agg(
        F.min("hour_start").alias("opened_at"), _later(F.max("hour_start"), HOUR).alias("ends_at"), F.count("*").alias("alert_hours"),
        F.sum("received").alias("received"), F.sum("errors").alias("errors"), F.max("error_rate").alias("peak_error_rate"),
    ).drop("_run")


def events_until(hours: DataFrame, latest: Column, threshold: float) -> DataFrame:
    """Everything that is decided when ``latest`` is the latest arrival: alerts, openings and closings."""
    settled = hours.where(_later(_later(F.col("hour_start"), HOUR), SETTLE) <= latest)
    alerts = settled.where(F.col("error_rate") > threshold)
    runs = incidents(alerts)
    closed = runs.where(_later(_later(F.col("ends_at"), HOUR), SETTLE) <= latest)
    return (
        alerts.select(F.lit("alert").alias("event"), "tenant_id", "hour_start", "error_rate")
        .unionByName(runs.select(F.lit("opened").alias("event"), "tenant_id", F.col("opened_at").alias("hour_start"), F.lit(None).cast("double").alias("error_rate")))
        .unionByName(closed.select(F.lit("closed").alias("event"), "tenant_id", F.col("ends_at").alias("hour_start"), F.col("peak_error_rate").alias("error_rate")))
    )


def _on_outcomes(paths: AppPaths, threshold: float):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        per_hour = batch.groupBy("tenant_id", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
            F.count("*").alias("received"), F.count_if(~F.col("valid")).alias("errors"), F.max("timestamp").alias("last")
        )
        per_hour.write.mode("overwrite").parquet(f"{paths.sink('hours')}/batch={batch_id}")
        counts = read_counts(spark, paths).where(F.col("batch") <= batch_id)
        latest = F.lit(counts.agg(F.max("last")).first()[0])
        known = read_events(spark, paths).where(F.col("batch") < batch_id)
        new = events_until(rated_hours(counts), latest, threshold).join(known, ["event", "tenant_id", "hour_start"], "left_anti")
        new.write.mode("overwrite").parquet(f"{paths.sink('alerts')}/batch={batch_id}")

    return run


def start_error_watch(messages: DataFrame, paths: AppPaths, threshold: float = THRESHOLD, available_now: bool = True) -> StreamingQuery:
    """Follow the messages; events appear on the sink ``alerts``."""
    rows = metrics.outcomes(with_validity(decode_messages(messages, keep=("value",))))
    return sinks.to_batches(rows, _on_outcomes(paths, threshold), paths.checkpoint("incidents"), available_now=available_now)


def read_counts(spark: SparkSession, paths: AppPaths) -> DataFrame:
    return spark.read.schema(COUNTS).parquet(paths.sink("hours"))


def read_events(spark: SparkSession, paths: AppPaths) -> DataFrame:
    if not path_exists(spark, paths.sink("alerts")):
        return spark.createDataFrame([], EVENTS)
    return spark.read.schema(EVENTS).parquet(paths.sink("alerts"))


def read_alerts(spark: SparkSession, paths: AppPaths, threshold: float = THRESHOLD) -> DataFrame:
    """The alert hours by all counts so far, the running hour included."""
    return rated_hours(read_counts(spark, paths)).where(F.col("error_rate") > threshold).select(*ALERT_COLUMNS)


def read_incidents(spark: SparkSession, paths: AppPaths, threshold: float = THRESHOLD) -> DataFrame:
    """Every incident so far; ``closed_at`` is NULL while messages have not passed its last hour."""
    latest = F.lit(read_counts(spark, paths).agg(F.max("last")).first()[0])
    runs = incidents(read_alerts(spark, paths, threshold))
    return runs.select(
        "tenant_id", "opened_at", F.when(F.col("ends_at") <= latest, F.col("ends_at")).alias("closed_at"), "alert_hours", "received", "errors", "peak_error_rate"
    )
