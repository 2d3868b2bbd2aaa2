"""Pipeline health: per-message outcomes and the counts built from them.

Each message has one outcome: a deserialization error (fails validation), a processing
error (valid, but fails the delivery rule) or delivered. All counts are filtered
aggregates over one row per message, so they combine map-side and can equally be
attached to a running stream with ``DataFrame.observe``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxiflow.functions.enrich import driving_time


def delivery_rule() -> Column:
    """A valid trip is delivered when its duration is not negative."""
    return F.col("driving_time") >= 0


def outcomes(decoded_with_reason: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per message: tenant, arrival time, payload bytes, valid and delivered flags."""
    valid = F.col("reason").isNull()
    dt = driving_time(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    return decoded_with_reason.select(
        "tenant_id",
        "timestamp",
        F.octet_length("value").alias("payload_bytes"),
        valid.alias("valid"),
        (valid & F.coalesce(dt >= 0, F.lit(False))).alias("delivered"),
        *extra,
    )


def outcome_counts() -> list[Column]:
    """received, input, deserialization errors, output and processing errors."""
    return [
        F.count(F.lit(1)).alias("received_events"),
        F.count_if(F.col("valid")).alias("input_events"),
        F.count_if(~F.col("valid")).alias("deserialization_errors"),
        F.count_if(F.col("delivered")).alias("output_events"),
        F.count_if(F.col("valid") & ~F.col("delivered")).alias("processing_errors"),
    ]


def hourly_metrics(rows: DataFrame) -> DataFrame:
    """Outcome counts per tenant and arrival hour."""
    return rows.groupBy("tenant_id", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(*outcome_counts())


def error_rate_alerts(rows: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Tenant hours whose share of messages failing validation is above ``threshold``."""
    per_hour = rows.groupBy("tenant_id", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("received"), F.count_if(~F.col("valid")).alias("errors")
    )
    rated = per_hour.select("*", (F.col("errors") / F.col("received")).alias("error_rate"))
    return rated.where(F.col("error_rate") > F.lit(threshold))


def health_report(rows: DataFrame) -> DataFrame:
    """Per tenant: the seven counts, input bytes, mean processing time and success rate.

    ``rows`` carries ``arrived_at`` and ``completed_at`` stamps for delivered messages.
    """
    agg = rows.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("received_events"),
        F.count_if(F.col("valid")).alias("input_events"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.col("payload_bytes"))), F.lit(0)).cast("bigint").alias("input_event_bytes"),
        F.count_if(F.col("delivered")).alias("output_events"),
        F.count_if(~F.col("valid")).alias("deserialization_errors"),
        F.count_if(F.col("valid") & ~F.col("delivered")).alias("processing_errors"),
        F.avg(
            F.when(F.col("delivered"), (F.unix_micros("completed_at") - F.unix_micros("arrived_at")) / F.lit(1000.0))
        ).alias("avg_processing_ms"),
    )
    return agg.select("*", F.try_divide(F.col("output_events"), F.col("received_events")).cast("double").alias("success_rate")).select(
        "tenant_id", "received_events", "input_events", "input_event_bytes", "output_events",
        "deserialization_errors", "processing_errors", "avg_processing_ms", "success_rate",
    )
