"""Batch window jobs over enriched trips: sliding, keyed and tumbling means, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxiflow.operators.windows import window_end_before, window_means
from taxiflow.plans.common import enriched


def sliding_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean time and fare per distance per tenant in 20-minute windows sliding by 5 minutes."""
    return window_means(enriched(spark, folder))


def keyed_sliding_averages(spark: SparkSession, folder: str) -> DataFrame:
    """The sliding means per tenant and pickup zone."""
    return window_means(enriched(spark, folder), keys=("tenant_id", "pulocationid"))


def tumbling_averages(spark: SparkSession, folder: str) -> DataFrame:
    """The means in fixed 20-minute windows per tenant."""
    return window_means(enriched(spark, folder), slide=None)


def trip_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip's time and fare estimated from the tenant's window that closed 10 minutes before pickup.

    An equi-join on (tenant, window end): the window table is an aggregate, at most one
    row per tenant and 5 minutes, so both sides shuffle on the same key and AQE may
    broadcast the windows when they prove small at run time.
    """
    trips = enriched(spark, folder)
    windows = window_means(trips).select(
        "tenant_id", "window_end", "avg_driving_time_per_km", "avg_fare_per_km"
    )
    keyed = trips.select(
        "tenant_id", "topic", "partition", "offset", "trip_distance",
        window_end_before(F.col("tpep_pickup_datetime"), 600, 300).alias("window_end"),
    )
    joined = keyed.join(windows, ["tenant_id", "window_end"], "left")
    return joined.select(
        "tenant_id", "topic", "partition", "offset", "window_end",
        (F.col("trip_distance") * F.col("avg_driving_time_per_km")).alias("estimated_driving_time"),
        (F.col("trip_distance") * F.col("avg_fare_per_km")).alias("estimated_fare"),
    )
