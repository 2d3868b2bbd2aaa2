"""Derived trip fields: duration, time per distance unit, fare per distance unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def driving_time(pickup: Column, dropoff: Column) -> Column:
    """Whole seconds from pickup to dropoff, each cut to the second; negative when reversed."""
    return (F.unix_seconds(dropoff) - F.unix_seconds(pickup)).cast("bigint")


def per_distance(value: Column, distance: Column) -> Column:
    """``value / distance`` as a double, NULL at zero distance, whatever the ANSI setting."""
    return F.try_divide(value.cast("double"), distance.cast("double"))


def enrich(
    trips: DataFrame,
    pickup: str = "tpep_pickup_datetime",
    dropoff: str = "tpep_dropoff_datetime",
    distance: str = "trip_distance",
    fare: str = "fare_amount",
) -> DataFrame:
    """Add ``driving_time``, ``driving_time_per_km`` and ``fare_per_km``; no unit conversion."""
    dt = driving_time(F.col(pickup), F.col(dropoff))
    return trips.select(
        "*",
        dt.alias("driving_time"),
        per_distance(dt, F.col(distance)).alias("driving_time_per_km"),
        per_distance(F.col(fare), F.col(distance)).alias("fare_per_km"),
    )
