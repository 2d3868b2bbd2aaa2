"""Historical jobs over the stored trip table, one row per tenant and trip key.

The stored table is what the streaming table branch leaves behind: the latest message of
each trip key, by envelope timestamp, partition and offset. ``stored_trips`` computes the
same table directly from the message history in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxiflow.functions.trip_schema import ENRICHED_COLUMNS, TRIP_KEY
from taxiflow.operators import history as H
from taxiflow.operators.keyed import latest_per_key
from taxiflow.operators.windows import window_means
from taxiflow.plans.common import enriched
from taxiflow.session import new_run_dir
from taxiflow.sources import trip_store

STORED_KEY = ["tenant_id", *TRIP_KEY]
STORED_COLUMNS = ["tenant_id", *ENRICHED_COLUMNS]


def latest_trips(enriched_trips: DataFrame, columns: list[str] = STORED_COLUMNS) -> DataFrame:
    """The keyed trip table: per tenant and trip key, ``columns`` of the latest message's trip.

    Name only the columns needed: the others then stay out of the shuffle.
    """
    table = latest_per_key(enriched_trips, STORED_KEY, [c for c in columns if c not in STORED_KEY])
    return table.select(*STORED_KEY, *[c for c in columns if c not in STORED_KEY])


def stored_trips(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The trip key and ``columns`` of every stored trip."""
    return latest_trips(enriched(spark, folder), list(columns))


def hourly_peaks_valleys(spark: SparkSession, folder: str) -> DataFrame:
    """Each tenant's busiest and quietest pickup hour of every day."""
    return H.hourly_peaks_valleys(stored_trips(spark, folder))


def average_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips and their mean distance per tenant."""
    return H.average_distance(stored_trips(spark, folder, "trip_distance"))


def daily_average_fare(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fare per tenant and pickup day."""
    return H.average_fare(stored_trips(spark, folder, "fare_amount"), "day")


def monthly_average_fare(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fare per tenant and pickup month."""
    return H.average_fare(stored_trips(spark, folder, "fare_amount"), "month")


def seasonal_average_fare(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fare per tenant and season (seasons start December, March, June, September)."""
    return H.average_fare(stored_trips(spark, folder, "fare_amount"), "season")


def fare_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day change of each tenant's mean fare."""
    return H.fare_trend(H.average_fare(stored_trips(spark, folder, "fare_amount"), "day"))


def average_tip(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tip per tenant and payment type."""
    return H.average_tip(stored_trips(spark, folder, "payment_type", "tip_amount"))


def payment_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Each tenant's payment types ranked by use, with shares."""
    return H.payment_preferences(stored_trips(spark, folder, "payment_type"))


def distance_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per distance range per tenant, with the most popular range."""
    return H.histogram(stored_trips(spark, folder, "trip_distance"), "trip_distance")


def tip_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per tip range per tenant, with the most common range."""
    return H.histogram(stored_trips(spark, folder, "tip_amount"), "tip_amount")


def pace_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean time per distance per tenant and the speed it implies."""
    return H.pace_curve(stored_trips(spark, folder, "driving_time_per_km"))


def traffic_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean pace per tenant, pickup zone and hour of day."""
    return H.traffic_by_location(stored_trips(spark, folder, "pulocationid", "driving_time_per_km"))


def load_trips(spark: SparkSession, folder: str, start: str = "2031-02-01 00:00:00", end: str = "2031-02-15 00:00:00") -> DataFrame:
    """Stored trips with dropoff in ``[start, end)``, from a store partitioned by dropoff date.

    The store is filled from the message history first; the load then opens only the days of the period.
    """
    store = f"{new_run_dir(spark, 'history')}/trips"
    trip_store.append_versions(enriched(spark, folder), store)
    return latest_trips(trip_store.read_period(spark, store, start, end)).select(*STORED_COLUMNS)


def fare_trend_line(spark: SparkSession, folder: str, start: str = "2031-01-01 00:00:00", end: str = "2031-03-01 00:00:00") -> DataFrame:
    """Each tenant's fitted change of fares per day, beside the level of each weekday."""
    return H.fare_trend_line(H.period_filter(stored_trips(spark, folder, "fare_amount"), start, end, H.PICKUP), start)


def table_window_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding-window means recomputed from the stored table: each trip key counts once."""
    return window_means(stored_trips(spark, folder, "driving_time_per_km", "fare_per_km"))


def fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate fare quartiles per tenant over stored trips, with exact counts."""
    trips = stored_trips(spark, folder, "fare_amount")
    q = F.percentile_approx("fare_amount", [0.25, 0.5, 0.75], 1000)
    out = trips.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return out.select(
        "tenant_id", "trips", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25_fare", "p50_fare", "p75_fare"])]
    )
