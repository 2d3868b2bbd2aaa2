"""Hand entitled tenants' trips to an analytics service in batches and publish its results.

A trip may go to a service when its tenant holds a subscription to that service whose
half-open period covers the trip's arrival time. Entitlement reuses the per tenant and
service subscription arrays of ``services``; the join is by equality and the period rule
a higher-order filter, so trips are never regrouped to decide it.

Metered services take trips by call. Every admitted call takes the next ``n_rows`` trips of its
tenant in arrival order, so each service sees a trip at most once and no call gets more than its
subscription allows. The services in ``SERVICES`` are DataFrame functions over the trips of all
calls at once. A service outside Spark is a function over pandas frames (``call_service``): it
receives Arrow batches of bounded size, never a whole tenant. Each result row is published as a
JSON message on the tenant's result topic for the service.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxiflow.operators.keyed import ENVELOPE_ORDER
from taxiflow.operators.services import subscription_sets

ServiceFn = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def entitled_trips(trips: DataFrame, subscriptions: DataFrame, service: str) -> DataFrame:
    """Trips whose tenant's subscription to ``service`` covers their arrival time."""
    sets = subscription_sets(subscriptions.where(F.col("service") == F.lit(service))).drop("service")
    joined = trips.join(sets, "tenant_id", "inner")
    covered = F.exists(
        "_subs",
        lambda s: (s["valid_from"] <= F.col("timestamp")) & (s["valid_to"].isNull() | (F.col("timestamp") < s["valid_to"])),
    )
    return joined.where(covered).drop("_subs")


def call_service(trips: DataFrame, fn: ServiceFn, schema: str, columns: list[str]) -> DataFrame:
    """Run the service over the trips' Arrow batches; returns its result rows."""
    return trips.select(*columns).mapInPandas(fn, schema)


def publish_results(results: DataFrame, service: str) -> DataFrame:
    """One JSON message per result row on ``<tenant>.results.<service>``."""
    value_cols = [c for c in results.columns if c != "tenant_id"]
    return results.select(
        "tenant_id",
        F.concat(F.col("tenant_id"), F.lit(f".results.{service}")).alias("topic"),
        F.to_json(F.struct(*value_cols), {"ignoreNullFields": "false"}).alias("value"),
    )


FARE_REPORT_COLUMNS = ["tenant_id", "tpep_dropoff_datetime", "fare_amount", "trip_distance"]
FARE_REPORT_SCHEMA = "tenant_id string, trip_date date, trips long, fare_total double, distance_total double"


def fare_report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A sample service: per batch, trips, fare and distance totals per tenant and day."""
    for batch in batches:
        if batch.empty:
            continue
        day = pd.to_datetime(batch["tpep_dropoff_datetime"]).dt.date
        grouped = batch.assign(trip_date=day).groupby(["tenant_id", "trip_date"], dropna=False)
        out = grouped.agg(
            trips=("fare_amount", "size"), fare_total=("fare_amount", "sum"), distance_total=("trip_distance", "sum")
        ).reset_index()
        yield out[["tenant_id", "trip_date", "trips", "fare_total", "distance_total"]]


#: Trips and calls meet by block of this many trips.
BLOCK = 1000


def in_arrival_order(trips: DataFrame) -> DataFrame:
    """Number each tenant's trips from 0 by arrival: within its hour, plus the trips of earlier hours.

    Hours are counted first, so that only those few counts are added up per tenant, and a busy
    tenant's trips are numbered in as many tasks as it has hours.
    """
    hour = F.date_trunc("hour", "timestamp").alias("_hour")
    before = Window.partitionBy("tenant_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = trips.groupBy("tenant_id", hour).count().select("tenant_id", "_hour", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("tenant_id", "_hour").orderBy(*ENVELOPE_ORDER))
    numbered = trips.select("*", hour).withColumn("_within", within).join(hours, ["tenant_id", "_hour"])
    return numbered.withColumn("place", F.col("_before") + F.col("_within") - 1).drop("_hour", "_within", "_before")


def hand_over(trips: DataFrame, admitted: DataFrame) -> DataFrame:
    """The trips of each admitted call, with its ``service``, ``call_id`` and ``batch_id``."""
    so_far = F.sum("n_rows").over(Window.partitionBy("tenant_id", "service").orderBy("requested_at", "call_id"))
    calls = admitted.where("n_rows > 0").select("tenant_id", "service", "call_id", "batch_id", "n_rows", so_far.alias("_end")).withColumn("_start", F.col("_end") - F.col("n_rows"))
    calls = calls.drop("n_rows").withColumn("_block", F.explode(F.sequence(F.floor(F.col("_start") / BLOCK), F.floor((F.col("_end") - 1) / BLOCK))))
    placed = in_arrival_order(trips).withColumn("_block", F.floor(F.col("place") / BLOCK))
    return placed.join(calls, ["tenant_id", "_block"]).where("place >= _start AND place < _end").drop("_block", "_start", "_end")


def _fares(trips: DataFrame, call: list[str]) -> DataFrame:
    return trips.groupBy(*call, F.to_date("tpep_dropoff_datetime").alias("trip_date")).agg(
        F.count("*").alias("trips"), F.sum("fare_amount").alias("fare_total"), F.sum("trip_distance").alias("distance_total")
    )


def _demand(trips: DataFrame, call: list[str]) -> DataFrame:
    return trips.groupBy(*call, "pulocationid", F.hour("tpep_pickup_datetime").alias("hour")).agg(F.count("*").alias("pickups"))


def _routes(trips: DataFrame, call: list[str]) -> DataFrame:
    return trips.groupBy(*call, "pulocationid", "dolocationid").agg(F.count("*").alias("trips"), F.median("driving_time").alias("typical_driving_time"))


def _forecast(trips: DataFrame, call: list[str]) -> DataFrame:
    """Trips to expect per weekday: the mean of the call's days of that weekday."""
    days = trips.groupBy(*call, F.to_date("tpep_pickup_datetime").alias("_day")).count()
    return days.groupBy(*call, F.weekday("_day").alias("weekday")).agg(F.avg("count").alias("expected_trips"))


SERVICES: dict[str, Callable[[DataFrame, list[str]], DataFrame]] = {
    "fare_report": _fares, "demand_heatmap": _demand, "route_advisor": _routes, "trip_forecast": _forecast,
}


def serve(handed: DataFrame) -> DataFrame:
    """Run every service over the trips handed to it; one message per result row."""
    call, published = ["tenant_id", "call_id", "batch_id"], None
    for name, service in SERVICES.items():
        messages = publish_results(service(handed.where(F.col("service") == name), call), name)
        published = messages if published is None else published.unionByName(messages)
    return published
