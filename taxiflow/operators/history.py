"""Historical questions over stored trips: demand, fares, tips, payments, pace, traffic.

Each function takes the stored trip table (one row per tenant and trip key) and returns
a small aggregate. Grouping always includes the tenant, so partial aggregation keeps
every shuffle to one row per group and task; rankings then run over those aggregates,
never over trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_EDGES = (0.0, 1.0, 2.0, 5.0, 10.0, 20.0)
TENANT = "tenant_id"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def hourly_peaks_valleys(trips: DataFrame, tenant: str = TENANT, time_col: str = PICKUP) -> DataFrame:
    """Busiest and quietest hour of every tenant day; empty hours count 0; earlier hour wins ties.

    Hour counts are aggregated first; each day then gathers its at most 24 hour counts
    into a map, so no per-trip data is ever collected and no hour grid is joined.
    """
    counts = trips.groupBy(
        tenant, F.to_date(time_col).alias("pickup_date"), F.hour(time_col).alias("hour")
    ).agg(F.count(F.lit(1)).alias("trips"))
    days = counts.groupBy(tenant, "pickup_date").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "trips"))).alias("by_hour")
    )
    per_hour = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.coalesce(F.col("by_hour")[h], F.lit(0).cast("bigint")))
    hours = days.select(tenant, "pickup_date", per_hour.alias("per_hour"))
    peak, valley = F.array_max("per_hour"), F.array_min("per_hour")
    return hours.select(
        tenant,
        "pickup_date",
        (F.array_position("per_hour", peak) - 1).cast("int").alias("peak_hour"),
        peak.alias("peak_trips"),
        (F.array_position("per_hour", valley) - 1).cast("int").alias("valley_hour"),
        valley.alias("valley_trips"),
    )


def average_distance(trips: DataFrame, keys: tuple[str, ...] = (TENANT,)) -> DataFrame:
    """Trip count and mean distance per key, zero distances included."""
    return trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_distance").alias("avg_trip_distance")
    )


def period_start(ts: Column, grain: str) -> Column:
    """Start date of the day, month or season holding ``ts``.

    Seasons start in December, March, June and September: shifting a date one month
    forward puts each season inside one calendar quarter.
    """
    if grain == "day":
        return F.to_date(ts)
    if grain == "month":
        return F.trunc(ts, "month")
    if grain == "season":
        return F.add_months(F.trunc(F.add_months(F.to_date(ts), 1), "quarter"), -1)
    raise ValueError(f"unknown grain {grain!r}")


def average_fare(trips: DataFrame, grain: str = "day", tenant: str = TENANT, time_col: str = PICKUP) -> DataFrame:
    """Trip count and mean fare per tenant and period, refunds included."""
    return trips.groupBy(tenant, period_start(F.col(time_col), grain).alias("period_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare_amount")
    )


def fare_trend(fares: DataFrame, tenant: str = TENANT) -> DataFrame:
    """Each period's mean fare minus the tenant's previous period with trips."""
    w = Window.partitionBy(tenant).orderBy("period_start")
    return fares.select("*", (F.col("avg_fare_amount") - F.lag("avg_fare_amount").over(w)).alias("change"))


def average_tip(trips: DataFrame, keys: tuple[str, ...] = (TENANT, "payment_type")) -> DataFrame:
    """Trip count and mean tip per key, zeros included, NULL tips skipped."""
    return trips.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"), F.avg("tip_amount").alias("avg_tip_amount"))


def _rank_within(df: DataFrame, tenant: str, count_col: str = "trips") -> Column:
    return F.rank().over(Window.partitionBy(tenant).orderBy(F.desc(count_col))).cast("int")


def payment_preferences(trips: DataFrame, tenant: str = TENANT) -> DataFrame:
    """Trips per payment type with their share of the tenant's trips and a rank (ties share)."""
    counts = trips.groupBy(tenant, "payment_type").agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy(tenant))
    return counts.select(
        tenant,
        "payment_type",
        "trips",
        (F.col("trips") / total).alias("share"),
        _rank_within(counts, tenant).alias("rank"),
    )


def bucket_bounds(value: Column, edges: tuple[float, ...] = DEFAULT_EDGES) -> tuple[Column, Column]:
    """Lower and upper edge of the half-open range holding ``value``; open at both ends."""
    low = F.when(value < F.lit(edges[0]), F.lit(None).cast("double"))
    high = F.when(value < F.lit(edges[0]), F.lit(float(edges[0])))
    for lo, hi in zip(edges, edges[1:]):
        low = low.when(value < F.lit(hi), F.lit(float(lo)))
        high = high.when(value < F.lit(hi), F.lit(float(hi)))
    low = low.otherwise(F.lit(float(edges[-1])))
    high = high.otherwise(F.lit(None).cast("double"))
    return low, high


def histogram(trips: DataFrame, column: str, edges: tuple[float, ...] = DEFAULT_EDGES, tenant: str = TENANT) -> DataFrame:
    """Trips per tenant and range of ``column``, ranked, with the most popular flagged."""
    value = F.col(column)
    low, high = bucket_bounds(value, edges)
    counts = (
        trips.where(value.isNotNull())
        .groupBy(tenant, low.alias("bucket_low"), high.alias("bucket_high"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    ranked = counts.select("*", _rank_within(counts, tenant).alias("rank"))
    return ranked.select("*", (F.col("rank") == 1).alias("most_popular"))


def pace_curve(trips: DataFrame, grain: str = "hour", tenant: str = TENANT, time_col: str = DROPOFF) -> DataFrame:
    """Mean time per distance per tenant and period of dropoff, and the implied speed."""
    out = trips.groupBy(tenant, F.date_trunc(grain, time_col).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("driving_time_per_km").alias("avg_driving_time_per_km")
    )
    return out.select("*", F.try_divide(F.lit(3600.0), F.col("avg_driving_time_per_km")).alias("speed"))


def traffic_by_location(trips: DataFrame, tenant: str = TENANT, time_col: str = PICKUP) -> DataFrame:
    """Trips and mean time per distance per tenant, pickup zone and hour of day."""
    return trips.groupBy(tenant, "pulocationid", F.hour(time_col).cast("int").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("driving_time_per_km").alias("avg_driving_time_per_km")
    )


def period_filter(trips: DataFrame, start: str, end: str, time_col: str = DROPOFF) -> DataFrame:
    """Trips whose ``time_col`` lies in ``[start, end)``; prunes date partitions when stored so."""
    return trips.where((F.col(time_col) >= F.lit(start).cast("timestamp")) & (F.col(time_col) < F.lit(end).cast("timestamp")))


def fare_trend_line(trips: DataFrame, first_day: str, tenant: str = TENANT, time_col: str = PICKUP) -> DataFrame:
    """Least squares of ``fare_amount`` on the day, with one slope per tenant and a level per weekday.

    ``day`` counts from ``first_day``. Sums per tenant and weekday are enough for the fit, so trips
    are added up where they are read. Without a weekday that has trips on two dates, slope and levels are NULL.
    """
    day = F.datediff(F.to_date(time_col), F.to_date(F.lit(first_day)))
    rows = trips.select(tenant, (F.weekday(time_col) + 1).alias("weekday"), day.cast("double").alias("d"), F.col("fare_amount").alias("f"))
    sums = rows.groupBy(tenant, "weekday").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("d").alias("mean_d"), F.avg("f").alias("mean_f"),
        F.covar_pop("d", "f").alias("joint"), F.var_pop("d").alias("spread"), (F.max("d") > F.min("d")).alias("moves"),
    )
    every = Window.partitionBy(tenant)
    slope = F.when(F.max("moves").over(every), F.sum(F.col("trips") * F.col("joint")).over(every) / F.sum(F.col("trips") * F.col("spread")).over(every))
    return sums.withColumn("slope_per_day", slope).select(
        tenant, "weekday", "trips", (F.col("mean_f") - F.col("slope_per_day") * F.col("mean_d")).alias("weekday_fare"), "slope_per_day"
    )


def daily_summary(trips: DataFrame, tenant: str = TENANT, time_col: str = PICKUP) -> DataFrame:
    """One row per tenant and pickup day: trips, plain means, and the commonest hour, payment type and distance range.

    The lowest value wins ties. The range below the first edge has no lower bound, so it
    counts as the lowest and is reported as NULL.
    """
    low = F.coalesce(bucket_bounds(F.col("trip_distance"))[0], F.lit(float("-inf")))
    days = trips.groupBy(tenant, F.to_date(time_col).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.avg(c).alias(f"avg_{c}") for c in ("trip_distance", "fare_amount", "tip_amount")],
        F.mode(F.hour(time_col), True).alias("peak_hour"),
        F.mode("payment_type", True).alias("top_payment_type"),
        F.mode(F.when(F.col("trip_distance").isNotNull(), low), True).alias("_low"),
    )
    return days.withColumn("top_distance_low", F.when(F.col("_low") >= DEFAULT_EDGES[0], F.col("_low"))).drop("_low")
