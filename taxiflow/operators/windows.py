"""Event-time window means: sliding, tumbling, keyed; batch or watermarked streams.

A trip counts in every window holding its event time; with a 20-minute window sliding
by 5 minutes that is four windows. ``F.window`` expands each row into its windows inside
the scan stage, the means are partially aggregated before the shuffle, and only one row
per (key, window) and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("driving_time_per_km", "fare_per_km")
EVENT_TIME = "tpep_dropoff_datetime"
WINDOW_SIZE = "20 minutes"
WINDOW_SLIDE = "5 minutes"
WATERMARK_DELAY = "10 minutes"


def window_means(
    trips: DataFrame,
    keys: tuple[str, ...] = ("tenant_id",),
    time_col: str = EVENT_TIME,
    size: str = WINDOW_SIZE,
    slide: str | None = WINDOW_SLIDE,
    measures: tuple[str, ...] = MEASURES,
    watermark: str | None = None,
    count: str | None = None,
) -> DataFrame:
    """Plain mean of each measure per key and window; NULLs skipped; repeats count.

    With ``watermark`` set, the event time is watermarked first, which a streaming
    aggregation in append mode needs to close windows. ``slide=None`` (or equal to
    ``size``) gives tumbling windows. ``count`` names an added column with the number of trips.
    """
    df = trips
    if watermark is not None:
        df = df.withWatermark(time_col, watermark)
    win = F.window(time_col, size, slide) if slide and slide != size else F.window(time_col, size)
    aggs = [F.avg(m).alias(f"avg_{m}") for m in measures]
    if count:
        aggs.append(F.count("*").alias(count))
    grouped = df.groupBy(*keys, win.alias("window")).agg(*aggs)
    return grouped.select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[f"avg_{m}" for m in measures],
        *([count] if count else []),
    )


def window_end_before(ts: Column, delay_seconds: int, slide_seconds: int) -> Column:
    """``ts - delay`` rounded down to a multiple of the slide since the epoch."""
    secs = F.unix_seconds(ts) - F.lit(delay_seconds)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(slide_seconds)))
