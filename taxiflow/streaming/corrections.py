"""Correct published window means once late trips are in.

The stream publishes each window once and leaves out trips that arrive after it closed. The message
history still holds them, so a closed window needs a correction exactly if the history counts more
trips in it than the stream did. Nothing here repeats the stream's own rule for late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from taxiflow.operators.windows import EVENT_TIME, MEASURES, WATERMARK_DELAY, window_means
from taxiflow.session import new_run_dir

MEANS = [f"avg_{m}" for m in MEASURES]


def window_corrections(published: DataFrame, trips: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """One row per closed window that late trips missed, with the published means and the right ones.

    ``published`` holds the stream's windows with their number of ``trips``. A window whose trips all
    came late was never published; its published means are NULL.
    """
    last = Observation()
    trips = trips.observe(last, F.unix_micros(F.max(EVENT_TIME) - F.expr(f"INTERVAL {delay}")).alias("closed"))
    whole = window_means(trips, count="all_trips")
    path = new_run_dir(trips.sparkSession, "all-windows")
    whole.write.parquet(path)  # the one pass over the history, which also finds its last trip
    whole = trips.sparkSession.read.schema(whole.schema).parquet(path)
    whole = whole.where(F.unix_micros("window_end") <= F.lit(last.get.get("closed")).cast("bigint"))
    before = published.select(
        "tenant_id", "window_start", "trips", *[F.col(f"avg_{m}").alias(f"published_{m}") for m in MEASURES]
    )
    late = F.col("all_trips") - F.coalesce("trips", F.lit(0))
    return whole.join(before, ["tenant_id", "window_start"], "left").where(late > 0).select(
        "tenant_id", "window_start", "window_end", late.alias("late_trips"), F.col("trips").isNotNull().alias("published"),
        *[f"published_{m}" for m in MEASURES], *MEANS,
    )
