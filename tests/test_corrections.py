"""Corrected window means and metered messages, from streams that get their messages in pieces."""

from __future__ import annotations

import pytest
from conftest import envelopes, trip
from pyspark.sql import functions as F

from taxiflow.operators.trips import enriched_trips
from taxiflow.operators.windows import window_means
from taxiflow.plans import streams
from taxiflow.sources.messages import stream_messages
from taxiflow.streaming import metering, sinks
from taxiflow.streaming.pipeline import AppPaths


def ride(dropoff: str, fare: float = 5.0) -> dict:
    end = dropoff if len(dropoff) > 5 else f"2031-01-01T{dropoff}:00.000"
    return trip("2031-01-01T00:00:00.000", end, 2.0, fare)


def test_corrections_complete_the_published_windows(spark, tmp_path):
    pieces = [
        [ride("00:06"), ride("00:12", 8.0), ride("02:00"), ride("2084-01-01T00:00:00.000")],
        [ride("00:07", 90.0), ride("00:07", 90.0), ride("01:30"), ride("01:58", 7.0), ride("03:00")],
        [ride("05:00"), "{"],
    ]
    paths, folder = AppPaths(str(tmp_path / "app")), str(tmp_path / "in")
    for hour, payloads in enumerate(pieces):
        envelopes(spark, payloads, start=f"2031-01-02T0{hour}:00:00").coalesce(1).write.mode("append").parquet(folder)
        streams.publish_counted_windows(stream_messages(spark, folder), paths)
    history = spark.read.parquet(folder)
    found = streams.correct_windows(spark, history, paths).collect()

    late = {(f"{r.window_start:%H:%M}" if r.window_start.day == 1 else "before", r.late_trips, r.published) for r in found}
    assert {("00:00", 2, True), ("00:05", 2, True), ("01:15", 1, False), ("01:30", 1, False)} <= late
    assert all((r.published_fare_per_km is None) == (not r.published) for r in found)
    final = {r.window_start: r.avg_fare_per_km for r in spark.read.parquet(paths.sink("counted_windows")).collect()}
    final |= {r.window_start: r.avg_fare_per_km for r in found}
    whole = window_means(enriched_trips(history).where("tpep_dropoff_datetime < '2084-01-01'"))
    closed = whole.where(F.col("window_end") <= F.lit("2031-01-01 04:50:00").cast("timestamp")).collect()
    assert final == pytest.approx({r.window_start: r.avg_fare_per_km for r in closed})
    assert spark.read.parquet(paths.sink("corrected_results")).count() == len(found)


def test_replayed_envelopes_are_metered_once(spark, tmp_path):
    paths, folder = AppPaths(str(tmp_path / "app")), str(tmp_path / "in")
    first, second = envelopes(spark, ["a", "bb", "a"]), envelopes(spark, ["ccc"], topic="tenantB.taxi")
    for piece in (first.union(first.limit(1)), first.union(second), second.union(first)):
        piece.coalesce(1).write.mode("append").parquet(folder)
        sinks.run_all([metering.start_meter(stream_messages(spark, folder), paths)])
    got = {(r.tenant_id, str(r.day), r.messages, r.message_bytes) for r in metering.daily_usage(spark, paths).collect()}
    assert got == {("tenantA", "2031-01-01", 3, 4), ("tenantB", "2031-01-01", 1, 3)}


def test_the_history_is_read_once(spark, tmp_path):
    paths, folder = AppPaths(str(tmp_path / "app")), str(tmp_path / "in")
    envelopes(spark, [ride("00:06"), ride("02:00")]).coalesce(1).write.parquet(folder)
    streams.publish_counted_windows(stream_messages(spark, folder), paths)
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(offset):
        read.add(1)
        return True

    history = spark.read.parquet(folder).where(counted("offset"))
    assert streams.correct_windows(spark, history, paths).count() == 0
    assert read.value == 2
