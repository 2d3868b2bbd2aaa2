"""Streaming jobs over small message tables: table layouts, tenant names, first messages, lifetime."""

from __future__ import annotations

import os
import threading
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from taxiflow.functions.trip_schema import ENVELOPE_SCHEMA
from taxiflow.plans import streams
from taxiflow.streaming.callbacks import _as_text
from taxiflow.streaming.pipeline import AppPaths, read_trip_table, run_app
from tests.conftest import envelopes, trip

TRIPS = [
    trip("2031-01-01T00:00:00", "2031-01-01T00:10:00", 2.0, 10.0),
    trip("2031-01-01T00:05:00", "2031-01-01T00:25:00", 4.0, 8.0),
    trip("2031-01-05T00:00:00", "2031-01-05T00:10:00", 2.0, 10.0),
]


def write_messages(spark, folder, messages, one_file: bool):
    table = os.path.join(folder, "trip_messages.parquet")
    if one_file:
        messages.toPandas().to_parquet(table, coerce_timestamps="us")
    else:
        messages.repartition(2).write.parquet(table)
    return str(folder)


@pytest.mark.parametrize("one_file", [True, False])
def test_streams_read_a_file_or_a_folder_and_keep_tenant_names(spark, tmp_path, one_file):
    folder = write_messages(spark, tmp_path, envelopes(spark, TRIPS, topic="0042.taxi"), one_file)
    trips = streams.stream_trip_table(spark, folder).collect()
    assert [r.tenant_id for r in trips] == ["0042"] * 3
    windows = streams.stream_window_averages(spark, folder).collect()
    assert windows and {r.tenant_id for r in windows} == {"0042"}


def test_empty_table_gives_empty_results(spark, tmp_path):
    folder = write_messages(spark, tmp_path, spark.createDataFrame([], ENVELOPE_SCHEMA), one_file=False)
    for job in (streams.stream_window_averages, streams.stream_trip_table, streams.window_result_messages, streams.alert_triggered_analysis):
        assert job(spark, folder).collect() == []


def test_first_message_of_a_trip_counts_even_when_read_last(spark, tmp_path):
    late = trip("2031-01-01T00:00:00", "2031-01-01T00:10:00", 2.0, 99.0)
    messages = envelopes(spark, [TRIPS[0], late, TRIPS[2]]).orderBy(F.desc("offset")).coalesce(1)
    messages.write.parquet(str(tmp_path / "trip_messages.parquet"))
    rows = streams.stream_dedupe_window_averages(spark, str(tmp_path)).where("window_end < '2031-01-03'").collect()
    assert rows and {r.avg_fare_per_km for r in rows} == {5.0}


def test_live_app_outlives_other_queries_of_the_session(spark, tmp_path):
    folder = write_messages(spark, tmp_path, envelopes(spark, TRIPS), one_file=False)
    streams.stream_trip_table(spark, folder)
    paths = AppPaths(str(tmp_path / "app"))
    before = {q.id for q in spark.streams.active}
    app = threading.Thread(target=run_app, args=(spark, streams.message_stream(spark, folder), paths, False))
    app.start()
    deadline = time.time() + 60
    while time.time() < deadline:
        running = [q for q in spark.streams.active if q.id not in before]
        if len(running) == 3 and all(q.lastProgress and q.lastProgress["batchId"] >= 0 for q in running):
            break
        time.sleep(0.5)
    assert app.is_alive()
    for q in running:
        q.processAllAvailable()
    running[0].stop()
    app.join(60)
    assert not app.is_alive() and not any(q.isActive for q in running)
    assert read_trip_table(spark, paths.sink("trips")).count() == 3


def test_times_and_bytes_do_not_depend_on_the_machine_zone(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        padded = envelopes(spark, TRIPS).withColumn("value", F.concat("value", F.lit(b" ")))
        folder = write_messages(spark, tmp_path, padded, one_file=False)
        report = streams.stream_health_report(spark, folder).collect()[0]
        sizes = padded.agg(F.sum(F.octet_length("value"))).collect()[0][0]
        assert 0 <= report.avg_processing_ms < 600_000 and report.input_event_bytes == sizes
        assert _as_text(datetime.fromtimestamp(0)) == "1970-01-01T00:00:00+00:00"
    finally:
        monkeypatch.undo()
        time.tzset()


def test_health_holds_no_payloads_while_it_counts(spark, tmp_path, monkeypatch):
    frame, held = type(spark.range(0)), []
    persist = frame.persist

    def noted(self, *level):
        held.append(self.columns)
        return persist(self, *level)

    monkeypatch.setattr(frame, "persist", noted)
    folder = write_messages(spark, tmp_path, envelopes(spark, TRIPS), one_file=False)
    assert streams.stream_health_report(spark, folder).collect()[0].output_events == 3
    assert held and not any("value" in columns for columns in held)


def test_health_deals_one_large_file_over_several_tasks(spark, tmp_path, monkeypatch):
    frame, parts = type(spark.range(0)), []
    persist = frame.persist

    def noted(self, *level):
        parts.append(self.rdd.getNumPartitions())
        return persist(self, *level)

    monkeypatch.setattr(frame, "persist", noted)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # the few rows here would be put together again
    folder = write_messages(spark, tmp_path, envelopes(spark, TRIPS), one_file=True)
    try:
        assert streams.stream_health_report(spark, folder).collect()[0].output_events == 3
    finally:
        spark.conf.set(coalesce, "true")
    assert parts and min(parts) > 1
