"""Records, keyed windows, estimates and error counts of a few trips with known results."""

from __future__ import annotations

import json
from datetime import datetime

from conftest import envelopes, trip
from taxiflow.operators import records
from taxiflow.operators.trips import enriched_trips
from taxiflow.operators.windows import window_means
from taxiflow.plans import windows
from taxiflow.streaming.errors import error_counts

FIRST = trip("2031-01-01T00:00:00.000", "2031-01-01T00:10:00.000", 2.0, 10.0, pulocationid=7)
SECOND = trip("2031-01-01T00:27:00.000", "2031-01-01T01:00:00.000", 4.0, 8.0, pulocationid=8)
OTHER_ZONE = trip("2031-01-01T00:00:00.000", "2031-01-01T00:11:00.000", 1.0, 1.0, pulocationid=8)


def test_ingest_record_names_the_table_and_all_fields(spark):
    (row,) = records.ingest_records(enriched_trips(envelopes(spark, [FIRST]))).collect()
    record = json.loads(row.record)
    assert list(record) == ["table_name", "data"] and record["table_name"] == "taxi_trips_enriched"
    data = record["data"]
    assert len(data) == 20 and data["tip_amount"] is None
    assert data["tpep_dropoff_datetime"] == "2031-01-01T00:10:00.000"
    assert (data["driving_time"], data["driving_time_per_km"], data["fare_per_km"]) == (600, 300.0, 5.0)


def test_result_message_goes_to_the_tenants_result_topic(spark):
    start, end = datetime(2031, 1, 1), datetime(2031, 1, 1, 0, 20)
    rows = spark.createDataFrame(
        [("a", start, end, 300.0, None)],
        "tenant_id string, window_start timestamp, window_end timestamp, avg_driving_time_per_km double, avg_fare_per_km double",
    )
    (row,) = records.window_result_messages(rows).collect()
    assert row.topic == "a.taxi.results"
    assert json.loads(row.value) == {
        "window_start": "2031-01-01T00:00:00.000", "window_end": "2031-01-01T00:20:00.000",
        "avg_driving_time_per_km": 300.0, "avg_fare_per_km": None,
    }


def test_keyed_windows_keep_zones_apart(spark):
    trips = enriched_trips(envelopes(spark, [FIRST, OTHER_ZONE]))
    rows = window_means(trips, keys=("tenant_id", "pulocationid")).collect()
    assert {(r.pulocationid, r.avg_driving_time_per_km, r.avg_fare_per_km) for r in rows} == {(7, 300.0, 5.0), (8, 660.0, 1.0)}
    assert len(rows) == 8


def test_estimate_uses_the_window_closed_ten_minutes_before_pickup(spark, tmp_path):
    envelopes(spark, [FIRST, SECOND]).write.parquet(str(tmp_path / "trip_messages.parquet"))
    rows = windows.trip_estimates(spark, str(tmp_path)).orderBy("offset").collect()
    assert [(r.estimated_driving_time, r.estimated_fare) for r in rows] == [(None, None), (1200.0, 20.0)]


def test_error_counts_per_tenant_and_type(spark):
    times = [datetime(2031, 1, 1, h) for h in range(4)]
    errors = [("a", "x", times[2]), ("a", "x", times[0]), ("a", "y", times[1]), ("b", "x", times[3])]
    rows = error_counts(spark.createDataFrame(errors, "tenant_id string, error_type string, timestamp timestamp")).collect()
    assert {tuple(r) for r in rows} == {("a", "x", 2, times[0], times[2]), ("a", "y", 1, times[1], times[1]), ("b", "x", 1, times[3], times[3])}
