"""Recovery of rejected messages, and the daily summary that is refreshed as trips arrive."""

from __future__ import annotations

import json
from datetime import date

import pytest
from conftest import envelopes, trip
from taxiflow.operators.history import daily_summary
from taxiflow.operators.trips import enriched_trips
from taxiflow.plans import messages
from taxiflow.sources import trip_store

GOOD = trip("2031-01-01T08:00:00.000", "2031-01-01T08:10:00.000", 2.0, 10.0, passenger_count=1, store_and_fwd_flag="N")
TEXT = json.dumps(GOOD)
# Payloads with faults made up for this test.
MENDED = [
    f"[{TEXT}]",
    TEXT.replace("vendorid", "VendorID"),
    TEXT.replace('"fare_amount": 10.0', '"fare_amount": "10.0"'),
    TEXT.replace('"vendorid": 1', '"vendorid": 1.0').replace('"passenger_count": 1', '"passenger_count": "1.0"'),
]
LOST = [
    "", "null", "[]", f"[{TEXT}, {TEXT}]", f"{TEXT}, {TEXT}", f"{TEXT} x", f"[[{TEXT}]]", TEXT[:-1], '{"msg": 1}',
    TEXT.replace('"vendorid": 1', '"vendorid": 1.5'),
    TEXT.replace('"vendorid": 1', '"vendorid": 1.0, "VendorID": 1'),
    TEXT.replace('"passenger_count": 1', '"passenger_count": 3000000000'),
    TEXT.replace('"N"', "true"),
    TEXT.replace('"fare_amount": 10.0', '"fare_amount": "ten"'),
    TEXT.replace('"fare_amount": 10.0', '"fare_amount": "NaN"'),
    TEXT.replace('"fare_amount": 10.0', '"fare_amount": NaN'),
    TEXT.replace("2031-01-01T08:00:00.000", ""),
]


def test_daily_summary_takes_the_lowest_of_ties(spark):
    rows = [("a", "2031-01-01 09:00:00", -1.0, 4.0, None, 2), ("a", "2031-01-01 08:00:00", 3.0, 8.0, 1.0, 1), ("b", "2031-01-01 23:59:59", 30.0, 1.0, None, None)]
    schema = "tenant_id string, t string, trip_distance double, fare_amount double, tip_amount double, payment_type int"
    trips = spark.createDataFrame(rows, schema).selectExpr("*", "CAST(t AS timestamp) AS tpep_pickup_datetime")
    got = [tuple(r)[2:] for r in daily_summary(trips).orderBy("tenant_id").collect()]
    assert got == [(2, 1.0, 6.0, 1.0, 8, 1, None), (1, 30.0, 1.0, None, 23, None, 20.0)]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_period_opens_only_its_days(spark, tmp_path):
    days = [trip(f"2031-01-{d:02d}T08:00:00.000", f"2031-01-{d:02d}T08:10:00.000", 2.0, 10.0) for d in range(1, 29)]
    store = str(tmp_path / "trips")
    trip_store.append_versions(enriched_trips(envelopes(spark, days)), store)
    period = trip_store.read_period(spark, store, "2031-01-05 08:10:00", "2031-01-08 08:10:00")
    assert sorted(r.tpep_dropoff_datetime.day for r in period.collect()) == [5, 6, 7]
    assert len(period.inputFiles()) == 28 and "PartitionFilters: [isnotnull(stored_date" in plan_of(period)
    assert trip_store.touched_days(spark, store, -1) == [date(2031, 1, d) for d in range(1, 29)] and trip_store.touched_days(spark, store, 0) == []
