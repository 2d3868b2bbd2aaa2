"""Live estimates and error incidents: against plain versions, cut into batches in any order, and after a restart."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest
from conftest import envelopes, trip
from pyspark.sql import functions as F
from taxiflow.operators.estimates import _whole_slots
from taxiflow.operators.trips import enriched_trips
from taxiflow.sources.messages import stream_messages
from taxiflow.streaming import estimates, incidents, sinks
from taxiflow.streaming.pipeline import AppPaths


def in_pieces(spark, messages, folder, pieces, start, paths, seed=0):
    """Run the stream once per piece, as a job restarted from its checkpoint for each."""
    rows, schema = messages.collect(), messages.schema
    random.Random(seed).shuffle(rows)
    for i in range(pieces):
        spark.createDataFrame(rows[i::pieces], schema).coalesce(1).write.mode("append").parquet(folder)
        sinks.run_all([start(stream_messages(spark, folder), paths)])


def some_trips(spark):
    rng, made = random.Random(4), []
    for i in range(150):
        at = timedelta(minutes=rng.randrange(150))
        begin = datetime(2031, 1, 1) + at
        ride = timedelta(minutes=rng.choice([-3, 0, 4, 9, 20, 25]))
        made.append(trip(*(f"{t:%Y-%m-%dT%H:%M:%S}.000" for t in (begin, begin + ride)), rng.choice([0.0, 1.0, 2.5]), rng.choice([-4.0, 7.0, 9.0])))
    rows = envelopes(spark, made + made[:9])
    late = F.col("tpep") + F.make_interval(mins=F.pmod(F.col("offset") * 7, F.lit(40)).cast("int"))
    begin = F.get_json_object(F.col("value").cast("string"), "$.tpep_pickup_datetime").cast("timestamp")
    return rows.withColumn("tpep", begin).withColumn("timestamp", late).drop("tpep")


def plain_estimates(trips):
    out = []
    for t in trips:
        known = [
            k for k in trips
            if k.tenant_id == t.tenant_id and k.timestamp < min(t.tpep_pickup_datetime, t.timestamp)
            and t.tpep_pickup_datetime - timedelta(minutes=20) <= k.tpep_dropoff_datetime < t.tpep_pickup_datetime
        ]
        means = []
        for c in ("driving_time_per_km", "fare_per_km"):
            values = [k[c] for k in known if k[c] is not None]
            means.append(t.trip_distance * sum(values) / len(values) if values else None)
        out.append((t.offset, len(known), *means))
    return sorted(out)


@pytest.mark.parametrize("pieces", [1, 3])
def test_estimates_do_not_depend_on_batches(spark, tmp_path, pieces):
    messages, paths = some_trips(spark), AppPaths(str(tmp_path / "app"))
    in_pieces(spark, messages, str(tmp_path / "in"), pieces, estimates.start_estimates, paths)
    got = sorted((r.offset, r.known_trips, r.estimated_driving_time, r.estimated_fare) for r in estimates.read_estimates(spark, paths).collect())
    want = plain_estimates(enriched_trips(messages).collect())
    assert [g[:2] for g in got] == [w[:2] for w in want] and max(w[1] for w in want) > 5
    for g, w in zip(got, want):
        assert g[2:] == pytest.approx(w[2:])


def test_slots_cut_anywhere_stay_whole():
    keys = [("a", 1)] * 3 + [("a", 2)] + [("b", 2)] * 5 + [("c", 0)] * 2
    table = pa.table({"tenant_id": [k[0] for k in keys], "slot": [k[1] for k in keys]})
    for size in range(1, 12):
        parts = [list(zip(t["tenant_id"].to_pylist(), t["slot"].to_pylist())) for t in _whole_slots(table.to_batches(size))]
        assert sum(parts, []) == keys and all(not set(a) & set(b) for a, b in zip(parts, parts[1:]))


def test_incidents_open_and_close_once(spark, tmp_path):
    bad, good = "{", trip("2031-01-01T00:00:00.000", "2031-01-01T00:10:00.000", 1.0, 5.0)
    hours = {0: [good] * 3, 1: [bad, good], 2: [bad] * 3, 4: [bad], 5: [good] * 30 + [bad], 6: [good] * 2, 9: [bad]}
    paths, folder = AppPaths(str(tmp_path / "app")), str(tmp_path / "in")
    events = []
    for hour, payloads in hours.items():
        envelopes(spark, payloads, start=f"2031-01-01T{hour:02d}:05:00").coalesce(1).write.mode("append").parquet(folder)
        sinks.run_all([incidents.start_error_watch(stream_messages(spark, folder), paths)])
        events.append(sorted((r.event, r.hour_start.hour) for r in incidents.read_events(spark, paths).collect()))
    assert events[2] == [] and events[3] == [("alert", 1), ("alert", 2), ("opened", 1)]
    assert events[-1] == [("alert", 1), ("alert", 2), ("alert", 4), ("closed", 3), ("closed", 5), ("opened", 1), ("opened", 4)]
    assert all(set(a) <= set(b) for a, b in zip(events, events[1:]))
    got = [(r.opened_at.hour, r.closed_at and r.closed_at.hour, r.alert_hours, r.received, r.errors, r.peak_error_rate) for r in incidents.read_incidents(spark, paths).orderBy("opened_at").collect()]
    assert got == [(1, 3, 2, 5, 4, 1.0), (4, 5, 1, 1, 1, 1.0), (9, None, 1, 1, 1, 1.0)]
