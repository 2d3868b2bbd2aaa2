"""Derived fields and sliding-window means on the eleven-trip replay with known results."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import envelopes, trip
from taxiflow.functions.enrich import enrich
from taxiflow.operators.trips import decode_messages, valid_trips
from taxiflow.operators.windows import window_means

# (date, pickup, dropoff, distance, fare, copies, driving_time, time per km, fare per km)
REPLAY = [
    ("2084-11-04", "12:32:24", "12:47:41", 1.34, 10.0, 2, 917, 684.3283582089551, 7.462686567164178),
    ("2084-11-04", "12:25:53", "12:29:00", 0.32, 4.0, 2, 187, 584.375, 12.5),
    ("2084-11-04", "12:08:33", "12:22:24", 1.85, 10.0, 2, 831, 449.18918918918916, 5.405405405405405),
    ("2084-11-04", "11:41:35", "11:59:41", 1.65, 12.5, 2, 1086, 658.1818181818182, 7.575757575757576),
    ("2084-11-04", "11:27:28", "11:39:52", 1.07, 9.0, 2, 744, 695.3271028037383, 8.411214953271028),
    ("2084-11-04", "11:19:06", "11:26:44", 1.30, 7.5, 2, 458, 352.3076923076923, 5.769230769230769),
    ("2084-11-04", "11:02:59", "11:15:51", 1.85, 10.0, 2, 772, 417.2972972972973, 5.405405405405405),
    ("2084-11-04", "10:46:05", "10:50:09", 0.62, 4.5, 2, 244, 393.5483870967742, 7.258064516129032),
    ("2053-07-11", "13:25:33", "13:25:33", 0.00, 0.0, 1, 0, None, None),
    ("2042-12-04", "08:51:43", "08:54:47", 0.29, 4.0, 2, 184, 634.4827586206897, 13.793103448275863),
    ("2041-06-25", "20:46:37", "20:52:37", 1.34, 7.0, 1, 360, 268.65671641791045, 5.223880597014925),
]

# (date, window starts, mean time per km, mean fare per km)
WINDOWS = [
    ("2041-06-25", ["20:35", "20:40", "20:45", "20:50"], 268.65671641791045, 5.223880597014925),
    ("2042-12-04", ["08:35", "08:40", "08:45", "08:50"], 634.4827586206897, 13.793103448275863),
    ("2053-07-11", ["13:10", "13:15", "13:20", "13:25"], None, None),
    ("2084-11-04", ["10:35", "10:40", "10:45", "10:50"], 393.5483870967742, 7.258064516129032),
    ("2084-11-04", ["11:00", "11:05"], 417.2972972972973, 5.405405405405405),
    ("2084-11-04", ["11:10", "11:15"], 384.8024948024948, 5.587318087318087),
    ("2084-11-04", ["11:20", "11:25"], 523.8173975557153, 7.090222861250899),
    ("2084-11-04", ["11:30", "11:35"], 695.3271028037383, 8.411214953271028),
    ("2084-11-04", ["11:40", "11:45", "11:50", "11:55"], 658.1818181818182, 7.575757575757576),
    ("2084-11-04", ["12:05"], 449.18918918918916, 5.405405405405405),
    ("2084-11-04", ["12:10", "12:15", "12:20"], 516.7820945945946, 8.952702702702702),
    ("2084-11-04", ["12:25"], 584.375, 12.5),
    ("2084-11-04", ["12:30", "12:35", "12:40", "12:45"], 684.3283582089551, 7.462686567164178),
]


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12)


def replay_trips(spark):
    payloads = []
    for date, pu, do, dist, fare, copies, *_ in REPLAY:
        payloads += [trip(f"{date}T{pu}.000", f"{date}T{do}.000", dist, fare, vendor=2)] * copies
    return enrich(valid_trips(decode_messages(envelopes(spark, payloads))))


def test_derived_fields(spark):
    rows = replay_trips(spark).select(
        F.date_format("tpep_pickup_datetime", "HH:mm:ss").alias("pu"), "driving_time", "driving_time_per_km", "fare_per_km"
    ).distinct().collect()
    got = {r.pu: r for r in rows}
    for _, pu, _, _, _, _, dt, pace, unit_fare in REPLAY:
        assert got[pu].driving_time == dt
        assert close(got[pu].driving_time_per_km, pace) and close(got[pu].fare_per_km, unit_fare)


def test_sliding_window_means(spark):
    out = window_means(replay_trips(spark)).select(
        F.date_format("window_start", "yyyy-MM-dd").alias("d"),
        F.date_format("window_start", "HH:mm").alias("s"),
        "avg_driving_time_per_km",
        "avg_fare_per_km",
    ).collect()
    got = {(r.d, r.s): r for r in out}
    expected = {(d, s): (p, f) for d, starts, p, f in WINDOWS for s in starts}
    assert set(got) == set(expected) and len(got) == 37
    for k, (p, f) in expected.items():
        assert close(got[k].avg_driving_time_per_km, p) and close(got[k].avg_fare_per_km, f), k
