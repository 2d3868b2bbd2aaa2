"""The answers of the history questions on small trip tables with known results."""

from __future__ import annotations

from datetime import date, datetime

from taxiflow.operators import history as H


def _rows(df, *columns):
    """The rows as plain tuples; NULL sorts first."""
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=lambda r: [(x is not None, x) for x in r])


def _at(text):
    return datetime.fromisoformat(text)


def test_peaks_and_valleys_count_empty_hours_and_take_the_earlier_of_ties(spark):
    hours = [("a", f"2031-01-01 {h:02d}:30:00") for h in (5, 5, 9, 9, 12)]
    full = [("b", f"2031-01-02 {h:02d}:00:00") for h in (*range(24), 7)]
    trips = spark.createDataFrame([(t, _at(x)) for t, x in hours + full], "tenant_id string, tpep_pickup_datetime timestamp")
    got = _rows(H.hourly_peaks_valleys(trips), "tenant_id", "pickup_date", "peak_hour", "peak_trips", "valley_hour", "valley_trips")
    assert got == [("a", date(2031, 1, 1), 5, 2, 0, 0), ("b", date(2031, 1, 2), 7, 2, 0, 1)]


def test_average_distance_keeps_zero_and_skips_null(spark):
    trips = spark.createDataFrame([("a", 0.0), ("a", 4.0), ("a", None), ("b", None)], "tenant_id string, trip_distance double")
    assert _rows(H.average_distance(trips), "tenant_id", "trips", "avg_trip_distance") == [("a", 3, 2.0), ("b", 1, None)]


FARES = [
    ("2031-02-28 23:59:59", 10.0), ("2031-02-28 08:00:00", -4.0), ("2031-03-01 00:00:00", 7.0),
    ("2031-12-01 00:00:00", 1.0), ("2032-01-15 12:00:00", 5.0),
]


def _fares(spark, grain):
    trips = spark.createDataFrame([("a", _at(t), f) for t, f in FARES], "tenant_id string, tpep_pickup_datetime timestamp, fare_amount double")
    return H.average_fare(trips, grain)


def test_average_fare_by_day_month_and_season(spark):
    columns = ("period_start", "trips", "avg_fare_amount")
    later = [(date(2031, 12, 1), 1, 1.0)]
    assert _rows(_fares(spark, "day"), *columns) == [
        (date(2031, 2, 28), 2, 3.0), (date(2031, 3, 1), 1, 7.0), *later, (date(2032, 1, 15), 1, 5.0),
    ]
    assert _rows(_fares(spark, "month"), *columns) == [
        (date(2031, 2, 1), 2, 3.0), (date(2031, 3, 1), 1, 7.0), *later, (date(2032, 1, 1), 1, 5.0),
    ]
    assert _rows(_fares(spark, "season"), *columns) == [
        (date(2030, 12, 1), 2, 3.0), (date(2031, 3, 1), 1, 7.0), (date(2031, 12, 1), 2, 3.0),
    ]


def test_fare_trend_compares_with_the_previous_day_that_has_trips(spark):
    got = _rows(H.fare_trend(_fares(spark, "day")), "period_start", "change")
    assert [change for _, change in got] == [None, 4.0, -6.0, 4.0]


def test_average_tip_per_payment_type(spark):
    rows = [("a", 1, 2.0), ("a", 1, 0.0), ("a", 1, None), ("a", None, 5.0)]
    trips = spark.createDataFrame(rows, "tenant_id string, payment_type int, tip_amount double")
    assert _rows(H.average_tip(trips), "payment_type", "trips", "avg_tip_amount") == [(None, 1, 5.0), (1, 3, 1.0)]


def test_payment_preferences_share_ranks_between_ties(spark):
    rows = [("a", p) for p in (1, 1, 2, 2, 3)] + [("b", 4)]
    trips = spark.createDataFrame(rows, "tenant_id string, payment_type int")
    got = _rows(H.payment_preferences(trips), "tenant_id", "payment_type", "trips", "share", "rank")
    assert got == [("a", 1, 2, 0.4, 1), ("a", 2, 2, 0.4, 1), ("a", 3, 1, 0.2, 3), ("b", 4, 1, 1.0, 1)]


def test_histogram_ranges_are_half_open_and_open_at_the_ends(spark):
    rows = [("a", x) for x in (-1.0, 0.0, 0.99, 1.0, 19.99, 20.0, 500.0, None)]
    trips = spark.createDataFrame(rows, "tenant_id string, trip_distance double")
    got = _rows(H.histogram(trips, "trip_distance"), "bucket_low", "bucket_high", "trips", "rank", "most_popular")
    assert got == [
        (None, 0.0, 1, 3, False), (0.0, 1.0, 2, 1, True), (1.0, 2.0, 1, 3, False), (10.0, 20.0, 1, 3, False), (20.0, None, 2, 1, True),
    ]


def test_pace_curve_implies_a_speed(spark):
    rows = [("a", "2031-01-01 08:05:00", 100.0), ("a", "2031-01-01 08:59:59", 260.0), ("a", "2031-01-01 09:00:00", 0.0)]
    trips = spark.createDataFrame([(t, _at(x), p) for t, x, p in rows], "tenant_id string, tpep_dropoff_datetime timestamp, driving_time_per_km double")
    got = _rows(H.pace_curve(trips), "hour_start", "trips", "avg_driving_time_per_km", "speed")
    assert got == [(_at("2031-01-01 08:00:00"), 2, 180.0, 20.0), (_at("2031-01-01 09:00:00"), 1, 0.0, None)]


def test_traffic_by_location_joins_the_same_hour_of_all_days(spark):
    rows = [(7, "2031-01-01 08:05:00", 100.0), (7, "2031-01-02 08:10:00", 300.0), (None, "2031-01-01 08:00:00", None)]
    trips = spark.createDataFrame([("a", z, _at(x), p) for z, x, p in rows], "tenant_id string, pulocationid bigint, tpep_pickup_datetime timestamp, driving_time_per_km double")
    got = _rows(H.traffic_by_location(trips), "pulocationid", "pickup_hour", "trips", "avg_driving_time_per_km")
    assert got == [(None, 8, 1, None), (7, 8, 2, 200.0)]


def test_period_filter_is_half_open(spark):
    times = ["2031-01-31 23:59:59", "2031-02-01 00:00:00", "2031-02-14 23:59:59", "2031-02-15 00:00:00"]
    trips = spark.createDataFrame([(_at(t),) for t in times], "tpep_dropoff_datetime timestamp")
    kept = H.period_filter(trips, "2031-02-01 00:00:00", "2031-02-15 00:00:00")
    assert _rows(kept, "tpep_dropoff_datetime") == [(_at(times[1]),), (_at(times[2]),)]
