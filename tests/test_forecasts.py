"""Predicted driving times: their error on held-out trips, odd trips, and the stored model; fitted fare trends."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from taxiflow.operators.history import fare_trend_line
from taxiflow.operators.trip_times import fit_trip_times, predict_trip_times
from taxiflow.plans import forecasts

KNOWN = "tenant_id string, vendorid long, tpep_pickup_datetime timestamp, trip_distance double, ratecodeid long, pulocationid long, dolocationid long"


def test_error_on_later_trips(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = forecasts.trip_time_model(spark, folder).toPandas()
    assert len(got) > 1000 and np.isfinite(got.predicted_driving_time).all()
    error = (got.predicted_driving_time - got.driving_time).abs().median()
    assert error <= 0.7 * (got.driving_time - got.driving_time.median()).abs().median()


def test_stored_model_predicts_odd_trips(spark, tmp_path):
    rng, start = random.Random(2), datetime(2031, 1, 1)
    rows = []
    for i in range(400):
        km, zone = rng.uniform(0.5, 20), rng.randrange(5)
        rows.append(("a", 1, start + timedelta(minutes=37 * i), km, 1, zone, 1, int(60 * km * (2 if zone == 4 else 1))))
    rows += [("a", 1, start, 5.0, 1, 1, 1, -500), ("a", 1, start, 5.0, 1, 1, 1, 10**6)]
    fit_trip_times(spark.createDataFrame(rows, KNOWN + ", driving_time long")).save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    odd = [("a", 1, start, 5.0, 1, 1, 1), ("a", 1, start, 5.0, 1, 4, 1), (None,) * 7, ("new", 9, start, float("nan"), 99, 999, -1), ("a", 1, start, 1e9, 1, 1, 1), ("a", 1, start, -3.0, 1, 1, 1)]
    got = [r.predicted_driving_time for r in predict_trip_times(model, spark.createDataFrame(odd, KNOWN).coalesce(1)).collect()]
    assert got[1] > 1.6 * got[0] > 1.6 * 200 and all(0 < p < 10**6 for p in got)


def test_planted_trend_and_weekly_pattern_are_found(spark):
    start, rows = datetime(2031, 1, 1), []
    for day in range(40):
        t = start + timedelta(days=day, hours=5)
        rows += [("a", t, 10.0 + t.isoweekday() + 0.25 * day + noise) for noise in (-1.0, 0.0, 1.0)[: 1 + 2 * (day % 2)]] if day % 2 else [("a", t, 10.0 + t.isoweekday() + 0.25 * day)]
    rows += [("b", start, 7.0), ("b", start, 9.0), ("b", start + timedelta(days=1), 5.0)]
    got = fare_trend_line(spark.createDataFrame(rows, "tenant_id string, tpep_pickup_datetime timestamp, fare_amount double"), "2031-01-01").collect()
    for r in (r for r in got if r.tenant_id == "a"):
        assert (r.slope_per_day, r.weekday_fare) == pytest.approx((0.25, 10.0 + r.weekday))
    assert sorted((r.weekday, r.trips, r.weekday_fare, r.slope_per_day) for r in got if r.tenant_id == "b") == [(3, 2, None, None), (4, 1, None, None)]
