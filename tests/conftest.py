"""Shared fixtures: one local Spark session and builders for small hand-made inputs."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import DataFrame, SparkSession

from taxiflow.functions.trip_schema import ENVELOPE_SCHEMA
from taxiflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    folder = tmp_path_factory.mktemp("shared")
    session = build_session(
        "local[4]",
        "taxiflow-tests",
        spark__sql__shuffle__partitions="8",
        spark__checkpoint__dir=str(folder),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> str:
    """The smallest scale of the sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def envelopes(spark: SparkSession, payloads: list, topic: str = "tenantA.taxi", start: str = "2031-01-01T00:00:00") -> DataFrame:
    """Messages on one topic partition with the given payloads (dicts become JSON text)."""
    base = utc(start).timestamp()
    rows = []
    for i, p in enumerate(payloads):
        text = p if isinstance(p, str) else json.dumps(p)
        ts = datetime.fromtimestamp(base + i, tz=timezone.utc)
        rows.append((None, text.encode("utf-8"), topic, 0, i, ts, 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def trip(pickup: str, dropoff: str, distance, fare, vendor: int = 1, **extra) -> dict:
    """A trip payload in message form; unspecified fields are left out."""
    d = {
        "vendorid": vendor,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "trip_distance": distance,
        "fare_amount": fare,
    }
    d.update(extra)
    return d
