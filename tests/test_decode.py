"""Decoding trip payloads: exact field names, strict kinds and the corrupt flag."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import envelopes, trip, utc
from taxiflow.operators.trips import decode_messages, rejected_trips, valid_trips, with_validity

GOOD = trip("2031-01-02T03:04:05.000", "2031-01-02T03:14:05.000", 2.5, 10.0, passenger_count=1)


def decode(spark, payloads):
    rows = decode_messages(envelopes(spark, payloads), keep=("payload",)).orderBy("offset").collect()
    return rows


def test_good_payload_reads_every_field(spark):
    (row,) = decode(spark, [GOOD])
    assert row.corrupt is False
    assert row.vendorid == 1 and row.passenger_count == 1
    assert row.trip_distance == 2.5 and row.fare_amount == 10.0
    assert row.tenant_id == "tenantA"


def test_times_read_as_utc(spark):
    decoded = decode_messages(envelopes(spark, [GOOD]))
    (row,) = decoded.select(F.unix_seconds("tpep_pickup_datetime").alias("s")).collect()
    assert row.s == int(utc("2031-01-02T03:04:05").timestamp())


def test_unreadable_payloads_are_corrupt(spark):
    cases = ['{"vendorid": 1,', "null", "[" + '{"vendorid": 1}' + "]", "", '{"vendorid": 1.0}', '{"vendorid": "1"}',
             '{"fare_amount": "2.5"}', '{"tpep_pickup_datetime": ""}', '{"tpep_pickup_datetime": "31/01/2031 08:15"}']
    rows = decode(spark, cases)
    assert [r.corrupt for r in rows] == [True] * len(cases)
    assert all(r.vendorid is None for r in rows)


def test_off_schema_and_mixed_case_names_decode_as_nulls(spark):
    rows = decode(spark, ['{"msg": "hello"}', '{"VendorID": 1, "PULocationID": 5}'])
    assert [r.corrupt for r in rows] == [False, False]
    assert all(r.vendorid is None and r.pulocationid is None for r in rows)


def test_nan_distance_is_null_and_time_without_fraction_reads(spark):
    (row,) = decode(spark, ['{"vendorid": 2, "trip_distance": NaN, "tpep_dropoff_datetime": "2031-01-02T03:04:05"}'])
    assert row.corrupt is False and row.trip_distance is None
    assert row.tpep_dropoff_datetime is not None


def test_valid_and_rejected_partition_the_input(spark):
    payloads = [GOOD, '{"vendorid": 1,', trip("2031-01-02T03:04:05.000", None, 1.0, 2.0), {"msg": 1}, GOOD]
    decoded = decode_messages(envelopes(spark, payloads), keep=("payload",))
    valid = valid_trips(decoded)
    rejected = rejected_trips(decoded)
    assert valid.count() + rejected.count() == len(payloads)
    reasons = {r.offset: r.reason for r in rejected.collect()}
    assert reasons == {1: "corrupt", 2: "missing_tpep_dropoff_datetime", 3: "missing_vendorid"}
    assert with_validity(decoded).where(F.col("reason").isNull()).count() == 2


def test_encoded_nan_is_null(spark):
    from pyspark.sql import types as T

    from taxiflow.functions.encode import json_record

    schema = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
    df = spark.createDataFrame([(float("nan"), 1.5), (None, float("inf"))], schema)
    texts = [r[0] for r in df.select(json_record(df.schema, ["x", "y"])).collect()]
    assert texts[0] == '{"x":null,"y":1.5}'
    assert texts[1].startswith('{"x":null,')


FLAT = '{"vendorid": 1, "trip_distance": 2.5, "store_and_fwd_flag": "N"}'


@pytest.mark.parametrize("text", [FLAT + " x", FLAT + FLAT, FLAT + "}", FLAT + "] x", FLAT.replace('"', "'"), "[" + FLAT + "]"])
def test_payload_must_be_one_object_and_nothing_else(spark, text):
    (row,) = decode(spark, [text])
    assert row.corrupt and row.vendorid is None and row.trip_distance is None


@pytest.mark.parametrize(
    "field, old, new",
    [
        ("store_and_fwd_flag", '"N"', "5"),
        ("store_and_fwd_flag", '"N"', "true"),
        ("trip_distance", "2.5", '"Infinity"'),
        ("trip_distance", "2.5", '"2.5"'),
    ],
)
def test_value_of_another_kind_is_null_and_corrupt(spark, field, old, new):
    (row,) = decode(spark, [FLAT.replace(old, new)])
    assert row.corrupt and row[field] is None and row.vendorid == 1


def test_no_step_of_the_decode_is_too_long_to_be_compiled(spark):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    decode_messages(envelopes(spark, [GOOD]))
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
