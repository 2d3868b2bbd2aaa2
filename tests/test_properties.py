"""Round trips over generated rows: CSV quoting and trip message encoding."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from taxiflow.functions.encode import json_record
from taxiflow.functions.trip_schema import ENVELOPE_SCHEMA, TRIP_COLUMNS, TRIP_FIELDS
from taxiflow.operators.trips import decode_messages

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

text_field = st.text(alphabet=st.sampled_from(list('ab ,"\'xé1.')), max_size=8)


def quote(v: str) -> str:
    return '"' + v.replace('"', '""') + '"'


def trip_values():
    def value(name, dtype):
        kind = dtype.simpleString()
        if kind in ("bigint", "int"):
            v = st.integers(min_value=-(2**31), max_value=2**31 - 1)
        elif kind == "double":
            v = st.floats(allow_nan=False, allow_infinity=False, width=64)
        elif kind == "timestamp":
            v = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2090, 1, 1)).map(
                lambda d: d.replace(microsecond=d.microsecond // 1000 * 1000, tzinfo=dt.timezone.utc)
            )
        else:
            v = st.text(max_size=5)
        return st.one_of(st.none(), v)

    return st.tuples(*[value(n, t) for n, t in TRIP_FIELDS])


@SETTINGS
@given(st.lists(trip_values(), min_size=1, max_size=40))
def test_encoded_trips_decode_to_the_same_values(spark, trips):
    schema = ", ".join(f"{n} {t.simpleString()}" for n, t in TRIP_FIELDS)
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(trips)], f"i bigint, {schema}")
    encoded = rows.select(
        F.lit(None).cast("binary").alias("key"),
        json_record(rows.schema, TRIP_COLUMNS).cast("binary").alias("value"),
        F.lit("tenantA.taxi").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("i").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    assert encoded.schema.fieldNames() == ENVELOPE_SCHEMA.fieldNames()
    decoded = decode_messages(encoded)
    assert decoded.where("corrupt").count() == 0
    back = decoded.select(F.col("offset").alias("i"), *TRIP_COLUMNS)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
