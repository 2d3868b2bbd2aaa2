"""Rows to messages and records: error records, routing keys, ingest records, results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.functions.encode import json_record, time_text
from taxiflow.functions.trip_schema import ENRICHED_COLUMNS, ENRICHED_TABLE, TRIP_COLUMNS

DESERIALIZATION_ERROR = "input_deserialization_error"


def dead_letters(rejected: DataFrame, with_time: bool = False) -> DataFrame:
    """``{tenant_id, error_type, message}`` for each rejected message; the message is the raw text.

    ``with_time`` keeps the envelope timestamp, which the error sink stores for counting.
    """
    base = rejected.select(
        "tenant_id",
        F.lit(DESERIALIZATION_ERROR).alias("error_type"),
        F.col("payload").alias("message"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )
    record = F.to_json(F.struct("tenant_id", "error_type", "message"), {"ignoreNullFields": "false"})
    extra = ["timestamp"] if with_time else []
    return base.select(
        "tenant_id", "error_type", "message", "topic", "partition", "offset", record.alias("record"), *extra
    )


def with_routing_key(trips: DataFrame) -> DataFrame:
    """Add ``routing_key``; equal exactly when tenant and the three key fields are equal."""
    return trips.select("*", _routing_key_text().alias("routing_key"))


def _json_string(col):
    """A string value as a JSON string literal, quotes and escapes included."""
    arr = F.to_json(F.array(col))
    return arr.substr(F.lit(2), F.length(arr) - 2)


def _routing_key_text():
    """JSON array text ``[tenant, vendorid, pickup, dropoff]``, times as text, no spaces."""
    quoted = _json_string

    return F.concat(
        F.lit("["),
        quoted(F.col("tenant_id")),
        F.lit(","),
        F.col("vendorid").cast("string"),
        F.lit(","),
        quoted(time_text(F.col("tpep_pickup_datetime"))),
        F.lit(","),
        quoted(time_text(F.col("tpep_dropoff_datetime"))),
        F.lit("]"),
    )


def ingest_records(enriched: DataFrame) -> DataFrame:
    """``{table_name, data}`` JSON per enriched trip, all 20 fields by name, NULLs kept."""
    data = json_record(enriched.schema, ENRICHED_COLUMNS)
    record = F.concat(F.lit('{"table_name":"' + ENRICHED_TABLE + '","data":'), data, F.lit("}"))
    return enriched.select("tenant_id", "topic", "partition", "offset", record.alias("record"))


def trip_message_value(trips: DataFrame) -> DataFrame:
    """JSON text of exactly the 17 trip fields, NULLs written as null."""
    return trips.select("*", json_record(trips.schema, TRIP_COLUMNS).alias("value"))


def window_result_messages(windows: DataFrame) -> DataFrame:
    """Result message per window: topic ``<tenant>.taxi.results`` and the JSON of bounds and means."""
    value = json_record(windows.schema, ["window_start", "window_end", "avg_driving_time_per_km", "avg_fare_per_km"])
    return windows.select(
        "tenant_id",
        "window_start",
        F.concat(F.col("tenant_id"), F.lit(".taxi.results")).alias("topic"),
        value.alias("value"),
    )
