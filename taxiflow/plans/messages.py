"""Jobs over single messages: envelopes, decode, validation, enrichment, routing, records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxiflow.functions.trip_schema import ENVELOPE_COLUMNS
from taxiflow.operators import records
from taxiflow.operators.trips import rejected_trips
from taxiflow.plans.common import decoded, enriched, messages, stored_run, valid
from taxiflow.sources.messages import with_envelope_text


def message_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with its tenant, key text and payload text."""
    return with_envelope_text(messages(spark, folder))


def decode_trip_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message decoded into the 17 typed trip fields, with a corrupt flag."""
    return decoded(spark, folder)


def validate_trip_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that decode cleanly and carry the key, distance and fare."""
    return valid(spark, folder)


def rejected_trip_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that fail validation, with the first reason."""
    return rejected_trips(decoded(spark, folder, keep=("payload",)))


def enrich_trip_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips with duration, time per distance unit and fare per distance unit."""
    return enriched(spark, folder)


def negative_duration_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips whose dropoff precedes pickup: counted as processing errors."""
    return enriched(spark, folder).where(F.col("driving_time") < 0)


def routed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips with their routing key, stored in one partition per tenant."""
    routed = records.with_routing_key(valid(spark, folder)).select(*ENVELOPE_COLUMNS[:4], "routing_key")
    return stored_run(spark, routed, "routed", ("tenant_id",))


def trip_ingest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched trips wrapped as ingest records for the tenant's enriched-trip table."""
    return records.ingest_records(enriched(spark, folder))
