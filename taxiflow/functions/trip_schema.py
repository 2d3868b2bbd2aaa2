"""The trip record, the message envelope and the descriptor type names."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields of a trip, in record order, with their Spark types.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("vendorid", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampType()),
    ("tpep_dropoff_datetime", T.TimestampType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("ratecodeid", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pulocationid", T.LongType()),
    ("dolocationid", T.LongType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
]
TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]
TRIP_TYPES = dict(TRIP_FIELDS)

# The key of a stored trip, after the tenant.
TRIP_KEY = ["vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime"]
# Fields a message must carry to be a usable trip, in the order reasons are reported.
REQUIRED_FIELDS = ["vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount"]
# Trip fields outside the key.
NON_KEY_COLUMNS = [c for c in TRIP_COLUMNS if c not in TRIP_KEY]

DERIVED_FIELDS: list[tuple[str, T.DataType]] = [
    ("driving_time", T.LongType()),
    ("driving_time_per_km", T.DoubleType()),
    ("fare_per_km", T.DoubleType()),
]
ENRICHED_FIELDS = TRIP_FIELDS + DERIVED_FIELDS
ENRICHED_COLUMNS = [name for name, _ in ENRICHED_FIELDS]
ENRICHED_TYPES = dict(ENRICHED_FIELDS)

# Envelope columns kept next to a decoded trip.
ENVELOPE_COLUMNS = ["tenant_id", "topic", "partition", "offset", "timestamp"]

# A message as a broker delivers it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Time text written into messages and records.
TIME_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
# Time text accepted on input: seconds, then an optional fraction of up to six digits.
TIME_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# Descriptor type names and the Spark types they map to.
DESCRIPTOR_TYPES = {
    "BIGINT": "bigint",
    "INT": "int",
    "FLOAT": "double",
    "TEXT": "string",
    "DATETIME": "timestamp",
}

# Table names the trip tables use.
TRIPS_TABLE = "taxi_trips"
ENRICHED_TABLE = "taxi_trips_enriched"

IDENTIFIER_PATTERN = r"^[A-Za-z_][A-Za-z0-9_]*$"
