"""Message envelopes from tenant topics, in batch or as a stream.

A Parquet folder of envelopes and a Kafka topic share one schema, so every operator
downstream works on either. The Kafka path needs the Spark Kafka connector on the
classpath; the Parquet path works everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxiflow.functions.trip_schema import ENVELOPE_SCHEMA

FILES_PER_TRIGGER = 1000


def tenant_of_topic(topic: Column) -> Column:
    """The tenant is the text of the topic before its first dot (the whole topic without one)."""
    return F.substring_index(topic, ".", 1)


def utf8_text(data: Column) -> Column:
    """Binary as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Envelopes from Parquet, with the broker schema imposed rather than inferred."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Envelopes as a stream from a Parquet table, one file or a folder; new files are new messages.

    ``max_files_per_trigger`` bounds a micro-batch; files beyond it wait for the next one.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A plain path must be a folder here; a pattern, even one of a single name, may be a file too.
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}" if parent else path)


def subscribe(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "latest") -> DataFrame:
    """Envelopes streamed from Kafka topics (comma-separated or a ``subscribePattern``)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def with_envelope_text(messages: DataFrame) -> DataFrame:
    """Envelope columns plus ``tenant_id``, ``message_key`` and ``payload`` as text."""
    return messages.select(
        tenant_of_topic(F.col("topic")).alias("tenant_id"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.when(F.col("key").isNotNull(), utf8_text(F.col("key"))).alias("message_key"),
        utf8_text(F.col("value")).alias("payload"),
    )
