"""The error log: dead-letter records consumed as a stream and counted per tenant and type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from taxiflow.streaming import sinks

ERROR_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("error_type", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("record", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("tenant_id", T.StringType()),
    ]
)


def stream_errors(spark: SparkSession, error_sink: str) -> DataFrame:
    """Error records from the error sink folder (one subfolder per tenant), as a stream."""
    return spark.readStream.schema(ERROR_RECORD_SCHEMA).parquet(error_sink)


def read_errors(spark: SparkSession, error_sink: str) -> DataFrame:
    """Every error record on the sink."""
    return spark.read.schema(ERROR_RECORD_SCHEMA).parquet(error_sink)


def error_counts(errors: DataFrame) -> DataFrame:
    """Errors, first and last envelope time per tenant and error type."""
    return errors.groupBy("tenant_id", "error_type").agg(
        F.count(F.lit(1)).alias("errors"),
        F.min("timestamp").alias("first_error_at"),
        F.max("timestamp").alias("last_error_at"),
    )


def start_error_counts(errors: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the running counts in ``table``: each batch writes the full, small result set
    under its batch id; ``read_error_counts`` takes the latest batch. A replayed batch
    overwrites its own folder, so no count is applied twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return sinks.to_batches(error_counts(errors), write, checkpoint, mode="complete", available_now=available_now)


COUNT_SCHEMA = (
    "batch_id bigint, tenant_id string, error_type string, errors bigint, first_error_at timestamp, last_error_at timestamp"
)


def read_error_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts written by the latest batch."""
    stored = spark.read.schema(COUNT_SCHEMA).parquet(table)
    latest = stored.agg(F.max("batch_id").alias("batch_id"))
    return stored.join(latest, "batch_id").select("tenant_id", "error_type", "errors", "first_error_at", "last_error_at")
