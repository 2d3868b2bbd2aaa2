"""Table paths and the shared first steps of the message jobs."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from taxiflow.operators.trips import decode_messages, enriched_trips, valid_trips
from taxiflow.session import new_run_dir, use_utc
from taxiflow.sources.messages import read_messages


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_messages(spark, table_path(folder, "trip_messages"))


def decoded(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return decode_messages(messages(spark, folder), keep=keep)


def valid(spark: SparkSession, folder: str) -> DataFrame:
    return valid_trips(decoded(spark, folder))


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_trips(messages(spark, folder))


def stored(spark: SparkSession, rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``rows`` as a new table and read it back with the types it was written with.

    Without the schema, Spark would guess the types of partition columns from folder
    names, and a tenant named ``0042`` would come back as the number 42. The rebalance
    splits a hot partition over several writers.
    """
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def stored_run(spark: SparkSession, rows: DataFrame, job: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``stored`` in a new folder of the shared root."""
    return stored(spark, rows, f"{new_run_dir(spark, job)}/rows", partition_by)


def reference_sql(name: str) -> str:
    """The plain-SQL statement of a job, kept beside the jobs for checking them against another engine."""
    return Path(__file__).with_name(f"{name}.sql").read_text()
