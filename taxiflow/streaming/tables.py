"""Maintenance of stored tables: compacted snapshots of the trip store, the topic archive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxiflow.functions.trip_schema import ENRICHED_COLUMNS, TRIP_KEY
from taxiflow.operators.keyed import latest_per_key
from taxiflow.session import path_exists
from taxiflow.streaming.pipeline import STORE_ORDER, STORED_COLUMNS, STORED_KEY, read_store


def compact(spark: SparkSession, store: str, snapshots: str, table: str) -> DataFrame:
    """Rewrite the store as a snapshot of the current row per key and point ``table`` at it.

    The snapshot goes to a new folder; only when it is complete does the catalog table
    switch to it, in one metadata change, so readers of ``table`` see the old snapshot or
    the new one, never a mix. The snapshot keeps the envelope order, so compacting again
    (or compacting the snapshot with later appends) picks the same rows.
    """
    versions = read_store(spark, store)
    values = [c for c in ENRICHED_COLUMNS if c not in TRIP_KEY] + STORE_ORDER
    current = latest_per_key(versions, STORED_KEY, values, STORE_ORDER)
    folder = f"{snapshots.rstrip('/')}/snapshot-{uuid.uuid4().hex[:12]}"
    (
        current.select(*STORED_COLUMNS, *STORE_ORDER)
        .repartitionByRange("tenant_id", "tpep_dropoff_datetime")
        .sortWithinPartitions("tenant_id", "tpep_dropoff_datetime")
        .write.parquet(folder)
    )
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*STORED_COLUMNS)


def archive_schema(decoded: DataFrame) -> T.StructType:
    """Columns and types of the archive of ``decoded`` messages."""
    return T.StructType([*decoded.schema, T.StructField("dropoff_date", T.DateType())])


def archive_new_messages(decoded: DataFrame, archive: str, spark: SparkSession) -> None:
    """Append to ``archive`` the decoded envelopes it does not hold yet.

    Offsets grow within a topic partition, so the archive's greatest offset per topic
    partition marks where to resume; that summary has one row per topic partition,
    whatever the data size, and adaptive execution broadcasts it when its measured size
    allows. Identical envelopes are written once. The archive is partitioned by tenant
    and dropoff date.
    """
    fresh = decoded.dropDuplicates(["topic", "partition", "offset"])
    if path_exists(spark, archive):
        done = spark.read.schema(archive_schema(decoded)).parquet(archive).groupBy("topic", "partition").agg(F.max("offset").alias("_done"))
        fresh = fresh.join(done, ["topic", "partition"], "left").where(
            F.col("_done").isNull() | (F.col("offset") > F.col("_done"))
        ).drop("_done")
    rows = fresh.select("*", F.to_date("tpep_dropoff_datetime").alias("dropoff_date"))
    # A rebalance groups each tenant day into few files, and adaptive execution splits a
    # hot tenant day over several writers and merges the many small ones.
    (
        rows.hint("rebalance", "tenant_id", "dropoff_date")
        .write.mode("append")
        .partitionBy("tenant_id", "dropoff_date")
        .parquet(archive)
    )
