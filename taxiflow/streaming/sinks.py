"""Checkpointed sinks and run helpers for streaming queries.

Every sink here is restart-safe: the Parquet file sink commits each micro-batch to its
``_spark_metadata`` log, so a batch that fails part-way leaves no visible files and a
restart from the checkpoint writes it again exactly once. Readers of a sink folder go
through that log (``spark.read`` on the folder does so by itself) and name the schema, so
that tenant ids stay text and a sink without rows reads as an empty table.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def to_parquet(
    df: DataFrame,
    path: str,
    checkpoint: str,
    mode: str = "append",
    partition_by: tuple[str, ...] = (),
    name: str | None = None,
    available_now: bool = True,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query writing ``df`` to a Parquet folder, exactly once per batch."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    writer = _trigger(writer, available_now, trigger_interval)
    return writer.start()


def to_batches(
    df: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
    name: str | None = None,
    available_now: bool = True,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query handing each micro-batch to ``fn(batch, batch_id)``.

    ``fn`` must be idempotent per ``batch_id``: after a failure the same batch is handed
    over again.
    """
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        writer = writer.queryName(name)
    writer = _trigger(writer, available_now, trigger_interval)
    return writer.start()


def to_rows(df: DataFrame, fn: Callable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a query calling ``fn(row)`` on the executors for every row (at least once).

    The callback's module is shipped with it by value, so executors need not have the
    caller's package installed to run it.
    """
    module = sys.modules.get(getattr(fn, "__module__", None) or type(fn).__module__)
    if module is not None and module.__name__ != "__main__":
        cloudpickle.register_pickle_by_value(module)
    writer = df.writeStream.foreach(fn).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, None).start()


def to_kafka(
    df: DataFrame,
    servers: str,
    checkpoint: str,
    topic: str | None = None,
    available_now: bool = True,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query publishing ``value`` (and ``key``, ``topic`` when present) to Kafka.

    Without ``topic`` each row names its own topic in a ``topic`` column, so one query
    serves every tenant's topic. Delivery is at least once; readers dedupe by key where
    that matters. Needs the Spark Kafka connector on the classpath.
    """
    writer = df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("checkpointLocation", checkpoint)
    if topic:
        writer = writer.option("topic", topic)
    return _trigger(writer, available_now, trigger_interval).start()


def publish_kafka(df: DataFrame, servers: str, topic: str | None = None) -> None:
    """Publish a batch of rows with ``value`` (and ``key``, ``topic``) to Kafka."""
    writer = df.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()


def preview(df: DataFrame, rows: int = 20, sink: str = "console", name: str | None = None) -> StreamingQuery:
    """Show each micro-batch: ``console`` prints it, ``memory`` keeps it as table ``name``."""
    writer = df.writeStream.format(sink).outputMode("append")
    if sink == "console":
        writer = writer.option("numRows", str(rows)).option("truncate", "false")
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def run_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to finish; raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")


def wait_any(queries: list[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Block until one of ``queries`` stops, then stop the others (the app's lifetime).

    Other queries of the session, running or finished, do not matter. The failure of a
    query is raised.
    """
    try:
        while not any([q.awaitTermination(poll_seconds / len(queries)) for q in queries]):
            pass
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
