"""Every job runs over the sample tables, and the batch and streaming forms agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from taxiflow.plans import history, messages, streams, windows


def test_valid_and_rejected_cover_every_message(spark, tables):
    total = messages.message_envelopes(spark, tables).count()
    assert messages.validate_trip_messages(spark, tables).count() + messages.rejected_trip_messages(spark, tables).count() == total


def test_stream_table_equals_batch_table(spark, tables):
    streamed = streams.stream_trip_table(spark, tables)
    batch = history.latest_trips(messages.enrich_trip_messages(spark, tables))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_windows_are_the_closed_batch_windows(spark, tables):
    streamed = streams.stream_window_averages(spark, tables)
    batch = windows.sliding_averages(spark, tables)
    closed_until = messages.enrich_trip_messages(spark, tables).agg(F.max("tpep_dropoff_datetime")).first()[0]
    closed = batch.where(F.col("window_end") <= F.lit(closed_until) - F.expr("INTERVAL 10 MINUTES"))
    assert streamed.count() == closed.count()
    assert streamed.exceptAll(closed).count() == 0


def test_memory_preview_shows_each_batch(spark, tables):
    from taxiflow.streaming import sinks
    from taxiflow.streaming.pipeline import enriched_stream

    query = sinks.preview(enriched_stream(streams.message_stream(spark, tables)), sink="memory", name="preview_trips")
    try:
        query.processAllAvailable()
        shown = spark.table("preview_trips").count()
    finally:
        query.stop()
    assert shown == messages.enrich_trip_messages(spark, tables).count()
