"""Streaming jobs over the message table, run to completion and read back from their sinks.

Each job streams ``trip_messages.parquet`` from the table folder (a new file there is new
messages), writes through checkpointed sinks under a new folder of the shared root, and
returns the sink's content once all available input has been processed. On a live
deployment the same ``start_*`` functions run with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxiflow.functions.trip_schema import ENVELOPE_COLUMNS, TRIP_COLUMNS
from taxiflow.operators import records
from taxiflow.operators.trips import enriched_trips
from taxiflow.plans.common import stored, table_path
from taxiflow.session import new_run_dir, use_utc
from taxiflow.sources.messages import stream_messages
from taxiflow.streaming import corrections, estimates, incidents, metering, sinks
from taxiflow.streaming import pipeline as P

ARCHIVE_COLUMNS = [*ENVELOPE_COLUMNS, "corrupt", *TRIP_COLUMNS, "dropoff_date"]
EXPECTED_PERIOD = ("2031-01-01 00:00:00", "2031-03-01 00:00:00")
RESULT_SCHEMA = "tenant_id string, window_start timestamp, topic string, value string"
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, avg_driving_time_per_km double, avg_fare_per_km double"


def message_stream(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return stream_messages(spark, table_path(folder, "trip_messages"))


def _windows(spark: SparkSession, paths: P.AppPaths, keys: str = "tenant_id string") -> DataFrame:
    return spark.read.schema(f"{keys}, {WINDOW_SCHEMA}").parquet(paths.sink("windows"))


def _paths(spark: SparkSession, job: str) -> P.AppPaths:
    return P.AppPaths(new_run_dir(spark, job))


def stream_window_averages(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship: watermarked 20-minute sliding-window means per tenant, each closed window once."""
    paths = _paths(spark, "windows")
    sinks.run_all([P.start_window_branch(message_stream(spark, folder), paths)])
    return _windows(spark, paths)


def stream_keyed_window_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming sliding-window means per tenant and pickup zone."""
    paths = _paths(spark, "zone-windows")
    q = P.start_window_branch(message_stream(spark, folder), paths, keys=("tenant_id", "pulocationid"))
    sinks.run_all([q])
    return _windows(spark, paths, "tenant_id string, pulocationid bigint")


def stream_dedupe_window_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming sliding-window means counting each tenant and trip key once."""
    paths = _paths(spark, "dedupe-windows")
    sinks.run_all([P.start_window_branch(message_stream(spark, folder), paths, dedupe=True)])
    return _windows(spark, paths)


def bounded_window_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming sliding-window means over trips dated in the expected period; others set aside."""
    paths = _paths(spark, "bounded-windows")
    stream = message_stream(spark, folder)
    sinks.run_all(
        [
            P.start_window_branch(stream, paths, period=EXPECTED_PERIOD),
            P.start_out_of_period_branch(stream, paths, EXPECTED_PERIOD),
        ]
    )
    return _windows(spark, paths)


def publish_counted_windows(stream: DataFrame, paths: P.AppPaths) -> None:
    """Publish the window means of all that ``stream`` offers now, with the number of trips in each."""
    windows = P.window_stream(stream, period=EXPECTED_PERIOD, count="trips")
    sinks.run_all([sinks.to_parquet(windows, paths.sink("counted_windows"), paths.checkpoint("counted_windows"))])


def correct_windows(spark: SparkSession, history: DataFrame, paths: P.AppPaths) -> DataFrame:
    """Correct the published windows that some trips of the message ``history`` came too late for.

    The corrections are stored, and published as messages on each tenant's result topic.
    """
    published = spark.read.schema(f"tenant_id string, {WINDOW_SCHEMA}, trips bigint").parquet(paths.sink("counted_windows"))
    found = corrections.window_corrections(published, enriched_trips(history).where(P.in_period(EXPECTED_PERIOD)))
    found = stored(spark, found, paths.sink("corrections"))
    records.window_result_messages(found).write.partitionBy("tenant_id").parquet(paths.sink("corrected_results"))
    return found


def metered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and bytes per tenant and day as the stream delivers them, each replayed envelope counted once."""
    paths = _paths(spark, "meter")
    sinks.run_all([metering.start_meter(message_stream(spark, folder), paths)])
    return metering.daily_usage(spark, paths)


def window_result_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship's closed windows as result messages on each tenant's result topic."""
    paths = _paths(spark, "results")
    sinks.run_all([P.start_result_branch(message_stream(spark, folder), paths)])
    return spark.read.schema(RESULT_SCHEMA).parquet(paths.sink("results"))


def stream_trip_table(spark: SparkSession, folder: str) -> DataFrame:
    """Valid enriched trips streamed into the keyed trip store; rejected messages to dead letters."""
    paths = _paths(spark, "trip-table")
    stream = message_stream(spark, folder)
    sinks.run_all([P.start_table_branch(stream, paths), P.start_dead_letter_branch(stream, paths)])
    return P.read_trip_table(spark, paths.sink("trips"))


def tenant_stream_app(spark: SparkSession, folder: str) -> DataFrame:
    """The whole app over one source: trip store, window means and dead letters; returns the windows."""
    paths = _paths(spark, "app")
    P.run_app(spark, message_stream(spark, folder), paths)
    return _windows(spark, paths)


def dead_letter_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected message published as an error record on its tenant's error sink."""
    from taxiflow.streaming import errors as E

    paths = _paths(spark, "dead-letters")
    sinks.run_all([P.start_dead_letter_branch(message_stream(spark, folder), paths)])
    return E.read_errors(spark, paths.sink("errors")).select(
        "tenant_id", "error_type", "message", "topic", "partition", "offset", "record"
    )


def error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters published by the stream, consumed as a second stream and counted."""
    from taxiflow.streaming import errors as E

    paths = _paths(spark, "error-log")
    sinks.run_all([P.start_dead_letter_branch(message_stream(spark, folder), paths)])
    counts = paths.sink("error_counts")
    sinks.run_all([E.start_error_counts(E.stream_errors(spark, paths.sink("errors")), counts, paths.checkpoint("error_counts"))])
    return E.read_error_counts(spark, counts)


def _health_run(spark: SparkSession, folder: str) -> DataFrame:
    from taxiflow.streaming import health

    paths = _paths(spark, "health")
    query = health.start_health(message_stream(spark, folder), paths)
    sinks.run_all([query])
    return spark.read.parquet(paths.sink("metrics"))


def stream_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: received, decoded, bytes, delivered, errors, processing time, success rate."""
    from taxiflow.streaming import health

    return health.health_report(_health_run(spark, folder))


def processing_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: delivered messages and the time from their arrival to their delivery."""
    from taxiflow.streaming import health

    return health.latency_report(_health_run(spark, folder))


def compact_trip_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stream trips into the store, then rewrite it as a snapshot of the current rows."""
    from taxiflow.streaming import tables

    paths = _paths(spark, "compact")
    sinks.run_all([P.start_table_branch(message_stream(spark, folder), paths)])
    name = "trip_snapshot_" + paths.root.rstrip("/").rsplit("-", 1)[-1]
    return tables.compact(spark, paths.sink("trips"), paths.sink("snapshots"), name)


def archive_topic_history(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct envelopes, decoded, archived by tenant and dropoff date; resumable by offset."""
    from taxiflow.operators.trips import decode_messages
    from taxiflow.plans.common import messages
    from taxiflow.streaming import tables

    archive = new_run_dir(spark, "archive")
    decoded = decode_messages(messages(spark, folder))
    tables.archive_new_messages(decoded, archive, spark)
    return spark.read.schema(tables.archive_schema(decoded)).parquet(archive).select(*ARCHIVE_COLUMNS)


def row_callback_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Each enriched trip of the stream handed to a per-row callback; returns what it received.

    The callback writes JSON lines to a folder under the shared root, so this job needs
    that root on a file system the executors mount.
    """
    from taxiflow.streaming.callbacks import JsonLinesWriter

    out = new_run_dir(spark, "row-sink")
    query = sinks.to_rows(P.enriched_stream(message_stream(spark, folder)), JsonLinesWriter(out + "/rows"), out + "/_checkpoint")
    sinks.run_all([query])
    return spark.read.schema(P.enriched_stream(message_stream(spark, folder)).schema).json(out + "/rows/*.jsonl")


def alert_triggered_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips summarised for every tenant hour whose error rate raises an alert."""
    from taxiflow.streaming import alerts

    paths = _paths(spark, "alerts")
    stream = message_stream(spark, folder)
    sinks.run_all([P.start_table_branch(stream, paths)])
    query = alerts.start_alert_analysis(stream, paths, lambda: P.read_trip_table(spark, paths.sink("trips")))
    sinks.run_all([query])
    return alerts.read_alert_analysis(spark, paths)


def live_trip_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Driving time and fare of each trip under way, from the tenant's last 20 minutes as known at its pickup."""
    paths = _paths(spark, "estimates")
    sinks.run_all([estimates.start_estimates(message_stream(spark, folder), paths)])
    return estimates.read_estimates(spark, paths)


def _error_watch(spark: SparkSession, folder: str) -> P.AppPaths:
    paths = _paths(spark, "error-watch")
    sinks.run_all([incidents.start_error_watch(message_stream(spark, folder), paths)])
    return paths


def error_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Tenant hours in which more than 5% of messages fail validation; each alert is an event as its hour settles."""
    return incidents.read_alerts(spark, _error_watch(spark, folder))


def error_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of alert hours, one incident each, opened and closed by an event."""
    return incidents.read_incidents(spark, _error_watch(spark, folder))
