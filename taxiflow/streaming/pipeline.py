"""The tenant stream app: one message source, a table branch, a window branch, dead letters.

Each branch is its own streaming query with its own checkpoint, so each keeps its own
progress and a restart resumes it where it stopped. The branches share the decode path
(``taxiflow.operators.trips``) and differ only in what they keep and where they write.

* table branch: every valid enriched trip is appended to the trip store with its
  envelope order; the keyed table is the store read through ``latest_per_key``. No
  watermark applies, so late trips are stored too.
* window branch: watermarked sliding-window means in append mode; each window is
  written once, when the watermark passes its end.
* dead-letter branch: rejected messages become error records on the error sink.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from taxiflow.functions.trip_schema import ENRICHED_COLUMNS, ENRICHED_FIELDS, ENVELOPE_SCHEMA, TRIP_KEY
from taxiflow.operators import records
from taxiflow.operators.keyed import latest_per_key
from taxiflow.operators.trips import decode_messages, rejected_trips, valid_condition
from taxiflow.functions.enrich import enrich
from taxiflow.operators.windows import WATERMARK_DELAY, window_means
from taxiflow.streaming import sinks

STORED_KEY = ["tenant_id", *TRIP_KEY]
STORED_COLUMNS = ["tenant_id", *ENRICHED_COLUMNS]
STORE_ORDER = ["timestamp", "partition", "offset"]
STORE_SCHEMA = T.StructType(
    [
        T.StructField("tenant_id", T.StringType()),
        *[T.StructField(name, dtype) for name, dtype in ENRICHED_FIELDS],
        *[ENVELOPE_SCHEMA[name] for name in STORE_ORDER],
    ]
)
WINDOWED_VALUES = ["pulocationid", "driving_time_per_km", "fare_per_km"]


@dataclass(frozen=True)
class AppPaths:
    """Folders of one app deployment: sinks and one checkpoint per branch."""

    root: str

    def sink(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"


def enriched_stream(messages: DataFrame) -> DataFrame:
    """Valid messages with envelope columns, the 17 fields and the 3 derived fields."""
    decoded = decode_messages(messages)
    valid = decoded.where(valid_condition()).drop("corrupt")
    return enrich(valid)


def store_rows(enriched: DataFrame) -> DataFrame:
    """Rows of the trip store: the stored columns and the envelope order.

    Rows are written by the task that read them: a tenant has its own topics, so a task
    holds few tenants, no shuffle is needed, and a hot tenant's writers grow with its batch.
    A period filter on dropoff (``load_trips``) is pushed to the Parquet scan, where
    row-group statistics skip what lies outside; ``compact`` rewrites the store sorted.
    """
    return enriched.select(*STORED_COLUMNS, *STORE_ORDER)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Every stored version of every trip, with its envelope order."""
    return spark.read.schema(STORE_SCHEMA).parquet(store)


def read_trip_table(spark: SparkSession, store: str) -> DataFrame:
    """The keyed trip table: per tenant and trip key, the row of the latest message."""
    versions = read_store(spark, store)
    values = [c for c in ENRICHED_COLUMNS if c not in TRIP_KEY]
    return latest_per_key(versions, STORED_KEY, values, STORE_ORDER).select(*STORED_COLUMNS)


def start_table_branch(messages: DataFrame, paths: AppPaths, available_now: bool = True) -> StreamingQuery:
    """Append every valid enriched trip to the store, one folder per tenant."""
    return sinks.to_parquet(
        store_rows(enriched_stream(messages)),
        paths.sink("trips"),
        paths.checkpoint("trips"),
        partition_by=("tenant_id",),
        available_now=available_now,
    )


def window_stream(
    messages: DataFrame,
    keys: tuple[str, ...] = ("tenant_id",),
    dedupe: bool = False,
    period: tuple[str, str] | None = None,
    delay: str = WATERMARK_DELAY,
    count: str | None = None,
) -> DataFrame:
    """Watermarked sliding-window means of the enriched trips of a message stream.

    ``period`` keeps only trips with dropoff in ``[start, end)`` before the watermark, so
    stray dates move neither the windows nor the watermark. ``dedupe`` counts each tenant
    and trip key once, by its first message in envelope order, whichever is read first;
    the key holds the event time, so its state expires with the watermark. ``count`` names
    an added column with the number of trips.
    """
    trips = enriched_stream(messages)
    if period is not None:
        trips = trips.where(in_period(period))
    trips = trips.withWatermark("tpep_dropoff_datetime", delay)
    if dedupe:
        trips = latest_per_key(trips, STORED_KEY, WINDOWED_VALUES, STORE_ORDER, earliest=True)
    return window_means(trips, keys=keys, count=count)


def in_period(period: tuple[str, str]) -> F.Column:
    start, end = period
    t = F.col("tpep_dropoff_datetime")
    return (t >= F.lit(start).cast("timestamp")) & (t < F.lit(end).cast("timestamp"))


def start_window_branch(
    messages: DataFrame,
    paths: AppPaths,
    name: str = "windows",
    keys: tuple[str, ...] = ("tenant_id",),
    dedupe: bool = False,
    period: tuple[str, str] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Write each closed window once (append mode) to the window sink, by tenant."""
    return sinks.to_parquet(
        window_stream(messages, keys=keys, dedupe=dedupe, period=period),
        paths.sink(name),
        paths.checkpoint(name),
        partition_by=("tenant_id",),
        available_now=available_now,
    )


def start_result_branch(messages: DataFrame, paths: AppPaths, available_now: bool = True) -> StreamingQuery:
    """Encode each closed window as a result message, one folder per tenant's result topic."""
    results = records.window_result_messages(window_stream(messages))
    return sinks.to_parquet(
        results, paths.sink("results"), paths.checkpoint("results"), partition_by=("tenant_id",), available_now=available_now
    )


def start_dead_letter_branch(messages: DataFrame, paths: AppPaths, available_now: bool = True) -> StreamingQuery:
    """Write an error record for every rejected message to the error sink, by tenant."""
    rejected = rejected_trips(decode_messages(messages, keep=("payload",)))
    errors = records.dead_letters(rejected, with_time=True)
    return sinks.to_parquet(
        errors, paths.sink("errors"), paths.checkpoint("errors"), partition_by=("tenant_id",), available_now=available_now
    )


def start_out_of_period_branch(
    messages: DataFrame, paths: AppPaths, period: tuple[str, str], available_now: bool = True
) -> StreamingQuery:
    """Set aside valid trips dated outside ``period`` on a rejects sink."""
    trips = enriched_stream(messages).where(~in_period(period))
    return sinks.to_parquet(
        trips, paths.sink("out_of_period"), paths.checkpoint("out_of_period"), available_now=available_now
    )


def start_app(
    spark: SparkSession, messages: DataFrame, paths: AppPaths, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the table, window and dead-letter branches over one message source."""
    return [
        start_table_branch(messages, paths, available_now),
        start_window_branch(messages, paths, available_now=available_now),
        start_dead_letter_branch(messages, paths, available_now),
    ]


def run_app(spark: SparkSession, messages: DataFrame, paths: AppPaths, available_now: bool = True) -> None:
    """Run the app until one branch stops (all input consumed, with ``available_now``)."""
    queries = start_app(spark, messages, paths, available_now)
    if available_now:
        sinks.run_all(queries)
    else:
        sinks.wait_any(queries)
