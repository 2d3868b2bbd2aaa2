"""Stream the landing folder: each new CSV file is read once and loaded into the keyed tables.

The file source records every file it has handed over in the query's checkpoint, so a
restart resumes with the files not yet read: none twice, none skipped. A file is read
whole and split into numbered lines, then goes through the same scan, quarantine and
enrichment as a batch load. Each micro-batch is written under its own batch folder with
overwrite, so a batch replayed after a failure replaces its earlier attempt.

The keyed table is the stored versions read through ``latest_per_key`` ordered by file
name and line number, so the result does not depend on the order in which files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from taxiflow.functions.trip_schema import ENRICHED_COLUMNS, ENRICHED_FIELDS
from taxiflow.operators import landing
from taxiflow.sources.landing import file_lines, relative_name
from taxiflow.streaming import sinks
from taxiflow.streaming.pipeline import AppPaths

# Files handed to one micro-batch; the rest wait for the next one.
FILES_PER_TRIGGER = 64
VERSION_SCHEMA = T.StructType(
    [
        T.StructField("tenant_id", T.StringType()),
        *[T.StructField(name, dtype) for name, dtype in ENRICHED_FIELDS],
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)


def landed_files(spark: SparkSession, root: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A stream of ``file_name`` and whole file ``text`` for every CSV file under ``root``.

    ``file_name`` is the path relative to the parent of ``root``, so a root named
    ``landing`` yields names like ``landing/<tenant>/<date>/<name>.csv``.
    """
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", str(files_per_trigger))
        .load(root)
    )
    return files.select(relative_name(spark, root).alias("file_name"), F.col("value").alias("text"))


def _load_batch(paths: AppPaths):
    def load(batch: DataFrame, batch_id: int) -> None:
        scanned = landing.scan_lines(file_lines(batch), keep_line=True).persist()
        try:
            landing.rejected_lines(scanned).write.mode("overwrite").parquet(f"{paths.sink('rejected')}/batch={batch_id}")
            rows = landing.loadable_trips(scanned).select("tenant_id", *ENRICHED_COLUMNS, *landing.LOAD_ORDER)
            # A file belongs to one tenant, so the tasks that read the files write few folders each.
            rows.write.mode("overwrite").partitionBy("tenant_id").parquet(f"{paths.sink('versions')}/batch={batch_id}")
        finally:
            scanned.unpersist()

    return load


def start_landing_load(spark: SparkSession, root: str, paths: AppPaths, available_now: bool = True) -> StreamingQuery:
    """Start the checkpointed load of every new file under ``root``."""
    return sinks.to_batches(
        landed_files(spark, root), _load_batch(paths), paths.checkpoint("landing"), name=None, available_now=available_now
    )


def read_landed_table(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """The keyed trip tables: per tenant and trip key, the line greatest by file and line."""
    versions = spark.read.schema(VERSION_SCHEMA).parquet(paths.sink("versions"))
    return landing.keyed_load(versions)


def read_landed_rejects(spark: SparkSession, paths: AppPaths) -> DataFrame:
    return spark.read.parquet(paths.sink("rejected")).drop("batch")
