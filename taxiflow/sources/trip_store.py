"""A trip store partitioned by date: versions of trips, read by period or by the days a run touched.

The store only grows. Each row is one version of a trip with its envelope order, and the latest
version of a key is the trip. A reader that names a period lists and opens the folders of its days
alone; a folder per day and run also tells new rows from those of earlier runs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxiflow.operators.history import period_filter
from taxiflow.streaming.pipeline import STORE_SCHEMA, store_rows

DAY = "stored_date"
RUN = "stored_run"
_SCHEMA = T.StructType([*STORE_SCHEMA, T.StructField(DAY, T.DateType()), T.StructField(RUN, T.IntegerType())])


def append_versions(enriched: DataFrame, store: str, day_of: str = "tpep_dropoff_datetime", run: int = 0) -> None:
    """Add versions of trips under the UTC date of ``day_of``; a busy day is spread over several writers."""
    rows = store_rows(enriched).select("*", F.to_date(day_of).alias(DAY), F.lit(run).alias(RUN))
    rows.hint("rebalance", DAY).write.mode("append").partitionBy(DAY, RUN).parquet(store)


def read_versions(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(store)


def read_period(spark: SparkSession, store: str, start: str, end: str, day_of: str = "tpep_dropoff_datetime") -> DataFrame:
    """Versions with ``day_of`` in ``[start, end)``, from the folders of those days; the store must be partitioned by it."""
    first, last = (F.to_date(F.lit(t).cast("timestamp")) for t in (start, end))
    return period_filter(read_versions(spark, store).where(F.col(DAY).between(first, last)), start, end, day_of)


def touched_days(spark: SparkSession, store: str, after_run: int) -> list[date]:
    """The days that runs after ``after_run`` wrote to: folder names, at most one per calendar day."""
    days = read_versions(spark, store).where(F.col(RUN) > after_run).select(DAY).distinct()
    return sorted(r[0] for r in days.collect())
