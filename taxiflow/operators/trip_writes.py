"""One order for all writes to the tenants' trip tables, whichever route they take.

Landed CSV lines and streamed messages write a whole row; a row of a batch request writes only the
columns it names, and a named null clears one. A write knows its place ``at`` in the common order,
and each column keeps its last write.

The state of a key is its last whole row and the single columns written after it. Merging states
takes the latest of each, so it does not matter how writes are grouped, in which order the groups
come, or whether one comes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxiflow.functions.trip_schema import ENRICHED_COLUMNS, ENRICHED_TYPES, TRIP_KEY
from taxiflow.operators.ingest import UPSERT_KEY, UPSERT_VALUES

AT = "struct<route:int,time:timestamp,kind:int,file:string,first:bigint,second:bigint>"
_CELLS = ",".join(f"{c}:struct<at:{AT},value:{ENRICHED_TYPES[c].simpleString()}>" for c in UPSERT_VALUES)
#: Rows of a trip table, with what a later merge needs to know: when the row and newer single columns were written.
TABLE_SCHEMA = ", ".join(
    ["tenant_id string", "table_name string", *(f"{c} {ENRICHED_TYPES[c].simpleString()}" for c in ENRICHED_COLUMNS), f"row_at {AT}", f"cells struct<{_CELLS}>"]
)
_STATE = [*UPSERT_KEY, "whole", "cells"]


def _at(route: int, time: Column, kind: int, file: Column, first: Column, second: Column) -> Column:
    names = ("route", "time", "kind", "file", "first", "second")
    parts = (F.lit(route), time, F.lit(kind), file, first.cast("long"), second.cast("long"))
    return F.struct(*[p.alias(n) for n, p in zip(names, parts)])


def line_at() -> Column:
    """Landed lines come before everything else, by file and line."""
    return _at(0, F.lit("1970-01-01").cast("timestamp"), 0, F.col("file_name"), F.col("line_no"), F.lit(0))


def message_at() -> Column:
    return _at(1, F.col("timestamp"), 0, F.lit(""), F.col("partition"), F.col("offset"))


def request_at() -> Column:
    """Requests go by arrival among the messages, after those of the same time."""
    return _at(1, F.col("received_at"), 1, F.lit(""), F.col("request_id"), F.col("row_index"))


def _whole(at: Column, columns: dict[str, Column]) -> Column:
    return F.struct(at.alias("at"), *[columns[c].alias(c) for c in UPSERT_VALUES])


def whole_rows(trips: DataFrame, at: Column, tables: DataFrame) -> DataFrame:
    """Writes of whole trips to their tenants' ``tables``; columns that a table lacks stay NULL."""
    known = trips.join(tables.select("tenant_id", "table_name", "column_names"), "tenant_id")
    columns = {c: F.when(F.array_contains("column_names", c), F.col(c)) for c in UPSERT_VALUES}
    return known.select(*UPSERT_KEY, _whole(at, columns).alias("whole"), F.lit(None).cast(f"struct<{_CELLS}>").alias("cells"))


def named_columns(writes: DataFrame) -> DataFrame:
    """Accepted rows of batch requests as writes of the columns in ``named``."""
    cell = {c: F.when(F.array_contains("named", c), F.struct(request_at().alias("at"), F.col(c).alias("value"))).alias(c) for c in UPSERT_VALUES}
    whole = ",".join([f"at:{AT}", *(f"{c}:{ENRICHED_TYPES[c].simpleString()}" for c in UPSERT_VALUES)])
    return writes.select(*UPSERT_KEY, F.lit(None).cast(f"struct<{whole}>").alias("whole"), F.struct(*cell.values()).alias("cells"))


def state_of_table(rows: DataFrame) -> DataFrame:
    """The rows of a table as writes again: a newer single column hides the row's own value for good."""
    whole = F.when(F.col("row_at").isNotNull(), _whole(F.col("row_at"), {c: F.col(c) for c in UPSERT_VALUES}))
    return rows.select(*UPSERT_KEY, whole.alias("whole"), "cells")


def merge_writes(writes: DataFrame) -> DataFrame:
    """One table row per key written; a hot key costs one row per task in the shuffle."""
    latest = writes.select(*_STATE).groupBy(*UPSERT_KEY).agg(F.max("whole").alias("whole"), *[F.max(F.col("cells")[c]).alias(f"_{c}") for c in UPSERT_VALUES])
    values, cells = [], []
    for c in UPSERT_VALUES:
        cell = F.col(f"_{c}")
        newer = cell.isNotNull() & (F.col("whole").isNull() | (cell["at"] > F.col("whole")["at"]))
        values.append(F.when(newer, cell["value"]).otherwise(F.col("whole")[c]).alias(c))
        cells.append(F.when(newer, cell).alias(c))
    rows = latest.select(*UPSERT_KEY, *values, F.col("whole")["at"].alias("row_at"), F.struct(*cells).alias("cells"))
    return rows.select("tenant_id", "table_name", *TRIP_KEY, *UPSERT_VALUES, "row_at", "cells")
