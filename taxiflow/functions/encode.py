"""Encode rows as JSON text: trip messages, ingest records, result and error records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxiflow.functions.trip_schema import TIME_TEXT_FORMAT

KEEP_NULLS = {"ignoreNullFields": "false"}


def time_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS`` in the session time zone (UTC for every job here)."""
    return F.date_format(ts, TIME_TEXT_FORMAT)


def nan_to_null(value: Column, dtype: T.DataType) -> Column:
    """A floating value with NaN replaced by NULL; other types unchanged.

    JSON has no NaN, and ``to_json`` would write it bare, which no reader accepts.
    """
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.nanvl(value, F.lit(None).cast(dtype))
    return value


def json_struct(columns: list[tuple[str, Column, T.DataType]]) -> Column:
    """JSON object text of named values, NULLs (and NaNs) written as null and times as text."""
    parts = []
    for name, col, dtype in columns:
        if isinstance(dtype, T.TimestampType):
            col = time_text(col)
        col = nan_to_null(col, dtype)
        parts.append(col.alias(name))
    return F.to_json(F.struct(*parts), KEEP_NULLS)


def json_record(df_schema: T.StructType, names: list[str]) -> Column:
    """JSON object text of the named columns of a frame, in the given order."""
    types = {f.name: f.dataType for f in df_schema.fields}
    return json_struct([(n, F.col(n), types[n]) for n in names])
