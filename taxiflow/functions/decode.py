"""Decode trip payloads: JSON text to the 17 typed fields plus a corrupt flag.

Rules, shared by every path that reads a trip message:

* the payload must be one JSON object and nothing else; anything else (empty, cut off,
  ``null``, an array, a second object, text after the object, single quotes) gives
  ``corrupt`` true and all fields NULL;
* field names match exactly; absent fields and JSON nulls are NULL;
* integer fields take JSON integers only, double fields JSON numbers (NaN becomes NULL),
  times take ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction of up to six digits;
* a value of the wrong kind is NULL and marks the row ``corrupt``.

The work is one ``from_json`` per row, evaluated in the JVM inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxiflow.functions.trip_schema import TIME_PARSE_FORMAT, TIME_TEXT_PATTERN, TRIP_FIELDS

CORRUPT_FIELD = "_corrupt_record"

_TIME_FIELDS = [n for n, t in TRIP_FIELDS if isinstance(t, T.TimestampType)]
_DOUBLE_FIELDS = [n for n, t in TRIP_FIELDS if isinstance(t, T.DoubleType)]

_TEXT_FIELDS = [n for n, t in TRIP_FIELDS if isinstance(t, T.StringType)]

# Times are read as text first, so that their format can be checked exactly.
# Spark stops reading at the end of the first JSON value. Each payload is therefore read
# as the ``trip`` of an outer object whose ``length`` comes after it: when anything
# follows the payload's object, the length is not found in its place.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip", T.StructType([T.StructField(n, T.StringType() if n in _TIME_FIELDS else t) for n, t in TRIP_FIELDS])),
        T.StructField("length", T.IntegerType()),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]
)
# Text of a JSON value that was not a string: a number, true, false, an object or an array.
NOT_TEXT = r"^(true|false|-?[0-9]|-?Infinity|NaN|\{|\[)"


def parse_time_text(text: Column) -> Column:
    """Strict UTC time from ``yyyy-MM-ddTHH:mm:ss[.f{1,6}]``; NULL when it does not read."""
    return F.when(
        text.rlike(TIME_TEXT_PATTERN), F.try_to_timestamp(text, F.lit(TIME_PARSE_FORMAT))
    )


def _quoted(payload: Column, field: str) -> Column:
    """True when the payload gives ``field`` a string value."""
    return payload.rlike('"' + field + r'"\s*:\s*"')


def enclosed(payload: Column) -> Column:
    """The payload as ``trip`` of an outer object, followed by the payload's ``length``."""
    return F.concat(F.lit('{"trip":'), payload, F.lit(',"length":'), F.length(payload), F.lit("}"))


def decode_trip(payload: Column) -> Column:
    """Struct of the typed trip fields, the payload's length and what could not be read, from JSON text."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, "allowSingleQuotes": "false"}
    return F.from_json(enclosed(payload), RAW_TRIP_SCHEMA, options)


def parsed_columns(raw: Column, payload: Column) -> list[Column]:
    """What is costly to read from the struct of ``decode_trip``: each time, and whether a text was no text in the payload.

    Both the fields and the corrupt flag need these, so the caller keeps them as columns.
    """
    trip = raw["trip"]
    times = [parse_time_text(trip[name]).alias(f"_time_{name}") for name in _TIME_FIELDS]
    texts = [(trip[name].rlike(NOT_TEXT) & ~_quoted(payload, name)).alias(f"_other_{name}") for name in _TEXT_FIELDS]
    return times + texts


def decoded_columns(raw: Column, payload: Column) -> list[Column]:
    """Typed columns from the struct that ``decode_trip`` produced and the ``parsed_columns``: corrupt, then the fields."""
    fields: list[Column] = []
    trip = raw["trip"]
    bad: list[Column] = [trip.isNull(), raw[CORRUPT_FIELD].isNotNull(), ~raw["length"].eqNullSafe(F.length(payload))]
    whole = raw["length"].isNotNull()
    for name, _ in TRIP_FIELDS:
        value = trip[name]
        if name in _TIME_FIELDS:
            parsed = F.col(f"_time_{name}")
            bad.append(whole & value.isNotNull() & parsed.isNull())
            value = parsed
        elif name in _DOUBLE_FIELDS:
            # Quoted "NaN" and "Infinity" read as numbers; any quoted number is of the wrong kind.
            is_nan = F.isnan(value)
            quoted = (is_nan | (F.abs(value) == float("inf"))) & _quoted(payload, name)
            bad.append(whole & quoted)
            value = F.when(~is_nan & ~quoted, value)
        elif name in _TEXT_FIELDS:
            # Values of other kinds read as their text.
            other = F.col(f"_other_{name}")
            bad.append(whole & other)
            value = F.when(~other, value)
        fields.append(F.when(whole, value).alias(name))
    corrupt = F.coalesce(bad[0], F.lit(False))
    for flag in bad[1:]:
        corrupt = corrupt | F.coalesce(flag, F.lit(False))
    return [corrupt.alias("corrupt")] + fields
