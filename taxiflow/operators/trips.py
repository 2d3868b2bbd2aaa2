"""Decode, validate and enrich trip messages.

``decode_messages`` -> ``split_valid`` -> ``enrich`` is the path every message takes, in
batch and in streams alike. Everything is expressed with built-in expressions, so the
whole path runs as one codegen stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxiflow.functions.decode import decode_trip, decoded_columns, parsed_columns
from taxiflow.functions.enrich import enrich
from taxiflow.functions.trip_schema import ENVELOPE_COLUMNS, REQUIRED_FIELDS, TRIP_COLUMNS
from taxiflow.sources.messages import tenant_of_topic, utf8_text


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Envelope columns, ``corrupt`` and the 17 typed trip fields, one row per message.

    ``keep`` names extra columns to carry along (``payload`` for the message text).

    The parsed struct is produced by ``inline`` over a one-element array. Catalyst treats
    expressions as cheap when it pushes a filter below a projection, so a validity filter
    on the decoded fields would otherwise be rewritten into several more ``from_json``
    calls per row; a filter on a generator's output stays above it, and every row is
    parsed exactly once. The times are parsed in a second such step, for the fields and ``corrupt`` alike.

    The checks of all fields together make a Java method of more than 8,000 bytes, which the JVM never
    compiles. The setting made here lets Spark run such a step from smaller methods instead.
    """
    messages.sparkSession.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    payload = utf8_text(F.col("value"))
    staged = messages.select(
        tenant_of_topic(F.col("topic")).alias("tenant_id"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        payload.alias("payload"),
        *[c for c in keep if c != "payload"],
    ).select("*", F.inline(F.array(F.struct(decode_trip(F.col("payload")).alias("_raw")))))
    staged = staged.select("*", F.inline(F.array(F.struct(*parsed_columns(F.col("_raw"), F.col("payload"))))))
    return staged.select(*ENVELOPE_COLUMNS, *decoded_columns(F.col("_raw"), F.col("payload")), *keep)


def valid_condition(required: list[str] = REQUIRED_FIELDS) -> Column:
    """A decoded message is valid when it is not corrupt and carries every required field."""
    cond = ~F.col("corrupt")
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return cond


def rejection_reason(required: list[str] = REQUIRED_FIELDS) -> Column:
    """The first reason a decoded message fails: ``corrupt`` or ``missing_<field>``; NULL when valid."""
    expr = F.when(F.col("corrupt"), F.lit("corrupt"))
    for name in required:
        expr = expr.when(F.col(name).isNull(), F.lit(f"missing_{name}"))
    return expr


def with_validity(decoded: DataFrame, required: list[str] = REQUIRED_FIELDS) -> DataFrame:
    """Add ``reason`` (NULL for valid messages) in the same projection as the decode."""
    return decoded.select("*", rejection_reason(required).alias("reason"))


def valid_trips(decoded: DataFrame, required: list[str] = REQUIRED_FIELDS) -> DataFrame:
    """Valid messages, envelope columns and the 17 fields, without ``corrupt``."""
    return decoded.where(valid_condition(required)).select(*ENVELOPE_COLUMNS, *TRIP_COLUMNS)


def rejected_trips(decoded_with_payload: DataFrame, required: list[str] = REQUIRED_FIELDS) -> DataFrame:
    """Messages that fail validation with the first reason and their payload text."""
    return decoded_with_payload.select(*ENVELOPE_COLUMNS, rejection_reason(required).alias("reason"), "payload").where(
        F.col("reason").isNotNull()
    )


def enriched_trips(messages: DataFrame) -> DataFrame:
    """Envelope columns, 17 trip fields and the three derived fields of every valid message."""
    return enrich(valid_trips(decode_messages(messages)))
