"""Keyed tables kept as appended rows: the latest row of each key wins.

Parquet has no primary keys or MERGE, so a keyed table is an append-only store of
versions with an ordering column, read through ``latest_per_key``. That read aggregates
per key before and after one shuffle: ``max_by`` combines map-side, so a hot key costs one
row per task in the shuffle. Spark sorts for it, so name only the values a caller needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENVELOPE_ORDER = ("timestamp", "partition", "offset")


def order_struct(cols: tuple[str, ...] | list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def latest_per_key(
    versions: DataFrame,
    key: list[str],
    value_cols: list[str],
    order: tuple[str, ...] | list[str] = ENVELOPE_ORDER,
    earliest: bool = False,
) -> DataFrame:
    """One row per key holding the values of the row greatest (or least) by ``order``.

    The whole row is taken from one version, NULLs included.
    """
    if not value_cols:
        return versions.select(*key).distinct()
    pick = F.min_by if earliest else F.max_by
    payload = F.struct(*[F.col(c) for c in value_cols])
    agg = versions.groupBy(*key).agg(pick(payload, order_struct(order)).alias("_row"))
    return agg.select(*key, *[F.col("_row")[c].alias(c) for c in value_cols])


def latest_per_column(
    writes: DataFrame,
    key: list[str],
    value_cols: list[str],
    present: Column,
    order: tuple[str, ...] | list[str],
) -> DataFrame:
    """Column-wise upsert: each column takes its value from the latest write naming it.

    ``present`` is an array of the column names each write carries; an explicit NULL in
    a named column clears it, and a column never named stays NULL.
    """
    ordered = order_struct(order)
    aggs = []
    for c in value_cols:
        named = F.array_contains(present, F.lit(c))
        aggs.append(F.max_by(F.struct(F.col(c).alias("v")), F.when(named, ordered)).alias(f"_{c}"))
    agg = writes.groupBy(*key).agg(*aggs)
    return agg.select(*key, *[F.col(f"_{c}")["v"].alias(c) for c in value_cols])
