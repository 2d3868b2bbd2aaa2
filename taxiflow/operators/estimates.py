"""Estimates for trips under way from the tenant's trips of the last minutes, as known at each pickup.

A trip is known to another when it ended in the ``SPAN`` before the other's pickup, and its message
arrived before both that pickup and the other's own message.

Trips meet in slots: one per tenant and ``SPAN`` of time. A trip asks in the slot of its pickup and is
known in the slot of its dropoff and the next. A slot is one tenant's traffic of twice ``SPAN``, whatever
the history's length, and no pair of trips is ever built: see ``sums_before``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN = 20 * 60 * 1_000_000
SLOT = ["tenant_id", "slot"]
_IDS = "topic string, partition int, offset bigint"
ROWS = f"tenant_id string, slot long, {_IDS}, asks boolean, start long, stop long, sent long, trip_distance double, driving_time_per_km double, fare_per_km double"
ESTIMATES = f"tenant_id string, slot long, {_IDS}, known_trips long, estimated_driving_time double, estimated_fare double"


def slot_rows(trips: DataFrame) -> DataFrame:
    """Each enriched trip as one row that asks and two rows that are known, by slot."""
    start, stop = F.unix_micros("tpep_pickup_datetime"), F.unix_micros("tpep_dropoff_datetime")
    own, ended = F.floor(start / SPAN), F.floor(stop / SPAN)
    places = F.array(*[F.struct(F.lit(asks).alias("asks"), slot.alias("slot")) for asks, slot in ((True, own), (False, ended), (False, ended + 1))])
    rows = trips.withColumns({"start": start, "stop": stop, "sent": F.unix_micros("timestamp"), "_place": F.explode(places)})
    return rows.select("*", "_place.*").select(*[c.split()[0] for c in ROWS.split(", ")])


def sums_before(order: np.ndarray, values: np.ndarray, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each question, the sum of the ``values`` at places ``low`` to ``high`` whose ``order`` is below ``limit``.

    The places are cut into blocks of 1, 2, 4, ... rows, each sorted by ``order`` with running sums. A range
    is made of at most two blocks of each size, so the work grows with n log n squared.
    """
    ranks = np.unique(order)
    own, limit = np.searchsorted(ranks, order), np.searchsorted(ranks, limit)
    low, high, total, n = low.copy(), np.maximum(low, high), np.zeros((len(low), values.shape[1])), len(order)
    size = 1
    while (low < high).any():
        block = np.arange(n) // size * (len(ranks) + 1)
        sort = np.lexsort((own, block))
        keys, running = (block + own)[sort], np.vstack([np.zeros(values.shape[1]), np.cumsum(values[sort], axis=0)])
        for edge, step in ((low, 0), (high, 1)):
            odd = np.flatnonzero((low < high) & (edge // size % 2 == 1))
            first = edge[odd] - step * size
            until = np.searchsorted(keys, first // size * (len(ranks) + 1) + limit[odd])
            total[odd] += running[until] - running[first]
            edge[odd] += size - 2 * step * size
        size *= 2
    return total


def _estimate(rows: pa.Table) -> pa.Table:
    """Estimates for the asking rows of some whole slots, which come one after the other."""
    tenants, slots = rows["tenant_id"].combine_chunks().dictionary_encode().indices.to_numpy(), rows["slot"].to_numpy()
    group = np.cumsum((np.diff(tenants, prepend=tenants[0]) != 0) | (np.diff(slots, prepend=slots[0]) != 0))
    # Times within two spans of their slot, set so far apart that slots do not touch.
    start, stop = (4 * SPAN * group + rows[c].to_numpy() - slots * SPAN for c in ("start", "stop"))
    asks = rows["asks"].to_numpy()
    known = np.flatnonzero(~asks)
    known = known[np.argsort(stop[known])]
    measures = np.column_stack([rows[c].to_numpy()[known] for c in ("driving_time_per_km", "fare_per_km")]).astype(float)
    given = ~np.isnan(measures)
    values = np.column_stack([np.ones(len(known)), given, np.where(given, measures, 0)])
    ranges = np.searchsorted(stop[known], start[asks] - SPAN), np.searchsorted(stop[known], start[asks])
    sent = rows["sent"].to_numpy()
    sums = sums_before(sent[known], values, *ranges, np.minimum(rows["start"].to_numpy(), sent)[asks])
    trips = rows.filter(pa.array(asks)).combine_chunks()
    out = {c: trips[c] for c in ("tenant_id", "slot", "topic", "partition", "offset")}
    out["known_trips"] = pa.array(sums[:, 0].astype(np.int64))
    for i, name in enumerate(("estimated_driving_time", "estimated_fare")):
        count = sums[:, 1 + i]
        out[name] = pa.array(trips["trip_distance"].to_numpy() * sums[:, 3 + i] / np.maximum(count, 1), mask=count == 0)
    return pa.table(out)


def _whole_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut sorted rows between slots; only the last slot of a batch waits for the next."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        end = (batch["tenant_id"][-1], batch["slot"][-1])
        same = pc.and_(pc.equal(batch["tenant_id"], end[0]), pc.equal(batch["slot"], end[1])).to_numpy(zero_copy_only=False)
        cut = int(same.argmax())
        if held and (cut or end != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
        last = end
    if held:
        yield pa.Table.from_batches(held)


def estimate_slots(rows: DataFrame) -> DataFrame:
    """One estimate per asking row of the slots; a task works on many small slots at once."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slots in _whole_slots(batches):
            yield from _estimate(slots).to_batches()

    return rows.repartition(*SLOT).sortWithinPartitions(*SLOT).mapInArrow(run, ESTIMATES)
