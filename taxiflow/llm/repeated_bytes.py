"""Remove every byte inside a 50-byte string that an earlier document also holds.

All 50-byte windows of all texts are sorted into buckets of equal strings by bucket-pointer
refinement. The initial buckets are 8-byte strings; a bucket is refined by the bucket
identifiers found 8, 16 and 18 bytes further on, each pass reusing what the last one settled,
until a bucket holds one 50-byte string. A window whose bucket has a smaller document is removed.

A suffix array of the whole corpus would move every window. Instead, neighbouring windows that
share their least 12-byte hash travel together as one stretch of text to the task for that hash;
equal windows always meet there. A stretch whose first bucket has a single document needs no
refinement, and most do not. Equal stretches of many documents are settled before the exchange,
so a passage held by a third of all texts reaches its task once per input batch.

Defined results: texts under 50 bytes and null texts lose nothing; a document never removes its
own repeats; rows with one id are one document and are cut alike; a row without an id loses
nothing and removes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.llm.text_arrays import Texts, mix, slices

LENGTH = 50
GRAM = 12
#: Bytes of text per exchange bucket and per final group; both counts follow the size of the table.
BUCKET_BYTES = 1 << 19
GROUP_BYTES = 1 << 21

STRETCH = np.dtype([("doc", np.int64), ("start", np.int32), ("windows", np.int32)])
SPAN = np.dtype([("doc", np.int64), ("start", np.int32), ("length", np.int32)])
_CODEC = pa.Codec("zstd", compression_level=3)
_KEYS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _words8(data: np.ndarray) -> np.ndarray:
    """The 8 bytes at each position as one number."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", np.ascontiguousarray(data), strides=(1,)).copy()


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    x = _words8(data)
    n = max(len(data) - GRAM + 1, 0)
    return mix(x[:n] * _KEYS[0] ^ mix(x[GRAM - 8 : GRAM - 8 + n] * _KEYS[1]))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n, reach = len(values) - width + 1, 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:n], values[width - reach : width - reach + n]) if n > 0 else values[:0]


def _content_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each stretch: its 8-byte words, summed plainly and by their place in the stretch."""
    x = mix(_words8(data) * _KEYS[1])
    plain, placed = np.zeros((2, len(x) + 1), np.uint64)
    np.cumsum(x, out=plain[1:])
    np.cumsum(x * np.arange(len(x), dtype=np.uint64), out=placed[1:])
    to = ends - 7
    total = plain[to] - plain[starts]
    return mix(mix(total) ^ (placed[to] - placed[starts] - total * starts.astype(np.uint64)))


def stretches(texts: Texts) -> tuple[np.ndarray, ...]:
    """Row, start, number of windows and least gram hash of each stretch."""
    least = _least(_gram_hashes(texts.data), LENGTH - GRAM + 1)
    if not len(least):
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    ends = texts.offsets[1:]
    gaps = np.zeros(len(texts.data) + 2, np.int32)
    np.add.at(gaps, np.maximum(ends - LENGTH + 1, texts.offsets[:-1]), 1)
    np.add.at(gaps, ends, -1)
    inside = np.cumsum(gaps)[: len(least)] == 0
    new = np.r_[True, (least[1:] != least[:-1]) | ~inside[:-1]]
    edges = np.flatnonzero(new | ~inside)
    count = np.diff(np.r_[edges, len(least)])
    real = inside[edges]
    starts, count = edges[real], count[real]
    return np.searchsorted(texts.offsets, starts, "right") - 1, starts, count, least[starts]


def _deal(buckets: int):
    """Exchange rows: the stretches of a slice by bucket, and the spans already known to be repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _joined(batch):
                texts, ids = Texts(part.column("text")), part.column("doc_id").to_numpy()
                row, start, count, least = stretches(texts)
                if not len(row):
                    continue
                doc, data = ids[row], texts.data.tobytes()
                key = _content_keys(texts.data, start, start + count + LENGTH - 1)
                order = np.lexsort((doc, count, key, least))
                row, start, count, least, doc, key = (x[order] for x in (row, start, count, least, doc, key))
                new = np.r_[True, (key[1:] != key[:-1]) | (count[1:] != count[:-1]) | (least[1:] != least[:-1])]
                first = doc[np.flatnonzero(new)][np.cumsum(new) - 1]
                again = doc > first
                bucket = (mix(least) % np.uint64(buckets)).astype(np.int32)
                out = []
                local = (start - texts.offsets[row]).astype(np.int32)
                for b, own in _runs(bucket):
                    own = own[np.argsort(start[own])]
                    fresh, known = own[~again[own]], own[again[own]]
                    s, n = start[fresh], count[fresh]
                    entries = np.empty(len(fresh), STRETCH)
                    entries["doc"], entries["start"], entries["windows"] = doc[fresh], local[fresh], n
                    spans = np.empty(len(known), SPAN)
                    spans["doc"], spans["start"], spans["length"] = doc[known], local[known], count[known] + LENGTH - 1
                    text = b"".join([data[a:z] for a, z in zip(s.tolist(), (s + n + LENGTH - 1).tolist(), strict=True)])
                    out.append((b, len(fresh), _packed(_planes(entries)), _packed(text), spans.tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)], names=["bucket", "n", "entries", "text", "spans"])

    return run


def _joined(batch: pa.RecordBatch, parts: int = 16) -> Iterator[pa.RecordBatch]:
    """Slices of some megabytes, so that repeats within them are settled at once."""
    held: list[pa.RecordBatch] = []
    at = 0
    for part in slices(batch, "text"):
        held.append(part)
        if len(held) == parts:
            n = sum(p.num_rows for p in held)
            yield batch.slice(at, n)
            at, held = at + n, []
    if held:
        yield batch.slice(at)


def _planes(entries: np.ndarray) -> bytes:
    """The first byte of every entry, then every second byte, and so on: ids and counts pack better so."""
    return entries.view(np.uint8).reshape(-1, STRETCH.itemsize).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(np.frombuffer(data, np.uint8).reshape(STRETCH.itemsize, -1).T.tobytes(), STRETCH)


def _packed(data: bytes) -> bytes:
    return _CODEC.compress(data, asbytes=True) if data else b""


def _unpacked(data: bytes, size: int) -> bytes:
    return _CODEC.decompress(data, size, asbytes=True) if size else b""


def _runs(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct value with the positions that hold it."""
    order = np.argsort(values, kind="stable")
    ids, at = np.unique(values[order], return_index=True)
    return zip(ids.tolist(), np.split(order, at[1:]), strict=True)


def refine(ids: np.ndarray, shift: int) -> np.ndarray:
    """Split buckets by the bucket ``shift`` positions on; the last ``shift`` positions drop out."""
    ids = ids.astype(np.uint64)
    pairs = ids[:-shift] * np.uint64(len(ids) + 1) + ids[shift:]
    return np.unique(pairs, return_inverse=True)[1]


def repeated_runs(data: np.ndarray, starts: np.ndarray, count: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of windows whose 50 bytes a smaller document also has: stretch, offset and bytes covered."""
    stretch = np.repeat(np.arange(len(starts)), count)
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    # Initial buckets of both ends; a window alone in one of them is done.
    x = _words8(data)
    x = mix(x[:-16] * _KEYS[0] ^ mix(x[8:-8] * _KEYS[1] ^ x[16:])) >> np.uint64(41)
    at = starts[stretch] + offset
    for shift in (0, LENGTH - 24):
        slot = x[at + shift]
        shared = np.bincount(slot, minlength=1)[slot] > 1
        stretch, offset, at = stretch[shared], offset[shared], at[shared]
    run = np.flatnonzero(np.r_[True, at[1:] != at[:-1] + 1]) if len(at) else np.empty(0, np.int64)
    size = np.diff(np.r_[run, len(at)])
    text = np.concatenate([*(data[a : a + n + LENGTH - 1] for a, n in zip(at[run].tolist(), size.tolist(), strict=True)), np.empty(0, np.uint8)])
    ids = np.unique(_words8(text), return_inverse=True)[1]
    for shift in (8, 16, LENGTH - 32):
        ids = refine(ids, shift)
    bucket = ids[np.arange(len(at)) + np.repeat(np.arange(len(run)) * (LENGTH - 1), size)]
    least = np.full(len(ids) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, bucket, doc[stretch])
    hit = least[bucket] < doc[stretch]
    stretch, offset = stretch[hit], offset[hit]
    run = np.flatnonzero(np.r_[True, (stretch[1:] != stretch[:-1]) | (offset[1:] != offset[:-1] + 1)]) if len(stretch) else np.empty(0, np.int64)
    return stretch[run], offset[run], np.diff(np.r_[run, len(stretch)]) + LENGTH - 1


def _settle(groups: int):
    """The repeated spans among the stretches of one bucket, by final group."""

    def run(table: pa.Table) -> pa.Table:
        spans = [np.frombuffer(x, SPAN) for x in table["spans"].to_pylist()]
        entries = [_from_planes(_unpacked(x, n * STRETCH.itemsize)) for x, n in zip(table["entries"].to_pylist(), table["n"].to_pylist(), strict=True)]
        sizes = [int((e["windows"].astype(np.int64) + LENGTH - 1).sum()) for e in entries]
        data = np.frombuffer(b"".join(_unpacked(x, n) for x, n in zip(table["text"].to_pylist(), sizes, strict=True)), np.uint8)
        e = np.concatenate([*entries, np.empty(0, STRETCH)])
        if len(e):
            count = e["windows"].astype(np.int64)
            size = count + LENGTH - 1
            starts = np.cumsum(size) - size
            key = _content_keys(data, starts, starts + size)
            order = np.lexsort((e["doc"], count, key))
            e, count, size, starts, key = (x[order] for x in (e, count, size, starts, key))
            new = np.r_[True, (key[1:] != key[:-1]) | (count[1:] != count[:-1])]
            first, content = np.flatnonzero(new), np.cumsum(new) - 1
            covered = e["doc"] > e["doc"][first][content]
            spans.append(_spans(e["doc"][covered], e["start"][covered], size[covered]))
            # Of each distinct stretch the smallest document is left to compare with the others.
            which, offset, length = repeated_runs(data, starts[first], count[first], e["doc"][first])
            # The same text may stand several times in its smallest document.
            own = np.flatnonzero(~covered)
            low, high = np.searchsorted(which, content[own]), np.searchsorted(which, content[own], "right")
            take = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
            own = np.repeat(own, high - low)
            spans.append(_spans(e["doc"][own], e["start"][own] + offset[take], length[take]))
        found = np.concatenate([*spans, np.empty(0, SPAN)])
        group = (mix(found["doc"].astype(np.uint64)) % np.uint64(groups)).astype(np.int32)
        parts = [(g, found[own].tobytes()) for g, own in _runs(group)] if len(found) else []
        return pa.table({"part": pa.array([g for g, _ in parts], pa.int32()), "spans": pa.array([s for _, s in parts], pa.binary())})

    return run


def _spans(doc: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    out = np.empty(len(doc), SPAN)
    out["doc"], out["start"], out["length"] = doc, start, length
    return out


def _texts_by_part(groups: int):
    """Exchange rows: the texts of a slice by final group, packed together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _joined(batch):
                texts, ids = Texts(part.column("text")), part.column("doc_id")
                group = (mix(ids.fill_null(-1).to_numpy().astype(np.uint64)) % np.uint64(groups)).astype(np.int32)
                data, at, size = texts.data.tobytes(), texts.offsets, np.diff(texts.offsets)
                rows = [(g, ids.take(pa.array(own)).to_pylist(), size[own], _packed(b"".join([data[at[i] : at[i + 1]] for i in own]))) for g, own in _runs(group)]
                types = pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=["part", "ids", "sizes", "texts"])

    return run


def _cut(docs: pa.Table, removed: pa.Table) -> pa.Table:
    """Merge the spans of each text and return what is left of it."""
    spans = np.concatenate([*(np.frombuffer(x, SPAN) for x in removed["spans"].to_pylist()), np.empty(0, SPAN)])
    spans = spans[np.lexsort((spans["start"], spans["doc"]))]
    rows = []
    for ids, sizes, texts in zip(*(docs[n].to_pylist() for n in ("ids", "sizes", "texts")), strict=True):
        whole, to = _unpacked(texts, sum(sizes)), 0
        for doc, size in zip(ids, sizes, strict=True):
            data, to = whole[to : to + size], to + size
            a, b = np.searchsorted(spans["doc"], [doc, doc + 1]) if doc is not None else (0, 0)
            starts, ends = _merged(spans[a:b], size)
            kept = b"".join([data[x:y] for x, y in zip([0, *ends], [*starts, size], strict=True)])
            rows.append((doc, size, size - len(kept), len(starts), hashlib.sha256(kept).hexdigest(), kept))
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
    return pa.table({n: pa.array([r[i] for r in rows], t) for i, (n, t) in enumerate(zip(names, types, strict=True))})


def _merged(spans: np.ndarray, size: int) -> tuple[list[int], list[int]]:
    """Starts and ends of the runs that spans, sorted by start, cover in a text of ``size`` bytes."""
    if not len(spans):
        return [], []
    start = spans["start"].astype(np.int64)
    end = np.minimum(np.maximum.accumulate(start + spans["length"]), size)
    new = np.flatnonzero(np.r_[True, start[1:] > end[:-1]])
    return np.minimum(start[new], size).tolist(), end[np.r_[new[1:] - 1, len(start) - 1]].tolist()


def _cut_report(docs: pa.Table, removed: pa.Table) -> pa.Table:
    return _cut(docs, removed).drop_columns(["kept"])


def remove_repeated_bytes(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Per row: ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and, unless left out, the bytes ``kept``."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = 16 + size // GROUP_BYTES
    dealt = docs.where("doc_id IS NOT NULL").mapInArrow(_deal(16 + size // BUCKET_BYTES), "bucket int, n int, entries binary, text binary, spans binary")
    spans = dealt.groupBy("bucket").applyInArrow(_settle(groups), "part int, spans binary")
    texts = docs.mapInArrow(_texts_by_part(groups), "part int, ids array<long>, sizes array<long>, texts binary")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    cut, schema = (_cut, schema + ", kept binary") if with_text else (_cut_report, schema)
    return texts.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(cut, schema)
