"""Remove runs of lines that repeat an earlier run, found by winnowing over line hashes.

Each run of lines with at least ``MATCH_WORDS`` words gets a hash. Of all such runs inside every
window of ``SURE_WORDS`` words the one with the least hash is kept as a fingerprint, so any
repeat of that many words shares one. A fingerprint joins its first occurrence, by document id
and then line; the match is extended line by line both ways, and the later run is removed.

The first occurrence of a frequent fingerprint may stand among other lines than a later repeat.
So the shortest runs of ``SURE_WORDS`` words from each line on, and up to each line, join their own
first occurrence too. Together they cover every repeat of that many words, whoever holds it first.

Defined results: lines are compared without ASCII case, empty lines are no lines; null texts stay
null; rows with one id are one document; rows without an id stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from taxiflow.llm.text_arrays import SPACED, Texts, Words, byte_class, run_hashes, slices

MATCH_WORDS = 20
SURE_WORDS = 50
LINES = byte_class("\n\r")


def reach(total: list[int], start: int, words: int, at: int) -> int:
    """The first line end, from ``at`` on, with ``words`` words since line ``start``; one past the text if none."""
    while at < len(total) and total[at] - total[start] < words:
        at += 1
    return at


def fingerprints(hashes: list[int], total: list[int]) -> list[tuple[int, int, int]]:
    """``(hash, first line, end)`` of the selected runs of one text; ``total`` counts the words before each line."""
    runs, end = [], 1
    for i in range(len(hashes)):
        end = reach(total, i, MATCH_WORDS, max(end, i + 1))
        if end == len(total):
            break
        runs.append((hash(tuple(hashes[i:end])), i, end))
    chosen, last, end = set(), 0, 1
    for i in range(len(runs)):
        end = reach(total, i, SURE_WORDS, max(end, i + 1))
        last = max(last, i + 1)
        while last < len(runs) and runs[last][2] <= end:
            last += 1
        chosen.add(min(runs[i:last]))
    return sorted(chosen, key=lambda run: run[1])


def sure_runs(total: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the shortest runs of ``SURE_WORDS`` words from each line on and up to each line.

    ``total`` counts the words before each line of all texts; text ``i`` has the lines ``first[i]:first[i + 1]``.
    """
    line, size = np.arange(len(total) - 1), np.diff(first)
    low, high = np.repeat(first[:-1], size), np.repeat(first[1:], size)
    end = np.searchsorted(total, total[:-1] + SURE_WORDS)
    start = np.searchsorted(total, total[1:] - SURE_WORDS, "right") - 1
    onward, back = end <= high, start >= low
    runs = np.concatenate([line[onward] * len(total) + end[onward], start[back] * len(total) + line[back] + 1])
    return np.divmod(np.unique(runs), len(total))


def _select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per fingerprint, with the hashes of the lines before and after it, nearest first; and one per sure run."""
    names = ["key", "doc", "line", "end", "before", "after"]
    for batch in batches:
        for part in slices(batch, "text"):
            texts = Texts(part.column("text"))
            lines, words = texts.words(LINES), texts.words(SPACED)
            hashed, counted = lines.hashes(), np.searchsorted(words.starts, [*lines.starts, len(texts.data)])
            starts, ends = sure_runs(counted, lines.first)
            if len(starts):
                row = np.searchsorted(lines.first, starts, "right") - 1
                none = pa.ListArray.from_arrays(pa.array(np.zeros(len(starts) + 1, np.int32)), pa.array([], pa.int64()))
                places = [pa.array((x - lines.first[row]).astype(np.int32)) for x in (starts, ends)]
                yield pa.RecordBatch.from_arrays([pa.array(run_hashes(hashed, starts, ends).view(np.int64)), part.column("doc_id").take(pa.array(row)), *places, none, none], names=names)
            every, before, rows = hashed.view(np.int64).tolist(), counted.tolist(), []
            for doc, a, b in zip(part.column("doc_id").to_pylist(), lines.first[:-1].tolist(), lines.first[1:].tolist(), strict=True):
                hashes, total = every[a:b], before[a : b + 1]
                for key, i, e in fingerprints(hashes, total):
                    low, high = i, reach(total, e, SURE_WORDS, e)
                    while low > 0 and total[i] - total[low] < SURE_WORDS:
                        low -= 1
                    rows.append((key, doc, i, e, hashes[low:i][::-1], hashes[e:high]))
            types = pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def _agree(a: str, b: str) -> Column:
    """How many leading values two arrays share."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differ > 0, differ - 1).otherwise(F.size(a)).cast("int")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc, runs``: the line ranges of each document that an earlier place already holds."""
    marks = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _select, "key long, doc long, line int, end int, before array<long>, after array<long>"
    )
    first = marks.groupBy("key").agg(F.min(F.struct("doc", "line", "before", "after")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = marks.join(first, "key").where("doc > first.doc OR (doc = first.doc AND line > first.line)")
    run = F.struct((F.col("line") - _agree("before", "first.before")).alias("line"), (F.col("end") + _agree("after", "first.after")).alias("end"))
    return later.groupBy("doc").agg(F.collect_set(run).alias("runs"))


def _without(texts: Texts, lines: Words, i: int, runs: list[dict] | None) -> tuple[str | None, int]:
    """Text ``i`` without the lines of its runs, each with its line break; and their number."""
    data = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes()
    a, b = lines.first[i], lines.first[i + 1]
    starts = [*(lines.starts[a:b] - texts.offsets[i]).tolist(), len(data)]
    gone = sorted({k for r in runs or () for k in range(r["line"], r["end"]) if k < b - a})
    kept, at = [], 0
    for k in gone:
        kept.append(data[at : starts[k]])
        at = starts[k + 1]
    return b"".join([*kept, data[at:]]).decode(), len(gone)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Take the repeated runs out of ``text`` and add ``removed_lines``; other columns stay.

    Columns of ``docs`` named ``removed_lines`` or ``repeated_runs`` give way.
    """
    docs = docs.drop("removed_lines", "repeated_runs")
    runs = repeated_runs(docs)
    joined = docs.join(runs, docs.doc_id == runs.doc, "left").select(*[docs[c] for c in docs.columns], runs.runs.alias("repeated_runs"))
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"))
                lines = texts.words(LINES)
                found = part.column("repeated_runs").to_pylist()
                made = [_without(texts, lines, i, r) if r else None for i, r in enumerate(found)]
                old = part.column("text").to_pylist()
                columns = {n: part.column(n) for n in names}
                columns["text"] = pa.array([m[0] if m else t for m, t in zip(made, old, strict=True)], pa.string())
                columns["removed_lines"] = pa.array([m[1] if m else 0 for m in made], pa.int64())
                yield pa.RecordBatch.from_pydict(columns)

    return joined.mapInArrow(run, StructType([*docs.schema.fields, StructField("removed_lines", LongType())]))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without their repeated runs, those left without any text dropped; columns stay."""
    aside = {c: f"_{c}_of_documents" for c in ("removed_lines", "repeated_runs") if c in docs.columns}
    cut = remove_repeated_lines(docs.withColumnsRenamed(aside)).where("removed_lines = 0 OR text RLIKE '[^ \\\\t-\\\\r]'")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])
