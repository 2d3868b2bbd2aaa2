"""Benchmark decontamination: find test-set word windows inside training texts.

The windows of all benchmark items form a hash set that every task holds; each training text is
scanned window by window against it, and every hash hit is verified word for word. A text whose
words all miss is clean.

Defined results: null or wordless texts have no words and are clean; a null or wordless item has
no window; repeated rows are judged one by one; an empty benchmark leaves all texts clean.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from taxiflow.llm.text_arrays import ALNUM, Texts, map_texts, windows

WINDOW = 10
#: Benchmark words held by a task at once (about 100 bytes each); a larger benchmark is scanned in blocks.
BLOCK_WORDS = 1_000_000

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def item_windows(items: list[tuple], window: int) -> dict[int, dict[bytes, list[str]]]:
    """By window length: each window's words, joined by spaces, with the items that hold it."""
    found: dict[int, dict[bytes, list[str]]] = defaultdict(lambda: defaultdict(list))
    for item, text in items:
        words = _WORD.findall((text or "").encode().lower())
        length = min(window, len(words))
        for key in {b" ".join(words[i : i + length]) for i in range(len(words) - length + 1)} if words else ():
            found[length][key].append(str(item))
    return {length: dict(keys) for length, keys in found.items()}


class Scanner:
    """Looks up the word windows of texts in the benchmark's window set."""

    def __init__(self, known: dict[int, dict[bytes, list[str]]]):
        self.known = known
        self.sets = {}
        for length, keys in known.items():
            words = Texts(pa.array(list(keys), pa.binary())).words(ALNUM)
            hashes = np.sort(windows(words.hashes(), length)[:: length])
            seen = np.zeros(1 << 20, bool)
            seen[hashes >> np.uint64(44)] = True
            self.sets[length] = hashes, seen

    def __call__(self, column: pa.Array) -> list:
        texts = Texts(column)
        words = texts.words(ALNUM)
        hashes, rows = words.hashes(), words.rows()
        hit = np.zeros(len(hashes) + 1, np.int64)
        items: list[set[str]] = [set() for _ in range(len(texts))]
        for length, (keys, seen) in self.sets.items():
            found = windows(hashes, length)
            at = np.flatnonzero(seen[found >> np.uint64(44)])
            at = at[keys[np.minimum(np.searchsorted(keys, found[at]), len(keys) - 1)] == found[at]]
            for i in at[rows[at] == rows[at + length - 1]]:
                span = texts.data[words.starts[i] : words.ends[i + length - 1]].tobytes()
                if holders := self.known[length].get(b" ".join(_WORD.findall(span.lower()))):
                    items[rows[i]].update(holders)
                    hit[i] += 1
                    hit[i + length] -= 1
        covered = np.flatnonzero(np.cumsum(hit[:-1]) > 0)
        places = np.split(covered - words.first[rows[covered]], np.searchsorted(covered, words.first[1:-1]))
        return [np.diff(words.first), places, [sorted(x) for x in items]]


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (positions of words inside a benchmark window) and ``items``.

    The benchmark is read in blocks of at most ``BLOCK_WORDS`` words, each held by all tasks in
    turn, so its size is bounded in memory and not in total.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // (6 * BLOCK_WORDS)
    fields = [StructField("n_words", LongType()), StructField("hit_words", ArrayType(LongType())), StructField("items", ArrayType(StringType()))]
    out = docs
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        known = spark.sparkContext.broadcast(item_windows([tuple(r) for r in part.collect()], window))
        earlier = out.withColumnsRenamed({"hit_words": "earlier_words", "items": "earlier_items"}) if block else out
        out = map_texts(earlier, text, fields, lambda known=known: Scanner(known.value))
        if block:
            out = out.withColumns({"hit_words": F.array_union("earlier_words", "hit_words"), "items": F.array_union("earlier_items", "items")}).drop("earlier_words", "earlier_items")
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **names: str) -> DataFrame:
    """Keep the texts that hold no benchmark window, with the columns they came with."""
    own = {c: f"own_{c}" for c in docs.columns if c in ("n_words", "hit_words", "items")}
    clean = find_benchmark_words(docs.withColumnsRenamed(own), benchmark, **names).where(F.size("hit_words") == 0)
    return clean.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: word counts, hit words, and a digest of the items it holds."""
    found = find_benchmark_words(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
