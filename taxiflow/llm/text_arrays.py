"""Whole Arrow text columns as numpy arrays: word bounds and 64-bit hashes without a loop per word.

A batch is worked through in slices of about half a megabyte of text, so memory follows the
longest single text (about 60 bytes per byte of it), not the batch. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 19

_rng = np.random.default_rng(20310101)
_BYTE_KEYS = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_KEYS[65:91] = _BYTE_KEYS[97:123]  # A-Z hash like a-z
ORDER_KEYS = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_class(separators: str) -> np.ndarray:
    """A table of 256 flags: True for the bytes of words, False for the given ASCII characters."""
    table = np.ones(256, bool)
    table[[ord(c) for c in separators]] = False
    return table


#: Words of letters and digits; every character beyond ASCII belongs to a word.
ALNUM = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
#: Words between white space.
SPACED = byte_class(" \t\n\v\f\r")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


class Texts:
    """The texts of some rows as one byte array; row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        self.offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        self.data = whole[self.offsets[0] : self.offsets[-1]]
        self.offsets = self.offsets - self.offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, table: np.ndarray) -> Words:
        return Words(self, table)


class Words:
    """Word bounds in byte positions; row ``i`` has the words ``first[i]:first[i + 1]``."""

    def __init__(self, texts: Texts, table: np.ndarray):
        inside = np.zeros(len(texts.data) + 2, bool)
        inside[1:-1] = table[texts.data]
        here = inside[1:-1]
        before, after = inside[:-2].copy(), inside[2:].copy()
        bounds = texts.offsets[1:-1]
        bounds = bounds[(bounds > 0) & (bounds < len(here))]
        before[bounds] = False
        after[bounds - 1] = False
        self.texts = texts
        self.starts = np.flatnonzero(here & ~before)
        self.ends = np.flatnonzero(here & ~after) + 1
        self.first = np.searchsorted(self.starts, texts.offsets)

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash per word, A-Z folded to a-z; of its first ``longest`` bytes if given."""
        data = self.texts.data
        up, down = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_KEYS[data] * up[: len(data)], out=sums[1:])
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        return mix((sums[ends] - sums[self.starts]) * down[self.starts])

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.texts)), np.diff(self.first))


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive values, in order of their starts."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total += hashes[k : k + n] * ORDER_KEYS[k]
    return mix(total)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each run ``starts[k]:ends[k]`` of values, of any length."""
    up, down = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``SLICE_BYTES`` of text, one row at least."""
    offsets = Texts(batch.column(column)).offsets
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def map_texts(df: DataFrame, column: str, fields: list[StructField], make: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """Add columns computed from a text column, a slice of rows at a time.

    ``make`` runs once per task and returns the function from texts to one list or array per
    field. A column of ``df`` with the name of a new field gives way to it.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    schema = StructType(kept + fields)
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in fields]
        of = make()
        for batch in batches:
            for part in slices(batch, column):
                made = [pa.array(x, t) for x, t in zip(of(part.column(column)), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + made, names=names + [f.name for f in fields])

    return df.mapInArrow(run, schema)
