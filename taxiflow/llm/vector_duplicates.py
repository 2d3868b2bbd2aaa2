"""Near-duplicate vectors by an inverted multi-index.

Each half of the vectors has its own codebook; the pairs of codes form a grid of cells. A vector
is filed in one cell and looks for partners in its nearest cells, which a traversal of the two
sorted code lists yields in order of distance. How many cells it visits is set on a sample: by the
recall against all pairs there, and against neighbours made for it at the least cosine that counts,
as a sample of a large table holds few near pairs. Every pair found is verified by its cosine in
double precision. Vectors of different lengths have an index each, built one after the other.

Equal vectors are filed once with their number. A cell with many vectors is compared in blocks,
so no task holds more than ``2 * BLOCK`` of them.

Defined results: vectors that are null, all zero, or hold null or non-finite values link with
nothing; rows that repeat an id are one vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.llm.components import components, store

SIMILAR = 0.95
#: Vectors that codebooks and the number of visited cells are fitted on, at most; about 16 MB.
SAMPLE = 8_000
TARGET_RECALL = 0.999
#: The same for made neighbours, which are all as far away as a neighbour can be.
FARTHEST_RECALL = 0.99
PER_CELL = 128
BLOCK = 2048


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ codes.T + (codes * codes).sum(1)


def codebook(x: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Plain k-means; a code without vectors moves to the vector worst served."""
    codes = x[np.random.default_rng(7).permutation(len(x))[:size]].copy()
    for _ in range(rounds):
        d = _distances(x, codes)
        near = d.argmin(1)
        counts = np.bincount(near, minlength=len(codes))
        sums = np.zeros_like(codes)
        np.add.at(sums, near, x)
        codes = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], codes)
        empty = np.flatnonzero(counts == 0)
        codes[empty] = x[np.argsort(-d.min(1))[: len(empty)]]
    return codes


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def cells(self, x: np.ndarray, visits: int) -> np.ndarray:
        """The nearest cells of each unit vector, nearest first.

        A pair of ranks (i, j) comes after all pairs of smaller ranks, so only those with
        ``(i + 1) * (j + 1) <= visits`` can be among the first ``visits``.
        """
        half = x.shape[1] // 2
        a, b = _distances(x[:, :half], self.first), _distances(x[:, half:], self.second)
        order_a, order_b = a.argsort(1), b.argsort(1)
        i, j = np.array([(i, j) for i in range(min(a.shape[1], visits)) for j in range(min(b.shape[1], visits // (i + 1)))]).T
        rows = np.arange(len(x))[:, None]
        total = a[rows, order_a[:, i]] + b[rows, order_b[:, j]]
        near = total.argsort(1, kind="stable")[:, :visits]
        return order_a[rows, i[near]] * len(self.second) + order_b[rows, j[near]]


def made_neighbours(x: np.ndarray) -> np.ndarray:
    """For each unit vector one at the cosine ``SIMILAR``, in a random direction."""
    away = np.random.default_rng(11).normal(size=x.shape)
    away -= (away * x).sum(1, keepdims=True) * x
    return SIMILAR * x + (1 - SIMILAR**2) ** 0.5 * away / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)


def fit_index(sample: np.ndarray, total: int) -> MultiIndex:
    """Codebooks for ``total`` vectors, and the visits that reach the target recalls on the sample."""
    size = int(min(max(round((total / PER_CELL) ** 0.5), 2), max(len(sample) // 4, 2), len(sample)))
    half = sample.shape[1] // 2
    index = MultiIndex(codebook(sample[:, :half], size), codebook(sample[:, half:], size))
    pairs = [np.empty((0, 2), np.int64)]
    for at in range(0, len(sample), 1024):
        i, j = np.nonzero(sample[at : at + 1024] @ sample.T >= SIMILAR)
        pairs.append(np.stack([i + at, j], 1)[i + at < j])
    i, j = np.concatenate(pairs).T
    made = made_neighbours(sample[:2000])
    visits = min(8, size * size)
    while visits < size * size:
        cells, others = index.cells(sample, visits), index.cells(made, visits)
        own = cells[: len(made)]
        found = (cells[i] == cells[j, :1]).any(1) | (cells[j] == cells[i, :1]).any(1)
        far = (own == others[:, :1]).any(1) | (others == own[:, :1]).any(1)
        if (not len(i) or found.mean() >= TARGET_RECALL) and far.mean() >= FARTHEST_RECALL:
            break
        visits = min(2 * visits, size * size)
    return MultiIndex(index.first, index.second, visits)


def local_roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The least member of each of ``n`` nodes' component under the links ``(i, j)``."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(width: int, kind: str):
    """Links between the vectors that look into a block of a cell and those filed there."""

    def run(table: pa.Table) -> pa.Table:
        filed = np.asarray(table["filed"])
        ids, copies = np.asarray(table["vec_id"]), np.asarray(table["copies"])
        vectors = unit(np.frombuffer(b"".join(table["vector"].to_pylist()), kind).reshape(-1, width))
        cells = np.frombuffer(b"".join(table["cells"].to_pylist()), np.int32).reshape(len(ids), -1)
        q, p = np.flatnonzero(~filed), np.flatnonzero(filed)
        links = np.zeros(len(ids), np.int64)
        pairs = []
        for at in range(0, len(q), 256):
            i, j = np.nonzero(vectors[q[at : at + 256]] @ vectors[p].T >= SIMILAR)
            i, j = q[at : at + 256][i], p[j]
            i, j = i[ids[i] != ids[j]], j[ids[i] != ids[j]]
            np.add.at(links, i, copies[j])
            # The filed vector counts this link itself if it looks into the other's cell.
            alone = ~(cells[j] == cells[i, :1]).any(1)
            np.add.at(links, j[alone], copies[i[alone]])
            pairs.append((i, j))
        i, j = (np.concatenate([x[k] for x in pairs] or [q[:0]]) for k in (0, 1))
        known, place = np.unique(ids, return_inverse=True)
        root = known[local_roots(len(known), place[i], place[j])][place]
        some = np.unique(np.concatenate([i, j]))
        return pa.table({"vec_id": ids[some], "links": links[some], "root": root[some]})

    return run


def _linked_vectors(usable: DataFrame, width: int, total: int, kind: str) -> DataFrame:
    """``embedding, root, links`` of each distinct vector of one length; ``kind`` is the type its numbers fit in."""
    distinct = usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = store(distinct, "vectors")
    part = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, 0.9 * SAMPLE / total))
    sample = np.array([r.embedding for r in distinct.where(part).orderBy("vec_id").select("embedding").collect()] or [distinct.first().embedding])
    index = usable.sparkSession.sparkContext.broadcast(fit_index(unit(sample), total))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                some = batch.slice(at, 1024)
                x = some.column("embedding").flatten().to_numpy().reshape(-1, width)
                cells = index.value.cells(unit(x), index.value.visits)
                columns = [some.column("vec_id"), some.column("copies"), pa.array([v.tobytes() for v in x.astype(kind)]), pa.array([c.tobytes() for c in cells.astype(np.int32)]), pa.array(list(cells))]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "copies", "vector", "cells", "visits"])

    filed = store(distinct.select("embedding", "vec_id", "copies").mapInArrow(file, "vec_id long, copies long, vector binary, cells binary, visits array<long>"), "filed-vectors")
    home = filed.withColumn("cell", F.col("visits")[0])
    looks = filed.withColumn("cell", F.explode("visits"))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias(name))

    sizes = blocks(home, "filed_blocks").join(blocks(looks, "looking_blocks"), "cell")

    def deal(rows: DataFrame, own: str, other: str, is_filed: bool) -> DataFrame:
        """Each row goes to its own block and meets all blocks of the other side."""
        placed = rows.join(sizes, "cell").withColumns({own: F.pmod(F.xxhash64("vec_id"), own), other: F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))})
        return placed.select("cell", "filed_blocks", "looking_blocks", "vec_id", "copies", "vector", "cells", F.lit(is_filed).alias("filed"))

    met = deal(home, "filed_blocks", "looking_blocks", True).union(deal(looks, "looking_blocks", "filed_blocks", False))
    links = store(met.groupBy("cell", "filed_blocks", "looking_blocks").applyInArrow(_compare(width, kind), "vec_id long, links long, root long"), "vector-links")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    found = distinct.join(counts, "vec_id", "left").join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    return found.select("embedding", F.coalesce("root", "vec_id").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``."""
    every = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = every.where(F.col("vec_id").isNotNull() & sound).dropDuplicates(["vec_id"])
    plain = every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    kind = "f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "f8"
    found = None
    for width, total in sorted(tuple(r) for r in usable.groupBy(F.size("embedding")).count().collect()):
        linked = _linked_vectors(usable.where(F.size("embedding") == width), width, total, kind)
        found = linked if found is None else found.unionByName(linked)
    if found is None:
        return plain
    joined = every.join(found, "embedding", "left")
    component = F.coalesce("root", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
