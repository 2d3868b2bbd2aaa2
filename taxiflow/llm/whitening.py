"""Whitening of embeddings by shifted Cholesky QR.

Entries become whole numbers (steps of 1/256), and every distinct vector counts once in the fit. The
centred vectors are the rows of a tall matrix. Each pass over it adds up its Gram matrix, whose
shifted Cholesky factor makes the columns nearly orthonormal through a triangular solve; the next
pass starts from those. The product of all factors is the R of the matrix, and the singular values
and vectors of that small R give the whitening components. Unlike eigenvectors of one covariance,
they keep their precision when the dimensions differ widely in scale.

Only sums and Gram matrices, one number per pair of dimensions, reach the driver.

Defined results: a vector that is null or empty, or holds null, NaN or infinity, is left out.
Vectors of different lengths have separate fits. A direction in which the vectors do not vary is no
component, so equal vectors have none. Repeated rows each return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxiflow.llm.components import store

STEPS = 256
COMPONENTS = 4
#: Passes that make the columns orthonormal stop once no entry of the Gram matrix is further from the identity.
NEAR_IDENTITY = 0.1
MOST_PASSES = 5
#: Singular values below this share of the largest are rounding noise.
NOISE = 1e-12


@dataclass
class Fit:
    """The fit of the vectors of one length: their number, the sums of each dimension, and the components as columns."""

    n: int
    sums: list[int]
    factor: np.ndarray
    basis: np.ndarray | None = None
    explained: np.ndarray | None = None
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.n for s in self.sums])

    def orthogonal(self, x: np.ndarray) -> np.ndarray:
        return np.linalg.solve(self.factor.T, self.centred(x).T).T

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.basis

    def deviations(self, x: np.ndarray) -> list[int]:
        """Squared distance to the mean times n squared, in whole numbers of any size."""
        return ((self.n * x.astype(object) - np.array(self.sums, dtype=object)) ** 2).sum(axis=1).tolist()


def whole_steps(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))


def _is_usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _matrices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, row numbers, matrix)`` of each length among the vectors."""
    values, sizes = column.flatten().to_numpy(), pc.list_value_length(column).to_numpy()
    owner = np.repeat(sizes, sizes)
    for size in np.unique(sizes):
        yield int(size), np.flatnonzero(sizes == size), values[owner == size].reshape(-1, size)


def _grams(vectors: DataFrame, shape: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """The Gram matrix of the shaped vectors of each length; tasks add up theirs, then matrix rows are added by key."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, x in _matrices(batch["x"]):
                y = shape(size, x)
                grams[size] = grams.get(size, 0) + y.T @ y
        for size, gram in grams.items():
            if not len(gram):
                continue
            yield pa.record_batch([pa.array([size] * len(gram)), pa.array(range(len(gram))), pa.array(list(gram))], ["size", "row", "part"])

    def added(rows: pa.Table) -> pa.Table:
        parts = rows["part"].combine_chunks()
        total = parts.flatten().to_numpy().reshape(len(parts), -1).sum(axis=0)
        return pa.table({"size": rows["size"][:1], "row": rows["row"][:1], "part": pa.array([total])})

    kind = "size long, row long, part array<double>"
    rows = vectors.mapInArrow(partial, kind).groupBy("size", "row").applyInArrow(added, kind).collect()
    lengths = {r["size"] for r in rows}
    return {size: np.array([r["part"] for r in sorted(rows, key=lambda r: r["row"]) if r["size"] == size]) for size in lengths}


def _totals(vectors: DataFrame) -> dict[int, Fit]:
    entries = vectors.select(F.size("x").alias("size"), F.posexplode("x").alias("place", "c"))
    rows = entries.groupBy("size", "place").agg(F.count("*").alias("n"), F.sum(F.col("c").cast("decimal(19,0)")).alias("s")).orderBy("size", "place").collect()
    fits: dict[int, Fit] = {}
    for r in rows:
        fits.setdefault(r["size"], Fit(r["n"], [], np.eye(r["size"]))).sums.append(int(r["s"]))
    return fits


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Fit]:
    """Fit the distinct vectors ``x`` (whole numbers); one fit per length."""
    fits = _totals(vectors)
    for _ in range(MOST_PASSES):
        grams = _grams(vectors, lambda size, x: fits[size].orthogonal(x))
        if all(np.abs(g - np.eye(len(g))).max() <= NEAR_IDENTITY for g in grams.values()):
            break
        for size, gram in grams.items():
            # The shift exceeds the rounding error of the Gram matrix, so the factor always exists.
            shift = 11 * size * (fits[size].n + size + 1) * np.finfo(float).eps * np.linalg.norm(gram, 2)
            root = np.linalg.cholesky(gram + (shift or 1.0) * np.eye(size)).T
            fits[size].factor = root @ fits[size].factor
    else:
        grams = _grams(vectors, lambda size, x: fits[size].orthogonal(x))
    for size, gram in grams.items():
        # What is left between the columns goes into the last factor, by its symmetric root.
        scale, turn = np.linalg.eigh(gram)
        _, values, directions = np.linalg.svd((np.sqrt(np.maximum(scale, 0))[:, None] * turn.T) @ fits[size].factor)
        kept = [i for i in range(min(components, size)) if values[i] > max(NOISE * values[0], 1e-140)]
        fits[size].explained = values[kept] ** 2 / max((values**2).sum(), 1e-300)
        fits[size].basis = directions[kept].T * (np.sqrt(fits[size].n) / values[kept])
    for size, gram in _grams(vectors, lambda size, x: fits[size].whitened(x)).items():
        fits[size].identity_error = float(np.abs(gram / fits[size].n - np.eye(len(gram))).max(initial=0))
    return fits


def whiten(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: its whitened value, beside figures of the fit.

    ``deviation`` is the exact squared distance to the mean, times the squared number of fitted vectors.
    """
    rows = vectors.where(_is_usable(F.col(vector))).select(F.col(key).alias("key"), whole_steps(F.col(vector)).alias("x"))
    fits = fit_whitening(store(rows.select("x").distinct(), "fit"), components)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, places, x in _matrices(batch["x"]):
                fit = fits[size]
                keys, values, far = batch["key"].take(pa.array(places)), fit.whitened(x), pa.array(map(str, fit.deviations(x)))
                for i, share in enumerate(fit.explained.tolist()):
                    same = [pa.array([v] * len(keys)) for v in (i + 1, fit.n, share, fit.identity_error)]
                    columns = [keys, same[0], same[1], far, pa.array(values[:, i]), *same[2:]]
                    yield pa.record_batch(columns, ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = f"key {rows.schema['key'].dataType.simpleString()}, component long, n long, deviation string, whitened double, explained double, identity_error double"
    out = rows.mapInArrow(project, kind)
    return out.withColumns({"component": F.col("component").cast("int"), "deviation": F.col("deviation").try_cast("decimal(38,0)")}).withColumnRenamed("key", key)
