"""Near-duplicate vectors against all pairs."""

import numpy as np
import pytest

from taxiflow.llm import vector_duplicates as V


def expected(rows):
    ids, x = [i for i, _ in rows], np.array([v for _, v in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    i, j = np.nonzero(near)
    root = V.local_roots(len(ids), i, j)
    least = {r: min(ids[k] for k in np.flatnonzero(root == r)) for r in set(root)}
    return {ids[k]: (int(near[k].sum()) - 1, least[root[k]]) for k in range(len(ids))}


@pytest.mark.parametrize("block", [2048, 40])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(V, "BLOCK", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    x = [c + rng.normal(size=16) * rng.choice([0.02, 0.2, 0.3]) for c in centres for _ in range(12)] + [centres[0]] * 50 + list(rng.normal(size=(700, 16)))
    rows = [(int(i), [float(a) for a in np.float32(v)]) for i, v in zip(rng.permutation(len(x)), x)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] + [1.0] * 15), (9003, [None] + [1.0] * 15), (9004, [1.0]), (9005, []), (9006, [float("inf")] * 16)]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, copies int").repartition(4)
    got = {r.vec_id: r for r in V.near_duplicate_vectors(df).collect()}
    want = expected(rows)
    assert len(got) == len(rows) + len(odd)
    assert all(got[i].n_links == 0 and got[i].kept and got[i].component_id == i for i, _ in odd)
    assert all(got[i].n_links <= n for i, (n, _) in want.items())
    assert sum(got[i].n_links for i in want) >= 0.99 * sum(n for n, _ in want.values())
    assert np.mean([got[i].component_id == c for i, (_, c) in want.items()]) > 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_far_neighbours_are_found_when_the_sample_has_none(spark, monkeypatch):
    monkeypatch.setattr(V, "SAMPLE", 600)
    monkeypatch.setattr(V, "PER_CELL", 8)
    x = V.unit(np.random.default_rng(4).normal(size=(12_000, 64)))
    monkeypatch.setattr(V, "SIMILAR", 0.952)
    near = V.made_neighbours(x[:500])
    monkeypatch.setattr(V, "SIMILAR", 0.95)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([x, near]))], "vec_id long, embedding array<double>")
    assert V.near_duplicate_vectors(df).where("n_links = 1").count() >= 2 * 0.97 * 500


def test_every_length_is_compared(spark):
    rows = [(i, [1.0, float(i)]) for i in range(30)] + [(100, [2.0]), (101, [3.0]), (102, [-1.0]), (200, [1.0, 2.0, 3.0]), (201, [2.0, 4.0, 6.1])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in V.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert [got[i] for i in (100, 101, 102, 200, 201)] == [(1, 100), (1, 100), (0, 102), (1, 200), (1, 200)]


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert sorted(tuple(r) for r in V.near_duplicate_vectors(df).collect()) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert V.near_duplicate_vectors(df.limit(0)).count() == 0
