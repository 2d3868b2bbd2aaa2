"""Whitening against the covariance of small made-up tables, computed directly."""

import math

import numpy as np
import pytest

from taxiflow.llm import whitening as W

KIND = "vec_id long, embedding array<float>, key string, x int"


def direct(vectors):
    """Distinct whole-number vectors, eigenvalues and vectors of their covariance."""
    x = np.array(sorted({tuple(math.floor(256 * float(np.float32(c))) for c in v) for v in vectors}))
    centred = x - x.mean(axis=0)
    e, v = np.linalg.eigh(centred.T @ centred / len(x))
    return x, e[::-1], v[:, ::-1]


@pytest.mark.parametrize("scales", [np.linspace(3, 0.5, 12), np.logspace(6, -1, 12)])
def test_components_equal_direct_ones(spark, scales):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(400, 12)) * scales + 1).astype("float32").tolist()
    rows += [rows[0]] * 150
    got = W.whiten(spark.createDataFrame([(i, r, "k", 1) for i, r in enumerate(rows)], KIND).repartition(5)).collect()
    x, e, v = direct(rows)
    assert len(got) == 4 * len(rows)
    by_key = {(r.vec_id, r.component): r for r in got}
    signs = {}
    for (i, c), r in by_key.items():
        own = np.array([math.floor(256 * float(np.float32(a))) for a in rows[i]])
        want = (own - x.mean(axis=0)) @ v[:, c - 1] / math.sqrt(e[c - 1])
        sign = signs.setdefault(c, math.copysign(1, want * r.whitened))
        assert r.whitened == pytest.approx(sign * want, abs=1e-6)
        assert (r.n, int(r.deviation)) == (len(x), sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(own, x.sum(axis=0))))
        assert r.explained == pytest.approx(e[c - 1] / e.sum(), rel=1e-6) and r.identity_error < 1e-6


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, [1.0, 3.0]), (3, [2.0, 2.0]), (3, [2.0, 2.0]), (4, None), (5, []), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (None, [0.0, -0.0])]
    rows += [(10, [5.0]), (11, [5.0]), (12, [1.0, 2.0, 3.0]), (13, [2.0, 4.0, 6.0]), (14, [3e38, 1.0, 0.0, 1.0])]
    got = W.whiten(spark.createDataFrame([(*r, "k", 1) for r in rows], KIND)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == sorted([(i, c) for i in (0, 1, 2, 3, 3) for c in (1, 2)] + [(12, 1), (13, 1)])
    assert {r.n for r in got if r.vec_id in (12, 13)} == {2} and all(r.identity_error < 1e-9 for r in got)
    assert sorted(abs(r.whitened) for r in got if r.vec_id in (12, 13)) == pytest.approx([1, 1])


def test_empty_table(spark):
    assert W.whiten(spark.createDataFrame([], KIND)).count() == 0
