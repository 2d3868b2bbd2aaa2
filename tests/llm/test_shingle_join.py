"""The shingle join against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from taxiflow.llm import shingle_join as S


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(docs):
    sets = {d: shingles(t) for d, t in docs}
    root = {d: d for d in sets}
    ids = sorted(sets)
    changed = True
    links = [(a, b) for i, a in enumerate(ids) for b in ids[:i] if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            m = min(root[a], root[b])
            changed |= root[a] != m or root[b] != m
            root[a] = root[b] = m
    return {(d, len(sets[d]), root[d]) for d in sets}


def corpus():
    """Families of edited copies with similarities all around the threshold, one shared passage, odd rows."""
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(40)]
    texts = [None, "", " \n", "a", "A", "a b", "é", "x " * 30_000, "x " * 29_000]
    for family in range(25):
        base = [word() for _ in range(rng.choice((6, 12, 60, 200)))]
        for _ in range(rng.choice((1, 2, 12, 30))):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy + (passage if family % 3 == 0 else [])))
    texts += texts[20:40]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("limits", [{}, {"BLOCK": 5, "PAIRED": 3}])
def test_matches_all_pairs(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(S, name, value)
    docs = corpus()
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, family string").repartition(5)
    want = expected(docs)
    assert {tuple(r) for r in S.near_duplicates(df).collect()} == want
    if not limits:
        kept = S.drop_near_duplicates(df)
        assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in want})
        assert S.near_duplicates(df.limit(0)).count() == 0


def test_links_grow_with_the_copies_not_with_their_pairs(spark, monkeypatch):
    rng = random.Random(7)
    texts = []
    for _ in range(4):
        base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
        for _ in range(50):
            copy = list(base)
            copy[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    links, components = [], S.components

    def counted(edges):
        links.append(edges.count())
        return components(edges)

    monkeypatch.setattr(S, "components", counted)
    found = S.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, i - i % 50) for i in range(200)}
    assert sum(links) < 6 * len(texts)


def test_a_common_shingle_ties_its_sets_by_short_paths():
    entries = np.zeros(300, S.ENTRY)
    entries["key"] = entries["near"] = np.random.default_rng(3).permutation(300)
    entries["size"] = np.where(np.arange(300) < 200, 100 + np.arange(300) // 4, 400)  # the last 100 are too large to link with the rest
    met = S._gather(S._meetings(1)(pa.table({"entries": [entries.tobytes()]})), S.PAIR)
    ties = {int(k): set() for k in entries["key"]}
    for a, b in zip(met["a"].tolist(), met["b"].tolist(), strict=True):
        ties[a].add(b)
        ties[b].add(a)
    for part in (entries["key"][:200], entries["key"][200:]):
        reached = {int(part[0])}
        for _ in range(4):
            reached |= {b for a in reached for b in ties[a]}
        assert reached == set(part.tolist())
