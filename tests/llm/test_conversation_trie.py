"""The prefix trie against a brute-force one. All chat turns here are made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from taxiflow.llm import conversation_trie as T

KIND = "conv_id long, turns array<struct<role string, text string>>, depth string"


def brute_force(chats):
    nodes = {}
    for c, turns in chats.items():
        turns = [(r or "", t or "") for r, t in turns or []]
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append((c, len(turns)))
    out = set()
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(map(str, sorted(c for c, n in members if n == len(path))))
        parent = min(nodes[path[:-1]])[0] if path else None
        out.add((min(members)[0], len(path), parent, len(members), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def rows(df):
    got = df.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()
    assert len(set(got)) == len(got)
    return {tuple(r) for r in got}


@pytest.mark.parametrize("shard_turns", [3, 500_000])
def test_equals_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(T, "SHARD_TURNS", shard_turns)
    rng = random.Random(shard_turns)
    chats = {c * 40_000 - 200_000: [(rng.choice(["user", "assistant", None]), rng.choice(["a", "bé漢", "", None])) for _ in range(rng.randrange(5))] for c in range(60)}
    chats |= {c: [("user", "same")] * 3 for c in range(1, 40)} | {777: None, 778: [("user", "x" * 100_000)] * 150}
    df = spark.createDataFrame([(c, t, "x") for c, t in chats.items()] + [(None, [("user", "a")], "x")], KIND)
    assert rows(T.prefix_trie(df.repartition(4))) == brute_force(chats)


def test_empty_table_and_single_root(spark):
    assert T.prefix_trie(spark.createDataFrame([], KIND)).count() == 0
    assert rows(T.prefix_trie(spark.createDataFrame([(5, [], "x"), (5, [], "x")], KIND))) == brute_force({5: []})


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(1)
    high, low = rng.integers(-(2**63), 2**63 - 1, (2, 50_000))
    low[:100] = low[0]
    table = T.SlotTable(high, low)
    assert sorted(table.find(high, low)) == list(range(50_000))
    with pytest.raises(KeyError):
        table.find(np.array([5]), np.array([6]))
