"""Connected components against a plain union of sets."""

import random

from taxiflow.llm.components import components, store


def expected(edges):
    sets = {}
    for a, b in edges:
        both = sets.get(a, {a}) | sets.get(b, {b})
        sets.update(dict.fromkeys(both, both))
    return {node: min(group) for node, group in sets.items() if len(group) > 1}


def test_hubs_chains_and_repeated_edges(spark):
    rng = random.Random(5)
    hub = [(700, n) for n in range(701, 1500)] + [(n, 700) for n in range(2000, 2100)]
    chain = [(n, n + 1) for n in range(3000, 3060)]
    rest = [(rng.randrange(4000, 4400), rng.randrange(4000, 4400)) for _ in range(180)]
    edges = hub + chain + rest + hub[:5] + [(1499, 10), (5000, 5000), (-3, 3059)]
    rows = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.root for r in rows} == expected(edges)


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_edges_are_counted_while_they_are_written(spark, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "first", None)  # no second pass over the edges asks for their state
    rows = components(spark.createDataFrame([(1, 2), (2, 3), (3, 4), (7, 8)], "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == {1: 1, 2: 1, 3: 1, 4: 1, 7: 7, 8: 7}


def test_few_rows_go_to_few_files(spark):
    stored = store(spark.range(1000).repartition(40), "numbers", 1000)
    assert stored.count() == 1000 and len(stored.inputFiles()) <= 8
