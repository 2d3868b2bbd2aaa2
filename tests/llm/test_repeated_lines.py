"""Repeated runs of lines: every long repeat goes, first occurrences and short lines stay."""

import random

from taxiflow.llm import repeated_lines as L


def line(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def test_long_repeats_go_and_firsts_stay(spark):
    rng = random.Random(4)
    passages = [[line(rng, n) for n in sizes] for sizes in ((55,), (12, 15, 30), (9,) * 12, (30, 3, 28, 4))]
    short = line(rng, 6)
    docs, own = [], {}
    for i in range(120):
        fresh = [line(rng, rng.randrange(1, 25)) for _ in range(rng.randrange(1, 6))]
        lines = fresh[:2] + (passages[i % 4] if i % 3 else []) + [short, ""] + fresh[2:]
        own[i] = (fresh, i % 4 if i % 3 else None)
        docs.append((i, "\n".join(lines), "en"))
    docs += [(200, None, "en"), (201, "", None), (202, docs[0][1], "en"), (None, docs[1][1], "en")]
    df = spark.createDataFrame(docs, "doc_id long, text string, runs string").repartition(4)
    got = {r.doc_id: r for r in L.remove_repeated_lines(df).collect()}
    first = {}
    for i, (fresh, passage) in own.items():
        left = got[i].text.split("\n")
        assert set(fresh) <= set(left)
        if passage is not None:
            assert all((x in left) == (first.setdefault(passage, i) == i) for x in passages[passage]), i
    assert got[200].text is None and got[201].text == "" and got[None].text == docs[1][1]
    assert set(got[202].text.split("\n")).isdisjoint(x for x in docs[0][1].split("\n") if len(x.split()) >= 20)
    kept = L.drop_repeated_lines(df)
    assert kept.columns == df.columns


def test_repeats_beside_a_frequent_line_go(spark):
    rng = random.Random(9)
    frequent = line(rng, 25)
    passages = [line(rng, 30) for _ in range(40)]
    docs = [(0, "\n".join([line(rng, 30), frequent, line(rng, 30)]))]
    for i, passage in enumerate(passages):
        around = [passage, frequent] if i % 2 else [frequent, passage]
        docs += [(k, "\n".join([line(rng, 30), *around, line(rng, 30)])) for k in (2 * i + 1, 2 * i + 2)]
    got = {r.doc_id: r.text.split("\n") for r in L.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for i, passage in enumerate(passages):
        assert passage in got[2 * i + 1] and len(got[2 * i + 2]) == 2, i


def test_whole_copies_are_dropped_and_n_chars_follows(spark):
    rng = random.Random(6)
    text = "\n".join(line(rng, 30) for _ in range(4))
    more = text + "\nown é line"
    df = spark.createDataFrame([(1, text, len(text)), (2, text, len(text)), (3, more, len(more)), (3, more, len(more))], "doc_id long, text string, n_chars long")
    got = sorted(tuple(r) for r in L.drop_repeated_lines(df).collect())
    assert got == [(1, text, len(text)), (3, "own é line", 10), (3, "own é line", 10)]
    assert L.drop_repeated_lines(df.limit(0)).count() == 0
