"""Decontamination against a plain scan of every window."""

import hashlib
import re

from taxiflow.llm import contamination as C

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items):
    out = {}
    for doc, text in docs:
        w, hit, held = words(text), set(), []
        for item, other in items:
            v = words(other)
            k = min(10, len(v))
            keys = {tuple(v[i : i + k]) for i in range(len(v) - k + 1)} if v else set()
            at = [i for i in range(len(w) - k + 1) if tuple(w[i : i + k]) in keys] if keys else []
            hit.update(j for i in at for j in range(i, i + k))
            held += [str(item)] if at else []
        out[doc] = (len(w), len(hit), len(held), hashlib.sha256(",".join(sorted(held)).encode()).hexdigest(), bool(hit))
    return out


ITEMS = [(1, " ".join(f"w{i}" for i in range(14))), (2, "Été à Zürich!"), (3, None), (4, "... --"), (10, "W3 w4 w5 w6 w7 w8 w9 w10 w11 w12"), (5, "dup"), (5, "dup")]
DOCS = [
    (1, "x " + ", ".join(f"W{i}" for i in range(12)) + " y"),
    (2, "été à zürich"), (3, "Été à zürich"), (4, None), (5, ""), (6, "!!"), (7, "w0 w1 w2 w3 w4 w5 w6 w7 w8"),
    (8, "été à"), (9, "zürich"), (10, "long " * 200_000 + "dup"), (11, " ".join(f"w{i}" for i in range(3, 13))),
]


def test_matches_plain_scan(spark, monkeypatch):
    docs = spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, text string, items string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    want = expected(DOCS, {(i, t) for i, t in ITEMS})
    assert {r[0]: tuple(r)[1:] for r in C.contamination_report(docs, items).collect()} == want
    monkeypatch.setattr(C, "BLOCK_WORDS", 5)
    assert {r[0]: tuple(r)[1:] for r in C.contamination_report(docs, items).collect()} == want
    kept = C.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, x in want.items() if not x[-1]}


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS[:3], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert not any(r.contaminated for r in C.contamination_report(docs, items).collect())
    assert C.contamination_report(docs.limit(0), items).count() == 0
