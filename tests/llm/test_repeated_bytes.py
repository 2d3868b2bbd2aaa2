"""Removal of repeated 50-byte strings against a dictionary of every window."""

import hashlib
import random

import pytest

from taxiflow.llm import repeated_bytes as R


def expected(docs):
    first = {}
    for doc, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], doc)
    out = set()
    for doc, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < doc:
                gone[i : i + 50] = b"\1" * 50
        spans = sum(1 for i, x in enumerate(gone) if x and (i == 0 or not gone[i - 1]))
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out.add((doc, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def corpus():
    rng = random.Random(3)
    piece = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    shared = [piece(n) for n in (49, 50, 51, 80, 300)]
    texts = [None, "", "a" * 49, "a" * 50, "a" * 5000, "a" * 120 + "b" + "a" * 60, "ab" * 500, "漢字" * 40, "x" + "漢字" * 40]
    for _ in range(80):
        text = "".join(piece(rng.randrange(0, 120)) + rng.choice(shared)[rng.randrange(0, 3) :] for _ in range(rng.randrange(0, 5)))
        texts.append(text + text[:70] if rng.random() < 0.2 else text)
    texts += texts[10:30]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("parts", [1, 6])
def test_matches_every_window(spark, parts):
    docs = corpus()
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, spans string").repartition(parts)
    got = R.remove_repeated_bytes(df).collect()
    assert {tuple(r)[:5] for r in got} == expected(docs)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in got)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = "".join(chr(97 + i * i % 26) + str(i) for i in range(60))
    df = spark.createDataFrame([(2, text), (2, text), (None, text), (3, text)], "doc_id long, text string")
    got = sorted(((r.doc_id or 0), r.n_removed) for r in R.remove_repeated_bytes(df, with_text=False).collect())
    assert got == [(0, 0), (2, 0), (2, 0), (3, len(text))]
    assert R.remove_repeated_bytes(df.limit(0)).count() == 0
