"""Streaming Viterbi against a search over the whole text, and exact round trips."""

import random

import pytest

from taxiflow.llm import subwords as S

TEXTS = ["", " ", "  a  b ", "Hello world", "the quick\n\tbrown fox", "▁literal ▁", "漢字 😀 é", "<s> </s> <0x41> <unk>", "a" * 3000, "x ab " * 3000, "\x00\x7f"]


@pytest.fixture(scope="module")
def vocabulary():
    return S.load_vocabulary()


def best_score(text, v):
    """Plain dynamic programme without streaming."""
    low = min(s for _, s in v.pieces.values()) - 10
    longest = max(map(len, v.pieces))
    best = [0.0]
    for j in range(1, len(text) + 1):
        best.append(max(best[i] + (v.pieces[text[i:j]][1] if text[i:j] in v.pieces else low) for i in range(max(0, j - longest), j) if text[i:j] in v.pieces or j == i + 1))
    return best[-1]


def score(ids, v):
    by = {i: s for i, s in v.pieces.values()}
    return sum(by[i] for i in ids)


def test_streaming_finds_the_best_path(vocabulary):
    rng = random.Random(1)
    texts = ["".join(rng.choice("abetn ") for _ in range(rng.randrange(1, 400))) for _ in range(60)] + ["a" * 700, "=" * 500]
    encoder = S.Encoder(vocabulary)
    for text in texts:
        assert score(encoder.encode(text), vocabulary) == pytest.approx(best_score(" " + text, vocabulary))


def test_paths_that_never_touch_are_still_committed_right():
    pieces = {p: (i, s) for i, (p, s) in enumerate([("a", -3.0), ("aa", -2.0), ("aaa", -2.5), ("ab", -1.0), (" ", -1.0)])}
    v = S.Vocabulary(pieces, tuple(range(100, 356)), ())
    for text in ("a" * 301 + "b", "a" * 302, "a" * 303 + "b" + "a" * 200):
        got = S.Encoder(v).encode(text)
        assert sum(s for i in got for j, s in pieces.values() if i == j) == pytest.approx(best_score(" " + text, v))


def test_round_trip(spark, vocabulary):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*TEXTS, None, "same", "same"])], "doc_id long, text string, ids string")
    coded = S.encode_texts(docs, vocabulary)
    rows = S.decode_ids(coded, vocabulary).collect()
    assert len(rows) == len(TEXTS) + 3
    assert all(r.decoded == r.text and r.restored is (None if r.text is None else True) for r in rows)
    assert S.encode_texts(docs.limit(0), vocabulary).count() == 0


def test_ids_cut_out_of_a_text_can_be_read(vocabulary):
    ids = S.Encoder(vocabulary).encode("one two \U0001f9ec three")
    assert S.decode(ids, vocabulary) == "one two \U0001f9ec three"
    for at in range(len(ids)):
        front, back = S.decode(ids[:at], vocabulary), S.decode(ids[at:], vocabulary)
        assert "one two \U0001f9ec three".startswith(front.rstrip("\ufffd")) and back.endswith("three"[-1])
