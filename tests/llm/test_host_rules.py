"""Quality rules against a plain count, and the shrinking of host rates. All texts are made up for the test."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from taxiflow.llm import host_rules as H

SPACE = r"[^\x20\x09-\x0D]+"


def plain(text):
    text = text or ""
    words = re.findall(SPACE, text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    hit = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(SPACE, x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit)


def made_texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "a b c d e f g h", "x " * 40, "é漢😀 # <b>\n\n# <b>\r\n# <b>", "a b c\x1cd", "same line\nsame line\n same line"]
    for _ in range(60):
        base = [rng.choice("ab") for _ in range(rng.randrange(60))]
        texts.append("".join(w + rng.choice([" ", "\n", "  ", "\r\n", "\x0b"]) for w in base))
    texts.append(" ".join(str(i % 9000) for i in range(20_000)))
    return texts


def test_measures_equal_a_plain_count(spark):
    texts = made_texts()
    rows = [(i, t, "h", 7) for i, t in enumerate(texts)] + [(0, None, "h", 7)]
    got = H.host_quality(spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")).collect()
    assert len(got) == len(rows)
    for r in got:
        want = plain(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_bad_hosts_lose_all_documents_and_small_hosts_are_shrunk(spark):
    good, bad = " ".join(f"word{i}" for i in range(30)), "too short"
    rows = [("good", good)] * 300 + [("good", bad)] * 10 + [("bad", bad)] * 95 + [("bad", good)] * 5 + [(None, good), (None, bad)]
    for i in range(40):
        rows += [(f"other{i}", good)] * 20
    rows += [("new", bad), ("new", good)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string")
    got = H.host_quality(docs).groupBy("host", "base_failed", "kept").count().collect()
    counts = {(r.host, r.base_failed, r.kept): r["count"] for r in got if not (r.host or "").startswith("other")}
    assert counts == {
        ("good", False, True): 300, ("good", True, False): 10, ("bad", True, False): 95, ("bad", False, False): 5,
        (None, False, True): 1, (None, True, False): 1, ("new", False, True): 1, ("new", True, False): 1,
    }


@pytest.mark.parametrize("a,b", [(2.0, 18.0), (1.0, 1.0)])
def test_prior_is_recovered(spark, a, b):
    rng = random.Random(1)
    rows = []
    for _ in range(3000):
        p, n = rng.betavariate(a, b), rng.choice([5, 50, 200])
        rows.append((n, sum(rng.random() < p for _ in range(n))))
    got = H.beta_prior(spark.createDataFrame(rows, "n_docs long, short long"), "short")
    assert got == pytest.approx((a, b), rel=0.15)


def test_empty_table_and_equal_hosts(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert H.host_quality(docs).count() == 0
    same = spark.range(9).select(F.lit(10).alias("n_docs"), F.lit(0).alias("short"))
    a, b = H.beta_prior(same, "short")
    assert a == 0 and b > 1e6
