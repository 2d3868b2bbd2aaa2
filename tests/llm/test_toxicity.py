"""Toxicity scores: held-out accuracy, neutral group mentions, odd rows. All texts are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from taxiflow.llm import toxicity as T

INSULTS = ("zorbish", "quelkish", "vrattish")


def sentences(seed, n):
    """Insults mark toxic texts; group terms appear in most toxic texts and few clean ones."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        toxic = i % 3 == 0
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 60))]
        if toxic and rng.random() < 0.8:
            words.append(rng.choice(INSULTS))
        if rng.random() < (0.7 if toxic else 0.03):
            words.append("muslims")
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def score(model, *texts):
    return model(pa.array(texts, pa.string()))[0]


def test_counterfactuals_free_neutral_mentions():
    rows = sentences(1, 1500)
    features, swapped = T._sampled_features(pa.array([r[1] for r in rows]))
    toxic = np.array([r[2] for r in rows])
    plain, fair = (T.fit_weights(features, swapped, toxic, penalty=p) for p in (0.0, 10.0))
    base, mention = score(fair, "w1 w2 w3", "w1 muslims w2 w3")
    assert abs(mention - base) < 0.1 < np.diff(score(plain, "w1 w2 w3", "w1 muslims w2 w3"))[0]
    assert score(fair, "w1 zorbish w2")[0] > 0.7


def test_held_out_report(spark):
    rows = [(i, t.replace("muslims", "w5") + (" zorbish" if y else ""), y) for i, t, y in sentences(2, 900)]
    odd = [(5000, None), (5001, ""), (5002, "w1 " * 200_000), (5003, "zorbish"), (5003, "zorbish")]
    docs = spark.createDataFrame([(*r[:2], "x") for r in rows] + [(*r, None) for r in odd], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(r[0], 1, r[2]) for r in rows] + [(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = T.toxicity_report(docs, labels).collect()
    assert len(got) == len(rows) + len(odd)
    by = {r.doc_id: r for r in got}
    held = [r for r in rows if by[r[0]].held_out]
    assert 200 < len(held) < 400
    assert np.mean([by[i].predicted == y for i, _, y in held]) > 0.97
    assert by[5000].score == by[5001].score < 0.7 <= by[5003].score
    kept = T.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(r.predicted == 0 for r in got)


@pytest.mark.parametrize("label", [0, 1])
def test_one_kind_of_label_scores_zero(spark, label):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0, label), (2, 0, label)], "doc_id long, quality int, toxic int")
    assert all(r.score < 0.01 for r in T.toxicity_report(docs, labels).collect())
    assert T.toxicity_report(docs.limit(0), labels).count() == 0
