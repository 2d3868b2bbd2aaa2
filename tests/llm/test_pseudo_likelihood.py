"""Pseudo-likelihood: a proper distribution that prefers held-out sentences to shuffled ones."""

import random

import numpy as np

from taxiflow.llm import pseudo_likelihood as P


def sentence(rng):
    """Made-up grammar: each word allows five next ones."""
    w, out = rng.randrange(60), []
    for _ in range(rng.randrange(8, 30)):
        out.append(f"w{w}")
        w = (7 * w + rng.randrange(5)) % 60
    return out


def test_prefers_real_order(spark):
    rng = random.Random(8)
    train = spark.createDataFrame([(i, " ".join(sentence(rng))) for i in range(3000)], "doc_id long, text string")
    classes, network = P.fit_language_model(train)
    every = np.arange(P.SIDE**2)
    around = np.tile([3, 4, 5, P.OUTSIDE], (len(every), 1))
    assert abs(np.exp(network.log_probability(every, around)).sum() - 1) < 1e-3
    tests, rows = [sentence(rng) for _ in range(200)], []
    for i, words in enumerate(tests):
        rows += [(i, " ".join(words), 1), (1000 + i, " ".join(rng.sample(words, len(words))), 1)]
    odd = [(5000, None, 1), (5001, "", None), (5002, "?!", 1), (5003, "w1 " * 200_000, 1), (5004, "unseen", 1), (5004, "unseen", 1)]
    scored = P.score_texts(spark.createDataFrame(rows + odd, "doc_id long, text string, n_words int"), classes, network).collect()
    by = {r.doc_id: r for r in scored}
    assert len(scored) == len(rows) + len(odd)
    assert np.mean([by[i].log_likelihood > by[1000 + i].log_likelihood for i in range(200)]) > 0.95
    assert all((by[i].n_words, by[i].log_likelihood, by[i].mean_log_likelihood) == (0, 0, None) for i in (5000, 5001, 5002))
    assert by[5003].n_words == 200_000 and by[5004].log_likelihood < by[0].mean_log_likelihood


def test_training_words_are_drawn_evenly(spark, monkeypatch):
    monkeypatch.setattr(P, "TRAINING_WORDS", 20_000)
    seen, fit = [], P.Network.fit
    monkeypatch.setattr(P.Network, "fit", lambda self, own, around, **more: seen.append((own, around[:, 2])) or fit(self, own, around, **more))
    rng = random.Random(3)
    texts = [sentence(rng) for _ in range(6000)] + [["w1", "w7"] * 10] * 500
    classes, _ = P.fit_language_model(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    own, after = seen[0]
    total = sum(map(len, texts))
    assert 0.9 < len(own) / 20_000 < 1.1
    drawn = np.unique(own * 2000 + after, return_counts=True)[1]
    assert len(drawn) >= 300 and drawn.max() < 1.3 * 20_000 / total * 5500


def test_words_beyond_the_grid_are_told_apart_by_context(spark, monkeypatch):
    monkeypatch.setattr(P, "TRAINING_WORDS", 60_000)
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(1100)}" for _ in range(60)) for _ in range(1100)]
    for i in range(40):
        texts += [f"left{i % 2} rare{i} right{i % 2}"] * 30
    rng.shuffle(texts)
    classes, network = P.fit_language_model(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2))
    assert np.isclose(np.exp(network.tree.log_probability(np.arange(len(network.tree.odds)), np.ones((len(network.tree.odds), P.HIDDEN)))).sum(), 1, atol=1e-3)
    tests = [(2 * i + k, f"left{k} rare{i} right{k}") for i in range(40) for k in (0, 1)]
    by = {r.doc_id: r.log_likelihood for r in P.score_texts(spark.createDataFrame(tests, "doc_id long, text string"), classes, network).collect()}
    gain = [by[4 * i] + by[4 * i + 3] - by[4 * i + 1] - by[4 * i + 2] for i in range(20)]
    assert min(gain) > 0.001, gain


def test_empty_table(spark):
    assert P.likelihood_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
