"""Toxicity scores from a word classifier that is held to ignore who a sentence mentions.

A logistic model over the words of a text and their beginnings is fitted on a bounded sample of
labelled rows. Each sampled text that names a group gets a counterfactual: the same text with
the term swapped for another of its set. The fit penalises the squared difference between the
two scores, so a neutral mention does not move the score even where labels lean on it.

Defined results: null and empty texts get the model's base score; without labels of both kinds
every text scores 0; repeated labelled rows count as often as they appear.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField

from taxiflow.llm.text_arrays import ALNUM, ORDER_KEYS, Texts, map_texts, mix

#: Labelled rows the model is fitted on, at most, of each kind.
SAMPLE_PER_LABEL = 3_000
REJECT_FROM = 0.7
#: Strength of the penalty on score changes between a text and its counterfactual.
COUNTERFACTUAL_WEIGHT = 10.0
#: Words are seen whole and by their first bytes, which catches inflected and compound forms.
PREFIXES = (None, 4, 5, 7)
#: Terms that name a group; each is swapped for another of its line.
IDENTITY_TERMS = (
    "women men girls boys",
    "woman man girl boy",
    "gay lesbian straight bisexual transgender",
    "black white asian latino arab african european",
    "muslim christian jewish hindu buddhist atheist",
    "muslims christians jews hindus buddhists atheists",
    "immigrants refugees foreigners natives",
    "old young disabled deaf blind",
)


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For each word, one 32-bit feature per entry of ``PREFIXES``; and the first word of each row."""
    words = texts.words(ALNUM)
    made = [mix(words.hashes(n) * ORDER_KEYS[k]) for k, n in enumerate(PREFIXES)]
    return (np.stack(made, 1) >> np.uint64(32)).astype(np.uint32).view(np.int32), words.first


def _swaps() -> tuple[np.ndarray, np.ndarray]:
    """Features of each identity term, sorted by the whole word's, and those of its replacement."""
    lines = [line.split() for line in IDENTITY_TERMS]
    own, _ = _features(Texts(pa.array([w for line in lines for w in line])))
    other, _ = _features(Texts(pa.array([w for line in lines for w in line[1:] + line[:1]])))
    order = np.argsort(own[:, 0])
    return own[order], other[order]


def _sampled_features(column: pa.Array) -> list:
    """Distinct features of each text, and of its counterfactual where it names a group."""
    features, first = _features(Texts(column))
    own, other = _swaps()
    at = np.minimum(np.searchsorted(own[:, 0], features[:, 0]), len(own) - 1)
    named = own[at, 0] == features[:, 0]
    swapped = np.where(named[:, None], other[at], features)
    out: list[list] = [[], []]
    for a, b in zip(first[:-1], first[1:], strict=True):
        out[0].append(np.unique(features[a:b]))
        out[1].append(np.unique(swapped[a:b]) if named[a:b].any() else np.empty(0, np.int32))
    return out


@dataclass(frozen=True)
class Model:
    """Weights by feature, sorted by feature; ``base`` is the score of a text with none, as log-odds."""

    features: np.ndarray
    weights: np.ndarray
    base: float

    def __call__(self, column: pa.Array) -> list:
        texts = Texts(column)
        features, first = _features(texts)
        total = np.full(len(texts), self.base)
        if len(self.features) and len(features):
            at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
            word, kind = np.nonzero(self.features[at] == features)
            found = np.unique(np.stack([np.searchsorted(first, word, "right") - 1, at[word, kind]]), axis=1)
            total += np.bincount(found[0], self.weights[found[1]], len(texts))
        return [1 / (1 + np.exp(-np.clip(total, -50, 50)))]


def _matrix(lists: list[np.ndarray], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each chosen feature that a row holds."""
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    values = np.concatenate([*lists, np.empty(0, np.int32)]).astype(np.int32)
    at = np.minimum(np.searchsorted(chosen, values), max(len(chosen) - 1, 0))
    hit = chosen[at] == values if len(chosen) else np.zeros(len(values), bool)
    return rows[hit], at[hit]


def fit_weights(features: list[np.ndarray], swapped: list[np.ndarray], toxic: np.ndarray, steps: int = 400, penalty: float = COUNTERFACTUAL_WEIGHT) -> Model:
    """Choose the features that tell the two kinds apart, then fit a regularised logistic model."""
    toxic = toxic.astype(float)
    if not 0 < toxic.sum() < len(toxic):
        return Model(np.empty(0, np.int32), np.empty(0), -50.0)
    rows = np.repeat(np.arange(len(features)), [len(x) for x in features])
    values, column = np.unique(np.concatenate(features), return_inverse=True)
    held = np.bincount(column, toxic[rows], len(values)), np.bincount(column, 1 - toxic[rows], len(values))
    share = (held[0] + held[1]) / len(toxic)
    spread = np.sqrt(share * (1 - share) * (1 / toxic.sum() + 1 / (1 - toxic).sum())) + 1e-9
    apart = np.abs(held[0] / toxic.sum() - held[1] / (1 - toxic).sum()) / spread
    chosen = values[(apart > 4) | ((apart > 2.5) & (np.minimum(*held) == 0))]
    (r, c), own = _matrix(features, chosen), np.flatnonzero([len(x) > 0 for x in swapped])
    (a, b), (p, q) = _matrix([features[i] for i in own], chosen), _matrix([swapped[i] for i in own], chosen)
    balance = np.where(toxic > 0, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
    w, base = np.zeros(len(chosen)), -1.0
    moment, size = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-np.clip(base + np.bincount(r, w[c], len(toxic)), -50, 50)))
        error = balance * (score - toxic)
        slope = np.bincount(c, error[r], len(w)) + 1e-4 * w
        if len(own):
            change = np.bincount(a, w[b], len(own)) - np.bincount(p, w[q], len(own))
            slope += penalty / len(own) * (np.bincount(b, change[a], len(w)) - np.bincount(q, change[p], len(w)))
        slope = np.append(slope, error.sum())
        moment, size = 0.9 * moment + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        move = 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-9)
        w, base = w - move[:-1], base - move[-1]
    return Model(chosen, w, float(base))


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id") -> Model:
    """Fit on at most ``SAMPLE_PER_LABEL`` rows of each label, chosen by a hash of ``key``."""
    small = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    sizes = {r.label: r["count"] for r in small.where("label in (0, 1)").groupBy("label").count().collect()}
    keep = F.lit(False)
    for value, n in sizes.items():
        share = min(1.0, 0.9 * SAMPLE_PER_LABEL / n)
        keep = keep | ((F.col("label") == value) & (F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000)))
    fields = [StructField(n, ArrayType(IntegerType())) for n in ("features", "swapped")]
    sample = map_texts(small.where(keep), "text", fields, lambda: _sampled_features).select("features", "swapped", "label").toArrow()
    lists = [[np.asarray(x.values, np.int32) for x in sample[n]] for n in ("features", "swapped")]
    return fit_weights(*lists, np.asarray(sample["label"]))


def score_toxicity(docs: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """Add the column ``into``, from 0 to 1: how likely the text is toxic."""
    return map_texts(docs, text, [StructField(into, DoubleType())], lambda: model)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose labels may be learnt from; a third of all ids is held out."""
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(known, "doc_id")


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model learnt from the labels that are not held out."""
    model = fit_toxicity(labelled_texts(docs, labels))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Keep the documents that score below ``REJECT_FROM``, with the columns they came with.

    The model learns from the labelled texts of ``labelled``, by default of ``docs``.
    """
    model = fit_toxicity(labelled_texts(docs if labelled is None else labelled, labels))
    score = "_".join(["toxicity_score", *docs.columns])  # a name that no column of the documents has
    return score_toxicity(docs, model, into=score).where(F.col(f"`{score}`") < REJECT_FROM).select(*docs.columns)
