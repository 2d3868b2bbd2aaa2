"""Score texts by how well each word is predicted from the words on both sides of it.

Words are counted over the whole corpus. The most frequent ones get a place each in a grid of
``SIDE * SIDE`` classes, all others share one. A small network, trained here, sees two words on
either side of a masked one and predicts the row of its class, then the column given the row.
The shared class is a binary tree with a leaf for each word seen ``LEAF_COUNT`` times or more, so
the tree grows with the corpus; every fork is a logistic regression on the network's hidden layer.
Words too rare to learn from share one leaf evenly. The sum of the logarithms of the words'
probabilities is the pseudo-likelihood of the text.

A first model is trained on a sample. Each task then trains it on its own share of masked words,
which grow with the corpus, and the weights are averaged; they vary slightly with the partitions.

Defined results: a null or wordless text has no words, a sum of 0 and no mean.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from taxiflow.llm.components import store
from taxiflow.llm.text_arrays import ALNUM, Texts, map_texts, mix, slices

SIDE = 32
REACH = (-2, -1, 1, 2)
HIDDEN = 32
#: Masked words that the first model is trained on, about, and that a task holds at once.
TRAINING_WORDS = 200_000
#: Share of all words that are masked for training; small corpora use up to ``TRAINING_WORDS``.
MASKED = 0.15
LEAF_COUNT = 20
OUTSIDE = SIDE * SIDE  # what stands beyond the ends of a text


@dataclass(frozen=True)
class Classes:
    """``words`` are the sorted hashes of the words told apart, ``ids`` their classes, or ``OUTSIDE`` plus their leaves in class 0.

    ``sharing`` words are on leaf 0.
    """

    words: np.ndarray
    ids: np.ndarray
    sharing: int

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.ids[at], 0)

    def around(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Class of each word, its leaf in class 0, classes of the words around it, and its row."""
        words = texts.words(ALNUM)
        number, rows = self(words.hashes()), words.rows()
        padded = np.full(len(rows) + 2 * len(texts) + 2, OUTSIDE)
        at = np.arange(len(rows)) + 2 * rows + 2
        own = np.where(number > OUTSIDE, 0, number)
        padded[at] = own
        return own, np.maximum(number - OUTSIDE, 0), np.stack([padded[at + r] for r in REACH], 1), rows


class Tree:
    """A binary tree over leaves, split where their counts balance; untrained, it gives each leaf its share of the count.

    The fork between the leaves ``k - 1`` and ``k`` has the number ``k``; 0 stands for none.
    """

    def __init__(self, counts: np.ndarray):
        total = np.concatenate([[0], np.cumsum(counts, dtype=float)])
        self.below = np.zeros((2, len(counts)), np.int32)
        self.odds = np.zeros(len(counts), np.float32)
        self.vectors = np.zeros((len(counts), HIDDEN), np.float32)
        low, high, side, above = np.array([[0], [len(counts)], [0], [0]])
        while (open_ := high - low > 1).any():
            low, high, side, above = low[open_], high[open_], side[open_], above[open_]
            fork = np.clip(np.searchsorted(total, (total[low] + total[high]) / 2), low + 1, high - 1)
            self.below[side, above] = fork
            self.odds[fork] = np.log((total[high] - total[fork]) / (total[fork] - total[low]))
            low, high = np.concatenate([low, fork]), np.concatenate([fork, high])
            side, above = np.repeat([0, 1], len(fork)), np.concatenate([fork, fork])

    def _forks(self, leaf: np.ndarray, hidden: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Level by level: the words that meet a fork, the fork, their hidden layer, their turn and its log-odds.

        The leaves come in order; so do the forks of a level then.
        """
        some, fork = np.arange(len(leaf)), np.full(len(leaf), self.below[0, 0])
        while True:
            if not (open_ := fork > 0).all():
                some, fork, leaf, hidden = some[open_], fork[open_], leaf[open_], hidden[open_]
            if not len(some):
                return
            turn = leaf >= fork
            yield some, fork, hidden, turn, np.einsum("ij,ij->i", hidden, self.vectors[fork]) + self.odds[fork]
            fork = self.below[turn.view(np.int8), fork]

    def log_probability(self, leaf: np.ndarray, hidden: np.ndarray) -> np.ndarray:
        order, out = np.argsort(leaf), np.zeros(len(leaf))
        for some, _, _, turn, odds in self._forks(leaf[order], hidden[order]):
            out[some] -= np.log(1 + np.exp(np.minimum(np.where(turn, -odds, odds), 80)))
        back = np.empty_like(out)
        back[order] = out
        return back

    def fit(self, leaf: np.ndarray, hidden: np.ndarray, size: np.ndarray, uses: np.ndarray, batch: int = 4096, rate: float = 0.1) -> None:
        """One pass; ``size`` holds the squared slopes so far and ``uses`` how often each fork was met."""
        for at in range(0, len(leaf), batch):
            order = at + np.argsort(leaf[at : at + batch])
            for _, fork, seen, turn, odds in self._forks(leaf[order], hidden[order]):
                known, slope, n = _added(fork, seen * (1 / (1 + np.exp(-odds)) - turn)[:, None])
                size[known] += (slope**2).mean(1)
                uses[known] += n
                self.vectors[known] -= rate * slope / np.sqrt(1 + size[known])[:, None]


def _added(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ones of the sorted ``keys``, the sums of their rows and the numbers of them."""
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    return keys[first], np.add.reduceat(rows, first), np.diff(first, append=len(keys))


def _slopes(like: np.ndarray, place: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The rows added up by place, in an array like a weight."""
    order, out = np.argsort(place), np.zeros_like(like)
    known, total, _ = _added(place[order], rows[order])
    out[known] = total
    return out


class Network:
    """One hidden layer over the classes around a word; two normalised outputs, row and column."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        small = lambda *shape: (rng.normal(size=shape) * 0.1).astype(np.float32)
        self.weights = {
            "inputs": small(len(REACH), OUTSIDE + 1, HIDDEN), "hidden": small(HIDDEN), "row": small(HIDDEN, SIDE), "row0": small(SIDE),
            "column": small(HIDDEN, SIDE), "column0": small(SIDE, SIDE),
        }
        self.tree = Tree(np.ones(1))

    def hidden(self, around: np.ndarray) -> np.ndarray:
        w = self.weights
        return np.tanh(sum(w["inputs"][k][around[:, k]] for k in range(len(REACH))) + w["hidden"])

    def _forward(self, around: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w = self.weights
        hidden = self.hidden(around)
        return hidden, _softmax(hidden @ w["row"] + w["row0"]), _softmax(hidden @ w["column"] + w["column0"][row])

    def log_probability(self, own: np.ndarray, around: np.ndarray, leaf: np.ndarray | None = None) -> np.ndarray:
        """Of each class, and of the leaf in class 0 if given, by the classes around it."""
        out, w = np.empty(len(own)), self.weights
        for at in range(0, len(own), 8192):
            row, column = np.divmod(own[at : at + 8192], SIDE)
            hidden = self.hidden(around[at : at + 8192])
            rows, columns = hidden @ w["row"] + w["row0"], hidden @ w["column"] + w["column0"][row]
            out[at : at + 8192] = _log_share(rows, row) + _log_share(columns, column)
            if leaf is not None:
                shared = np.flatnonzero(own[at : at + 8192] == 0)
                out[at + shared] += self.tree.log_probability(leaf[at + shared], hidden[shared])
        return out

    def fit(self, own: np.ndarray, around: np.ndarray, rounds: int = 4, batch: int = 1024, rate: float = 0.01) -> Network:
        w, rng, step = self.weights, np.random.default_rng(6), 0
        mean, size = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for _ in range(rounds):
            order = rng.permutation(len(own))
            for at in range(0, len(own), batch):
                some, step = order[at : at + batch], step + 1
                row, column = np.divmod(own[some], SIDE)
                hidden, p, q = self._forward(around[some], row)
                p[np.arange(len(some)), row] -= 1
                q[np.arange(len(some)), column] -= 1
                p, q = p / len(some), q / len(some)
                back = (p @ w["row"].T + q @ w["column"].T) * (1 - hidden**2)
                inputs = np.stack([_slopes(w["inputs"][k], around[some, k], back) for k in range(len(REACH))])
                slopes = {"hidden": back.sum(0), "row": hidden.T @ p, "row0": p.sum(0), "column": hidden.T @ q, "column0": _slopes(w["column0"], row, q), "inputs": inputs}
                for name, slope in slopes.items():
                    mean[name] += 0.1 * (slope - mean[name])
                    size[name] += 0.01 * (slope**2 - size[name])
                    w[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(size[name] / (1 - 0.99**step)) + 1e-6)
        return self


def _log_share(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The logarithm of the softmax at one column of each row."""
    x = x - x.max(1, keepdims=True)
    return x[np.arange(len(x)), chosen] - np.log(np.exp(x).sum(1))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words, counts = np.unique(Texts(part.column(0)).words(ALNUM).hashes(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _drawn(rows: np.ndarray, row_keys: np.ndarray, share: float) -> np.ndarray:
    """Whether each word is drawn, by the key of its row and its place there, whatever the word is."""
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return mix(row_keys[rows] ^ mix(place.astype(np.uint64) + np.uint64(1))) >> np.uint64(11) < np.uint64(int(share * (1 << 53)))


def _masked(batches: Iterator[pa.RecordBatch], classes: Classes, share: float) -> Iterator[np.ndarray]:
    """An even share of all words as rows of class, leaf and classes around, about ``TRAINING_WORDS`` at a time."""
    held, n = [], 0
    for batch in batches:
        for part in slices(batch, "text"):
            own, leaf, around, rows = classes.around(Texts(part.column("text")))
            chosen = _drawn(rows, part.column("key").to_numpy().view(np.uint64), share)
            held.append(np.concatenate([own[chosen, None], leaf[chosen, None], around[chosen]], 1).astype(np.int32))
            n += len(held[-1])
            if n >= TRAINING_WORDS:
                yield np.concatenate(held)
                held, n = [], 0
    if n:
        yield np.concatenate(held)


def _vectors(ids: np.ndarray, uses: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(uses, pa.float64()), pa.array([v.tobytes() for v in vectors], pa.binary())], names=["id", "uses", "vector"])


def _mean(table: pa.Table) -> pa.Table:
    """The mean vector of each id, weighted by its uses."""
    known, place = np.unique(np.asarray(table["id"]), return_inverse=True)
    uses = np.asarray(table["uses"])
    total = np.zeros((len(known), HIDDEN))
    np.add.at(total, place, np.frombuffer(b"".join(table["vector"].to_pylist()), np.float32).reshape(-1, HIDDEN) * uses[:, None])
    count = np.bincount(place, uses)
    return pa.Table.from_batches([_vectors(known, count, (total / count[:, None]).astype(np.float32))])


def _trained(texts: DataFrame, classes: Classes, network: Network, share: float, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """Ids, in order, and vectors that ``_train`` makes of the masked words of each task, averaged over the tasks."""
    model = texts.sparkSession.sparkContext.broadcast((classes, network))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, network = model.value
        ids, uses, vectors = _train(copy.deepcopy(network), _masked(batches, classes, share), whole)
        for at in range(0, len(ids), 10_000):
            yield _vectors(ids[at : at + 10_000], uses[at : at + 10_000], vectors[at : at + 10_000])

    schema = "id long, uses double, vector binary"
    found = texts.mapInArrow(run, schema).groupBy(F.floor(F.col("id") / 256)).applyInArrow(_mean, schema).toArrow()
    ids, vectors = np.asarray(found["id"]), np.frombuffer(b"".join(found["vector"].to_pylist()), np.float32).reshape(-1, HIDDEN)
    order = np.argsort(ids)
    return ids[order], vectors[order]


def _train(network: Network, masked: Iterator[np.ndarray], whole: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Train the tree on a task's masked words, and the network first if ``whole``; its rows come before the tree's."""
    tree, n = network.tree, 0
    size, uses = np.zeros((2, len(tree.odds)), np.float32)
    for words in masked:
        if whole:
            network.fit(words[:, 0], words[:, 2:], rounds=1, batch=4096, rate=0.002)
        n += len(words)
        words = words[words[:, 0] == 0]
        hidden = network.hidden(words[:, 2:])
        for _ in range(3):
            tree.fit(words[:, 1], hidden, size, uses)
    rows = np.concatenate([w.reshape(-1, HIDDEN) for w in network.weights.values()])
    met, sent = np.flatnonzero(uses), len(rows) if whole and n else 0
    return np.concatenate([np.arange(sent), len(rows) + met]), np.concatenate([np.full(sent, n), uses[met]]), np.concatenate([rows[:sent], tree.vectors[met]])


def fit_language_model(docs: DataFrame, text: str = "text", key: str = "doc_id") -> tuple[Classes, Network]:
    """Count all words, give the frequent ones a class or a leaf, and train the network on words from all texts.

    ``key`` tells texts apart, so that copies of one text do not all give the same words.
    """
    texts = docs.select(F.col(text).alias("text"), F.xxhash64(key, text).alias("key"))
    counts = store(texts.select("text").mapInArrow(_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(SIDE * SIDE - 1).toArrow()
    often = counts.where(F.col("n") >= LEAF_COUNT).toArrow()
    words, n = (np.asarray(often[c]) for c in ("word", "n"))
    leaves = np.flatnonzero(~np.isin(words, np.asarray(top["word"])))
    leaves = leaves[np.lexsort((words[leaves], -n[leaves]))]
    told = np.concatenate([np.asarray(top["word"]), words[leaves]]).astype(np.int64).view(np.uint64)
    ids = np.concatenate([np.arange(len(top)) + 1, np.arange(len(leaves)) + OUTSIDE + 1])
    order = np.argsort(told)
    classes = Classes(told[order], ids[order], max(distinct - len(told), 1))
    share = min(1.0, TRAINING_WORDS / max(total, 1))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _masked(batches, classes, share):
            yield pa.RecordBatch.from_arrays([pa.array([words.tobytes()])], names=["words"])

    rows = texts.mapInArrow(sample, "words binary").toArrow()
    first = np.frombuffer(b"".join(rows["words"].to_pylist()), np.int32).reshape(-1, 2 + len(REACH)).astype(np.int64)
    network = Network().fit(first[:, 0], first[:, 2:])
    rest = total - np.asarray(top["n"]).sum() - n[leaves].sum()
    network.tree = Tree(np.concatenate([[rest + 1], n[leaves]]))
    if share < 1 or len(leaves):
        ids, vectors = _trained(texts, classes, network, max(share, MASKED), share < 1)
        at = 0
        for name, w in network.weights.items():
            place = np.searchsorted(ids, np.arange(at, at := at + w.size // HIDDEN))
            if share < 1:
                network.weights[name] = vectors[place].reshape(w.shape).copy()
        network.tree.vectors[ids[ids >= at] - at] = vectors[ids >= at]
    return classes, network


def score_texts(docs: DataFrame, classes: Classes, network: Network, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``log_likelihood`` (the sum over all words) and ``mean_log_likelihood``."""
    model = docs.sparkSession.sparkContext.broadcast((classes, network))

    def score(column: pa.Array) -> list:
        classes, network = model.value
        texts = Texts(column)
        own, leaf, around, rows = classes.around(texts)
        each = network.log_probability(own, around, leaf) - np.log(classes.sharing) * ((own == 0) & (leaf == 0))
        n = np.bincount(rows, minlength=len(texts))
        total = np.bincount(rows, each, len(texts)).astype(float)
        return [n, total, pa.array(total / np.maximum(n, 1), mask=n == 0)]

    fields = [StructField("n_words", LongType()), StructField("log_likelihood", DoubleType()), StructField("mean_log_likelihood", DoubleType())]
    return map_texts(docs, text, fields, lambda: score)


def likelihood_report(docs: DataFrame) -> DataFrame:
    """Every document scored by a model of the same corpus."""
    docs = docs.select("doc_id", "text")
    return score_texts(docs, *fit_language_model(docs)).drop("text")
