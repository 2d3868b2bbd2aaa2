"""A prefix trie over conversations: what they share from their first turn on.

Every sequence of first turns that some conversation starts with is a node. Its key is a 128-bit
digest, chained from turn to turn, so texts are read once and never shuffled.

Nodes are counted in shards, each some hundred thousand turns of whole conversations. A shard
enumerates its distinct digests and gives each its own slot of a flat array with a minimal perfect
hash, which checks the full digest at each look-up. Counts are scattered into those arrays, and sums
over subtrees run through the array of parent slots, deepest nodes first. As every shard holds whole
paths, the shards' results for one node simply add up, and no node is ever gathered in one task,
however many conversations share it.

A node belongs to its smallest conversation. That one alone brings the node's own numbers to the
second count, so they enter each sum once.

Defined results: a null role or text is empty; a conversation without turns is a member of the root
only; rows without an id are left out; of several rows with one id, one counts, the same in each run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.llm.components import store

#: Turns after which a task closes its shard.
SHARD_TURNS = 500_000
#: Ids of one node's last members are joined in blocks of this many possible ids.
ID_BITS = 16

_PATH = "conv_id long, high array<long>, low array<long>, chars array<long>"
_COUNTS = "high long, low long, parent_high long, parent_low long, depth long, chars long, conv_id long, n_convs long, n_ends long"
_SUMS = "high long, low long, n_children long, n_leaves long, saved_tokens long"


class SlotTable:
    """A minimal perfect hash from distinct 128-bit keys to the slots 0 to n-1.

    Keys are thrown at places until each has one alone; those that collide go on to the next level.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.levels, rest, first = [], np.arange(len(high)), 0
        self.high, self.low = np.empty_like(high), np.empty_like(low)
        while len(rest):
            size = 2 * len(rest) + 1
            place = self._place(high[rest], low[rest], len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            slots = np.where(alone, first + np.cumsum(alone) - 1, -1)
            placed = slots[place] >= 0
            own = slots[place[placed]]
            self.high[own], self.low[own] = high[rest[placed]], low[rest[placed]]
            self.levels.append(slots)
            rest, first = rest[~placed], first + int(alone.sum())

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        return ((high.view(np.uint64) + np.uint64(2 * level + 1) * low.view(np.uint64)) % np.uint64(size)).astype(np.int64)

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that the table does not hold is an error."""
        found, rest = np.full(len(high), -1), np.arange(len(high))
        for level, slots in enumerate(self.levels):
            found[rest] = slots[self._place(high[rest], low[rest], level, len(slots))]
            rest = rest[found[rest] < 0]
        if len(rest) or (self.high[found] != high).any() or (self.low[found] != low).any():
            raise KeyError("a key is not in the table")
        return found


class Shard:
    """The trie of some whole conversations, as flat arrays with one slot per node."""

    def __init__(self, paths: pa.Table):
        sizes = np.array([len(p) for p in paths["high"]])
        self.high, self.low, self.chars = (paths[c].combine_chunks().flatten().to_numpy() for c in ("high", "low", "chars"))
        self.last = np.cumsum(sizes) - 1
        self.owner = np.repeat(np.arange(len(sizes)), sizes)
        self.depth = np.arange(len(self.high)) - (self.last - sizes + 1)[self.owner]
        order = np.lexsort((self.low, self.high))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(self.high[order]) != 0) | (np.diff(self.low[order]) != 0)
        self.table = SlotTable(self.high[order[new]], self.low[order[new]])
        self.slot = self.table.find(self.high, self.low)
        below = np.flatnonzero(self.depth)
        self.parent, self.level = np.full(len(self.table.high), -1), self.scatter(self.depth)
        self.parent[self.slot[below]] = self.slot[below - 1]

    def scatter(self, values: np.ndarray) -> np.ndarray:
        """One value per node, where all its members agree on it."""
        flat = np.zeros(len(self.table.high), np.int64)
        flat[self.slot] = values
        return flat

    def add(self, slots: np.ndarray, values: np.ndarray | int = 1) -> np.ndarray:
        flat = np.zeros(len(self.table.high), np.int64)
        np.add.at(flat, slots, values)
        return flat

    def subtree_sums(self, flat: np.ndarray) -> np.ndarray:
        """Add every node to its parent, level by level from the deepest."""
        order = np.argsort(-self.level, kind="stable")
        for nodes in np.split(order, np.flatnonzero(np.diff(self.level[order])) + 1)[:-1]:
            np.add.at(flat, self.parent[nodes], flat[nodes])
        return flat

    def counts(self, conv_ids: np.ndarray) -> list[np.ndarray]:
        least = np.full(len(self.table.high), np.iinfo(np.int64).max)
        np.minimum.at(least, self.slot, conv_ids[self.owner])
        root = self.parent < 0
        parents = [np.where(root, 0, keys[self.parent]) for keys in (self.table.high, self.table.low)]
        return [self.table.high, self.table.low, *parents, self.level, self.scatter(self.chars), least, self.add(self.slot), self.add(self.slot[self.last])]

    def sums(self, first: np.ndarray, saved: np.ndarray, leaf: np.ndarray) -> list[np.ndarray]:
        """Each conversation owns the nodes of its path from depth ``first`` on; ``saved`` and ``leaf`` are theirs, in order."""
        own = self.slot[self.depth >= first[self.owner]]
        children = self.parent[own]
        return [self.table.high, self.table.low, self.add(children[children >= 0]), self.subtree_sums(self.add(own, leaf)), self.subtree_sums(self.add(own, saved))]


def _in_shards(work: Callable[[pa.Table], list[np.ndarray]], kind: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut a task's rows into shards of about ``SHARD_TURNS`` turns and yield the columns that ``work`` makes of each."""
    names = [column.split()[0] for column in kind.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                turns += len(batch["high"].flatten())
            if turns >= SHARD_TURNS:
                yield pa.record_batch([pa.array(c) for c in work(pa.Table.from_batches(held))], names)
                held, turns = [], 0
        if held:
            yield pa.record_batch([pa.array(c) for c in work(pa.Table.from_batches(held))], names)

    return run


def _digest_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the digests of each conversation's turns; the root's is zero."""
    for batch in batches:
        keys = []
        for roles, texts in zip(batch["roles"].to_pylist(), batch["texts"].to_pylist()):
            path = [bytes(16)]
            for role, text in zip(roles, texts):
                path.append(hashlib.blake2b(path[-1] + len(role).to_bytes(8, "little") + role + text, digest_size=16).digest())
            keys.append(np.frombuffer(b"".join(path), np.int64).reshape(-1, 2))
        yield pa.record_batch([batch["conv_id"], *(pa.array([k[:, i] for k in keys], pa.list_(pa.int64())) for i in (0, 1)), batch["chars"]], ["conv_id", "high", "low", "chars"])


def _id_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's blocks of ids, which come in order; only the running hash is held."""
    node, running = None, None
    for batch in batches:
        done = []
        for high, low, ids in zip(*(batch[c].to_pylist() for c in ("high", "low", "ids"))):
            if node == (high, low):
                running.update(b",")
            else:
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = (high, low), hashlib.sha256()
            running.update(ids.encode())
        yield pa.record_batch([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))], ["high", "low", "ends_sha256"])
    if node:
        yield pa.record_batch([pa.array([node[0]]), pa.array([node[1]]), pa.array([running.hexdigest()])], ["high", "low", "ends_sha256"])


def _paths(chats: DataFrame) -> DataFrame:
    turns = F.coalesce("turns", F.array().cast(chats.schema["turns"].dataType))

    def filled(name: str):
        return F.transform(turns, lambda t: F.coalesce(t[name], F.lit("")))

    rows = chats.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.transform(filled("role"), lambda r: r.cast("binary")).alias("roles"),
        F.transform(filled("text"), lambda x: x.cast("binary")).alias("texts"),
        F.concat(F.array(F.lit(0)), F.transform(filled("text"), F.length)).cast("array<long>").alias("chars"),
    )
    paths = rows.mapInArrow(_digest_paths, _PATH).groupBy("conv_id").agg(F.min(F.struct("high", "low", "chars")).alias("p"))
    return store(paths.select("conv_id", "p.*"), "paths")


def _end_digests(paths: DataFrame) -> DataFrame:
    """Per node where conversations end: the digest of their ids, joined by block first and then in order."""
    ends = paths.select("conv_id", F.element_at("high", -1).alias("high"), F.element_at("low", -1).alias("low"))
    blocks = ends.groupBy("high", "low", F.shiftright("conv_id", ID_BITS).alias("block")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    joined = blocks.select("high", "low", "block", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    ordered = joined.repartition("high", "low").sortWithinPartitions("high", "low", "block")
    return ordered.mapInArrow(_id_digests, "high long, low long, ends_sha256 string")


def prefix_trie(chats: DataFrame) -> DataFrame:
    """One row per node of the trie over ``chats`` (conv_id, turns array of role and text).

    A node is named by its smallest conversation and its depth: its text is that conversation's turn
    number ``depth``. ``saved_tokens`` are the characters that its subtree need not repeat.
    """
    paths = _paths(chats)
    counted = paths.mapInArrow(_in_shards(lambda t: Shard(t).counts(t["conv_id"].to_numpy()), _COUNTS), _COUNTS)
    same = [F.first(c).alias(c) for c in ("parent_high", "parent_low", "depth", "chars")]
    nodes = store(counted.groupBy("high", "low").agg(*same, F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends")), "nodes")

    # Nodes go back to their owners: always the last part of a conversation's path.
    own = F.struct("depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaf"))
    owned = nodes.groupBy("conv_id").agg(F.sort_array(F.collect_list(own)).alias("own"))
    owners = paths.join(owned, "conv_id").select("high", "low", "chars", F.col("own")[0].depth.alias("first"), "own.saved", "own.leaf")

    def sums(t: pa.Table) -> list[np.ndarray]:
        return Shard(t).sums(t["first"].to_numpy(), *(t[c].combine_chunks().flatten().to_numpy() for c in ("saved", "leaf")))

    parents = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    # The root has depth 0 and, like its children, the parent key 0; it alone has no parent.
    named = nodes.join(parents, ["parent_high", "parent_low"]).withColumn("parent_conv_id", F.expr("IF(depth > 0, parent_conv_id, NULL)"))
    facts = ["conv_id", "depth", "parent_conv_id", "n_convs"]
    parts = (
        named.select("high", "low", *facts)
        .unionByName(owners.mapInArrow(_in_shards(sums, _SUMS), _SUMS), allowMissingColumns=True)
        .unionByName(_end_digests(paths), allowMissingColumns=True)
    )
    totals = [F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    merged = parts.groupBy("high", "low").agg(*[F.max(c).alias(c) for c in facts], *totals, F.max("ends_sha256").alias("ends_sha256"))
    return merged.drop("high", "low").fillna({"ends_sha256": hashlib.sha256().hexdigest()})
