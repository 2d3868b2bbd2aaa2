"""Exact similarity join of documents on their sets of word 5-grams, by prefix trees.

Two documents link when the Jaccard similarity of their shingle sets reaches 0.8. The join finds
every such link that can change a component:

1. Each set is sent to a few places named by the least of its shingles in some order. Near copies
   mostly agree on one, so a group of them is linked there, at a cost in proportion to its texts.
2. Links between different groups remain. Shingles get one global order, rare ones first. Similar
   sets must share a shingle among their first fifth, so only those are exchanged; the number they
   share bounds the overlap and drops pairs that met by chance.
3. What is left forms small families. The ordered sets of a family are stored in a prefix tree.
   Each set walks the tree, counts the overlap of a shared path once, and leaves a subtree as
   soon as its remaining length cannot reach the threshold.
4. Verified links join documents into components.

Documents with equal sets count as one until the last step, so copies are never paired. Families
beyond ``BLOCK`` sets are joined block by block.

Defined results: a text of fewer than five words is one shingle; a text without words links with
nothing and is its own component; repeated rows are copies; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.llm.components import components, store
from taxiflow.llm.text_arrays import SPACED, Texts, mix, slices, windows

SHINGLE = 5
#: Places where a set meets sets that are likely similar.
PLACES = 2
#: Sets meet in a task in blocks of this size.
BLOCK = 256
#: A shingle shared by more sets than this ties each to the smallest one it may link with, instead of pairing them.
PAIRED = 64
#: Bytes of text per exchange bucket, so that a bucket keeps its size as the input grows.
BUCKET_BYTES = 1 << 18
PAIR_BUCKET_BYTES = 1 << 23


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = Texts(column).words(SPACED)
    hashes = words.hashes()
    runs = windows(hashes, SHINGLE)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        sets.append(np.unique(runs[a : b - SHINGLE + 1] if b - a >= SHINGLE else windows(hashes[a:b], b - a) if b > a else runs[:0]))
    return sets


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit key for a whole set."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def places(shingles: np.ndarray) -> list[int]:
    """The least member of a set in each of a few orders; similar sets mostly agree on it."""
    return [int(mix(shingles ^ np.uint64(i + 1)).min().view(np.int64)) for i in range(PLACES)]


def needed(a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | int:
    """The least overlap at which sets of these sizes are 0.8 similar."""
    return -(-4 * (a + b) // 9)


def prefix_length(n: int) -> int:
    return n - -(-4 * n // 5) + 1


def _common_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles held by several texts of a batch, with their number; any shingle common overall is common in some batch."""
    for batch in batches:
        sets = [s for part in slices(batch, "text") for s in shingle_sets(part.column(0))]
        keys, counts = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_counts=True)
        often = counts >= max(2, batch.num_rows // 4000)
        yield pa.RecordBatch.from_arrays([pa.array(keys[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"])


def _prefixes(common: np.ndarray, counts: np.ndarray, buckets: int):
    """Exchange rows: per bucket the leading shingles of all sets, with their document, group and size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, keys, groups, sizes = [], [], [], []
            for part in slices(batch, "text"):
                columns = [part.column(c).to_pylist() for c in ("set_key", "rep", "near")]
                for s, key, rep, near in zip(shingle_sets(part.column("text")), *columns, strict=True):
                    if not len(s) or set_key(s) != key:
                        continue
                    p = prefix_length(len(s))
                    at = np.minimum(np.searchsorted(common, s), max(len(common) - 1, 0))
                    late = common[at] == s if len(common) else np.zeros(len(s), bool)
                    often = s[late][np.argsort(counts[at[late]], kind="stable")]
                    first.append(np.concatenate([s[~late], often])[:p])
                    keys.append(rep)
                    groups.append(near)
                    sizes.append(len(s))
            if not keys:
                continue
            lengths = [len(x) for x in first]
            shingles = np.concatenate(first)
            bucket = ((shingles >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            entries = np.empty(len(shingles), ENTRY)
            entries["key"], entries["size"] = np.repeat(np.array(keys, np.int64), lengths), np.repeat(np.array(sizes, np.int32), lengths)
            entries["near"] = np.repeat(np.array(groups, np.int64), lengths)
            entries["shingle"] = mix(shingles).astype(np.uint32)
            yield from _by_bucket(bucket, entries)

    return run


ENTRY = np.dtype([("key", np.int64), ("near", np.int64), ("size", np.int32), ("shingle", np.uint32)])
PAIR = np.dtype([("a", np.int64), ("b", np.int64), ("na", np.int32), ("nb", np.int32), ("n", np.int32)])


def _by_bucket(bucket: np.ndarray, entries: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = np.argsort(bucket, kind="stable")
    ids, at = np.unique(bucket[order], return_index=True)
    parts = [x.tobytes() for x in np.split(entries[order], at[1:])] if len(ids) else []
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(parts, pa.binary())], names=["bucket", "entries"])


def _gather(table: pa.Table, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table["entries"].to_pylist()), kind)


def _meetings(buckets: int):
    """Pairs of sets of different groups that share a leading shingle and have sizes that allow a link."""

    def run(table: pa.Table) -> pa.Table:
        e = np.unique(_gather(table, ENTRY)[["shingle", "size", "key", "near"]])
        start = np.flatnonzero(np.r_[True, e["shingle"][1:] != e["shingle"][:-1]])
        length = np.diff(np.r_[start, len(e)])
        pairs = []
        for n in np.unique(length[(length > 1) & (length <= PAIRED)]):
            i, j = np.triu_indices(n, 1)
            at = start[length == n][:, None]
            pairs.append(((at + i).ravel(), (at + j).ravel(), 1))
        for a, n in zip(start[length > PAIRED], length[length > PAIRED], strict=True):
            if (e["near"][a : a + n] != e["near"][a]).any():
                size = e["size"][a : a + n].astype(np.int64)
                i, j = a + np.searchsorted(5 * size, 4 * size), np.arange(a, a + n)
                pairs.append((i[i < j], j[i < j], 1 << 20))
        out = []
        for i, j, n in pairs:
            linkable = 5 * e["size"][i].astype(np.int64) >= 4 * e["size"][j]
            if n == 1:
                linkable &= e["near"][i] != e["near"][j]
            x, y = e[i[linkable]], e[j[linkable]]
            swap = x["key"] > y["key"]
            p = np.empty(len(x), PAIR)
            p["a"], p["b"] = np.where(swap, y["key"], x["key"]), np.where(swap, x["key"], y["key"])
            p["na"], p["nb"], p["n"] = np.where(swap, y["size"], x["size"]), np.where(swap, x["size"], y["size"]), n
            out.append(p)
        found = _summed(np.concatenate([*out, np.empty(0, PAIR)]))
        bucket = (mix(found["a"].view(np.uint64) ^ mix(found["b"].view(np.uint64))) % np.uint64(buckets)).astype(np.int32)
        return pa.Table.from_batches(_by_bucket(bucket, found))

    return run


def _summed(pairs: np.ndarray) -> np.ndarray:
    if not len(pairs):
        return pairs
    pairs = pairs[np.lexsort((pairs["b"], pairs["a"]))]
    start = np.flatnonzero(np.r_[True, (pairs["a"][1:] != pairs["a"][:-1]) | (pairs["b"][1:] != pairs["b"][:-1])])
    out = pairs[start].copy()
    out["n"] = np.minimum(np.add.reduceat(pairs["n"].astype(np.int64), start), 1 << 20)
    return out


def _candidates(table: pa.Table) -> pa.Table:
    """Pairs whose shared leading shingles leave an overlap of the needed size possible."""
    p = _summed(_gather(table, PAIR))
    na, nb = p["na"].astype(np.int64), p["nb"].astype(np.int64)
    rest = np.maximum(-(-4 * na // 5), -(-4 * nb // 5)) - 1
    p = p[p["n"] + rest >= needed(na, nb)]
    return pa.table({"a": p["a"], "b": p["b"]})


class PrefixTree:
    """Ordered sets sharing their common beginnings; a node holds a run of members."""

    __slots__ = ("run", "children", "ends", "least", "most")

    def __init__(self, sets: list[np.ndarray], ids: list[int], at: int = 0):
        """``sets`` are in lexicographic order and agree before position ``at``."""
        first, last = sets[ids[0]], sets[ids[-1]]
        n = min(len(first), len(last))
        differ = np.flatnonzero(first[at:n] != last[at:n])
        to = at + int(differ[0]) if len(differ) else n
        self.run = first[at:to]
        self.ends = [i for i in ids if len(sets[i]) == to]
        self.least, self.most = min(len(sets[i]) for i in ids), max(len(sets[i]) for i in ids)
        self.children = []
        rest = [i for i in ids if len(sets[i]) > to]
        while rest:
            k = next((k for k, i in enumerate(rest) if sets[i][to] != sets[rest[0]][to]), len(rest))
            self.children.append((rest[:k], to))
            rest = rest[k:]
        self.children = [PrefixTree(sets, ids, at) for ids, at in self.children]

    def similar(self, held: np.ndarray, size: int) -> Iterator[int]:
        """The sets at least 0.8 similar to one of ``size`` members, flagged in ``held``."""
        stack = [(self, 0, 0)]
        while stack:
            node, depth, overlap = stack.pop()
            overlap += int(np.count_nonzero(held[node.run]))
            depth += len(node.run)
            if overlap + node.most - depth < needed(size, node.most) or size < needed(size, node.least):
                continue
            yield from (i for i in node.ends if overlap >= needed(size, depth))
            stack.extend((child, depth, overlap) for child in node.children)


def link_family(sets: list[np.ndarray]) -> list[int]:
    """For each set the first set of its component, by walks through a prefix tree of them all."""
    members, counts = np.unique(np.concatenate(sets), return_counts=True)
    rank = np.empty(len(members), np.int64)
    rank[np.lexsort((members, -counts))] = np.arange(len(members))
    ordered = [np.sort(rank[np.searchsorted(members, s)]) for s in sets]
    by = sorted(range(len(sets)), key=lambda i: ordered[i].tolist())
    tree = PrefixTree(ordered, by)
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    held = np.zeros(len(members), bool)
    for i, s in enumerate(ordered):
        held[s] = True
        for j in tree.similar(held, len(s)):
            a, b = sorted((find(i), find(j)))
            root[b] = a
        held[s] = False
    return [find(i) for i in range(len(sets))]


def _verified(table: pa.Table) -> pa.Table:
    """Links from each set of a block pair to the first of its component there."""
    return _links({key: np.frombuffer(s, np.uint64) for key, s in zip(table["rep"].to_pylist(), table["shingles"].to_pylist(), strict=True)})


def _near(table: pa.Table) -> pa.Table:
    """Links between the texts that met at one place."""
    rows = zip(table["rep"].to_pylist(), table["set_key"].to_pylist(), shingle_sets(table["text"].combine_chunks()), strict=True)
    return _links({rep: s for rep, key, s in rows if len(s) and set_key(s) == key})


def _links(at: dict[int, np.ndarray]) -> pa.Table:
    keys = sorted(at)
    root = link_family([at[k] for k in keys]) if keys else []
    links = [(keys[i], keys[r]) for i, r in enumerate(root) if i != r]
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})


def _keys(with_sets: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"))
                columns = [part.column(0), pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64())]
                names = ["doc_id", "set_key", "n_shingles"]
                if not with_sets:
                    columns.append(pa.array([places(s) if len(s) else [] for s in sets], pa.list_(pa.int64())))
                    names.append("places")
                else:
                    columns += [part.column(i) for i in range(2, part.num_columns)] + [pa.array([s.tobytes() for s in sets], pa.binary())]
                    names += part.schema.names[2:] + ["shingles"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the least ``doc_id`` that links lead to, for every row of ``docs``."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    n, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = 64 + size // BUCKET_BYTES

    keyed = store(docs.mapInArrow(_keys(False), "doc_id long, set_key long, n_shingles long, places array<long>"), "shingle-sets")
    reps = keyed.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.min("places").alias("places"))
    close = components(_near_links(docs, reps))
    reps = reps.join(close, reps.rep == close.node, "left").select("set_key", "rep", F.coalesce("root", "rep").alias("near"))
    reps = store(reps.where("rep IS NOT NULL"), "shingle-groups", n)

    often = docs.select("text").mapInArrow(_common_shingles, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= max(8, n // 4000))
    # At most 4,000 average sets of shingles, as each is held by a 4,000th of the texts.
    often = often.toArrow()
    common = np.asarray(often["shingle"], np.int64).view(np.uint64)
    order = np.argsort(common)
    common, counts = common[order], np.asarray(often["n"], np.int64)[order]

    texts = docs.join(reps.hint("merge"), docs.doc_id == reps.rep).select("text", "set_key", "rep", "near")
    entries = texts.mapInArrow(_prefixes(common, counts, buckets), "bucket int, entries binary")
    pairs = entries.groupBy("bucket").applyInArrow(_meetings(16 + size // PAIR_BUCKET_BYTES), "bucket int, entries binary")
    families = components(pairs.groupBy("bucket").applyInArrow(_candidates, "a long, b long"))

    members = families.join(reps, families.node == reps.rep).select("rep", "set_key", F.col("root").alias("family"))
    members = members.join(members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "family")
    members = store(members, "shingle-families", n)
    own = docs.join(members.withColumnRenamed("set_key", "key").hint("merge"), docs.doc_id == members.rep).select("doc_id", "text", "rep", "key", "family", "blocks")
    sets = own.mapInArrow(_keys(True), "doc_id long, set_key long, n_shingles long, rep long, key long, family long, blocks int, shingles binary").where("key = set_key")
    block = F.pmod(F.xxhash64("rep"), "blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = sets.select("family", "rep", "shingles", block.alias("own"), other.alias("other"))
    dealt = dealt.select("family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "rep", "shingles")
    links = dealt.groupBy("family", "i", "j").applyInArrow(_verified, "a long, b long")

    roots = components(links.union(reps.where("rep <> near").select("rep", "near")))
    found = reps.join(roots, reps.rep == roots.node, "left").select("set_key", F.coalesce("root", "rep").alias("component"))
    return keyed.join(found, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _near_links(docs: DataFrame, reps: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between sets that agree on a place; a place of many sets is split, each set staying in one part."""
    at = reps.select("set_key", "rep", F.explode("places").alias("place"))
    shared = at.groupBy("place").agg(F.count("*").alias("n")).where("n > 1").select("place", F.ceil(F.col("n") / BLOCK).alias("parts"))
    met = at.join(shared, "place").select("set_key", "rep", "place", F.pmod(F.xxhash64("rep", "place"), "parts").alias("part"))
    texts = docs.join(met.hint("merge"), docs.doc_id == met.rep).select("text", "set_key", "rep", "place", "part")
    return texts.groupBy("place", "part").applyInArrow(_near, "a long, b long")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the first document of each component, with the columns the table came with."""
    kept = near_duplicates(docs).where("doc_id = component_id OR doc_id IS NULL").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.kept_id), "left_semi")
