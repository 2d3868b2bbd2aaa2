"""Connected components of a distributed edge table, and stored intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from taxiflow.session import new_run_dir

SLICES = 32  # a node's edges meet in up to this many keys
PER_FILE = 1 << 18  # small rows, such as links, to a file


def store(df: DataFrame, job: str, rows: int | None = None) -> DataFrame:
    """Write a result to the shared folder and read it back, so later steps never recompute it.

    A result known to have at most ``rows`` small rows goes to a number of files in proportion.
    """
    path = new_run_dir(df.sparkSession, job)
    if rows is not None:
        df = df.coalesce(8 + rows // PER_FILE)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point each node's larger neighbours, or else its smaller ones and itself, to its least neighbour."""
    if large:
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    both = both.withColumn("slice", F.pmod(F.xxhash64("b"), F.lit(SLICES)).cast("int"))
    least = both.groupBy("a").agg(F.min("b").alias("m"), F.expr("bit_or(shiftleft(1L, slice))").alias("used"))
    least = least.select("a", F.least("a", "m").alias("m"), "used")
    used = F.filter(F.sequence(F.lit(0), F.lit(SLICES - 1)), lambda i: F.getbit("used", i) == 1)
    linked = both.join(least.select("a", "m", F.explode(used).alias("slice")), ["a", "slice"])
    # Both uses of `least` read its column `used`, so that they share one exchange.
    if large:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.where("used <> 0").select("a", F.col("m").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)``: the least node reachable from it.

    Stars are rewired towards their least node until nothing changes, which takes a number of
    rounds in the logarithm of the longest path. A node with many neighbours is never gathered:
    its edges are dealt over slices, and its least neighbour is copied to each slice in use.
    A round never adds edges and drops repeated ones, so they need no exchange of their own.
    """
    def stored(e: DataFrame, most: int | None = None) -> tuple[DataFrame, dict]:
        """The stored edges, with their number and a checksum taken while they are written."""
        state = Observation()
        seen = e.observe(state, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b") % 1_000_003).alias("sum"))
        return store(seen, "links", most), state.get

    now, after = stored(edges.where("a <> b").select("a", "b"))
    before = None
    while after != before and after.get("n"):
        before = after
        now, after = stored(_star(_star(now, True), False).where("a <> b"), after["n"])
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
