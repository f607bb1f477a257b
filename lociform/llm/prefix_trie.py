"""The trie of all conversations by their first turns, with totals of every subtree.

A node is a distinct sequence of turns that conversations start with. Training on each node once,
instead of once for each conversation, saves what the subtree totals tell.

Totals move from the longest sequences to the shortest. The nodes are sorted by reverse level, so that
all children come before their parent. Each sends its totals ahead in a queue, and the parent takes
them out when its turn comes. The trie is cut into shards that tasks handle alone: below every node with
few conversations the whole subtree is one shard. The nodes above are few, and follow once the
totals of the shards' roots are known. With n turns in all, "few" is the square root of n for both.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count
from math import isqrt
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lociform.llm.common import saved

#: Shards with fewer conversations are not worth a cut.
SMALL_SHARD = 1000
#: Nodes that a queue keeps in memory.
KEPT_NODES = 200_000
ROWS_AT_ONCE = 10_000

#: Two halves of a digest of the turns so far; the root has 0, 0.
NODE, PARENT = ["high", "low"], ["parent_high", "parent_low"]
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
RECORD = ["depth", *NODE, *PARENT, "conv_id", *COUNTS]
TOTALS = ", ".join(f"{c} long" for c in [*RECORD, "parent_conv_id"])


def turn_paths(turns: DataFrame, size: Column | None = None) -> DataFrame:
    """The node that each conversation reaches with each turn.

    The columns are ``conv_id, depth, high, low, parent_high, parent_low, size, last``. Only digests of
    the turns are shuffled. One task orders a conversation and writes to disk what exceeds its memory.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    slim = turns.select("conv_id", "turn", (F.octet_length(text) if size is None else size).alias("size"),
                        F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)).alias("said"))
    order = Window.partitionBy("conv_id").orderBy("turn", "said")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = slim.withColumn("depth", F.row_number().over(order).cast("long"))
    placed = placed.withColumns({f"own_{half}": F.xxhash64(F.lit(half), "depth", "said") for half in NODE})
    placed = placed.withColumns({half: F.bit_xor(f"own_{half}").over(so_far) for half in NODE}
                                | {"last": F.lead("depth").over(order).isNull()})
    return placed.select("conv_id", "depth", *NODE, *[
        F.col(half).bitwiseXOR(F.col(f"own_{half}")).alias(f"parent_{half}") for half in NODE], "size", "last")


class SpillingQueue:
    """A priority queue of tuples that moves to a file of its own what it can't keep in memory."""

    def __init__(self, kept: int):
        self.kept, self.number = kept, count()
        self.heap: list[tuple] = []
        self.runs: list[tuple] = []  # the first item of every file, its number, and the items that follow

    def push(self, item: tuple) -> None:
        if len(self.heap) >= self.kept:
            self.heap.sort()
            file = TemporaryFile()
            for at in range(0, len(self.heap), 1000):
                pickle.dump(self.heap[at:at + 1000], file)
            file.seek(0)
            self.heap = []
            self._follow(self._read(file))
        heappush(self.heap, item)

    def first(self) -> tuple | None:
        """The smallest item, which stays."""
        return min([q[0] if q is self.heap else q[0][0] for q in (self.heap, self.runs) if q], default=None)

    def pop(self) -> tuple:
        if not self.runs or self.heap and self.heap[0] <= self.runs[0][0]:
            return heappop(self.heap)
        item, _, following = heappop(self.runs)
        self._follow(following)
        return item

    def _follow(self, items: Iterator[tuple]) -> None:
        for item in items:
            heappush(self.runs, (item, next(self.number), items))
            return

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return


def pass_totals(nodes: Iterator[tuple], kept: int = KEPT_NODES) -> Iterator[tuple]:
    """Add up subtrees; ``nodes`` are tuples of ``RECORD``, sorted by falling depth and then by node.

    Every node comes out with its totals and its parent's ``conv_id``, once the parent has been there.
    If the parent is not among ``nodes``, that is None.
    """
    queue = SpillingQueue(kept)
    for depth, high, low, *parent, conv_id, n_convs, n_children, n_leaves, saved_tokens in nodes:
        here = (-depth, high, low)
        while (first := queue.first()) and first[:3] <= here:
            _, _, _, child = queue.pop()
            if first[:3] < here:
                yield *child, None
                continue
            yield *child, conv_id
            n_children, n_leaves, saved_tokens = n_children + 1, n_leaves + child[8], saved_tokens + child[9]
        queue.push((1 - depth, *parent, (depth, high, low, *parent, conv_id, n_convs, n_children,
                                         n_leaves if n_children else 1, saved_tokens)))
    while queue.first():
        yield *queue.pop()[3], None


def _totals(nodes: DataFrame) -> DataFrame:
    """Apply ``pass_totals`` to the nodes of each partition."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        ready = pass_totals(rows)
        names = [*RECORD, "parent_conv_id"]
        while part := [row for _, row in zip(range(ROWS_AT_ONCE), ready)]:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part)], names=names)
    ordered = nodes.select([F.col(c).cast("long") for c in RECORD]).sortWithinPartitions(F.desc("depth"), *NODE)
    return ordered.mapInArrow(total, TOTALS)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                size: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``; turns go by number, null first, and then in any fixed
    order. A null role or text counts as empty. A repeated turn counts twice. ``conversations`` may list
    distinct ``conv_id`` that include some without turns. Other columns are not read. Without any
    conversation there is no node.

    Nodes are ``high, low`` (their key), ``conv_id`` (the smallest of their conversations), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (of the subtree) and ``saved_tokens``:
    for each node of the subtree, the size of its last turn times its conversations but one. The size is
    the number of bytes unless ``size`` gives another. The ends are ``conv_id, high, low``.
    """
    paths = saved(turn_paths(turns, size), "paths")
    ends = paths.filter("last").select("conv_id", *NODE)
    if conversations is not None:
        silent = conversations.select("conv_id").join(ends, "conv_id", "left_anti")
        ends = saved(ends.union(silent.select("conv_id", F.lit(0).cast("long"), F.lit(0).cast("long"))), "ends")
    nodes = paths.groupBy(*NODE).agg(
        F.min("depth").alias("depth"), *[F.min(c).alias(c) for c in [*PARENT, "conv_id"]],
        F.count("*").alias("n_convs"), F.max("size").alias("size"))
    root = ends.agg(*[F.lit(0).cast("long").alias(c) for c in [*NODE, "depth", *PARENT]],
                    F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.lit(0).alias("size"))
    nodes = saved(nodes.unionByName(root.filter("n_convs > 0")).select(
        "depth", *NODE, *PARENT, "conv_id", "n_convs", F.lit(0).alias("n_children"), F.lit(0).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")), "nodes")

    few = max(SMALL_SHARD, isqrt(paths.count()))
    large = (F.col("n_convs") > few) | (F.col("depth") == 0)
    top = nodes.filter(large)  # at most one in ``few`` turns, and the root
    # A conversation's first node below the top is the root of the shard that the rest of its path is in.
    shards = paths.join(F.broadcast(top.select(*NODE)), NODE, "left_anti").groupBy("conv_id").agg(
        F.min_by(F.xxhash64(*NODE), "depth").alias("shard"))
    lower = saved(_totals(nodes.filter(~large).join(shards, "conv_id").repartition("shard")), "subtrees")

    arrived = lower.filter("parent_conv_id IS NULL").groupBy(*PARENT).agg(
        F.count("*").alias("more_children"), F.sum("n_leaves").alias("more_leaves"),
        F.sum("saved_tokens").alias("more_tokens")).toDF(*NODE, "more_children", "more_leaves", "more_tokens")
    upper = _totals(top.join(arrived, NODE, "left").withColumns({
        total: F.col(total) + F.coalesce(more, F.lit(0)) for total, more in (
            ("n_children", "more_children"), ("n_leaves", "more_leaves"), ("saved_tokens", "more_tokens"))
    }).repartition(1))
    above = top.select(*[F.col(half).alias(f"parent_{half}") for half in NODE], F.col("conv_id").alias("above"))
    lower = lower.join(F.broadcast(above), PARENT, "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = [*NODE, "conv_id", "depth", "parent_conv_id", *COUNTS]
    return lower.select(columns).union(upper.select(columns)), ends
