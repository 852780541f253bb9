"""The prefix trie of conversations: which beginnings they share, and what sharing saves.

A node of depth d stands for the conversations that start with the same d turns (role
and text); the root stands for all. A node is known by a 128-bit hash of its turns and
their places, so texts are read once and never compared.

Totals of subtrees are gathered by time-forward processing. The nodes of a shard are
sorted deepest first, by Spark's external sort, and pass by one at a time. A node takes
the totals its children left for it from a priority queue and leaves its own sum for its
parent. Both the sort and the queue spill to disk, so memory does not depend on the
trie's size. A shard holds whole subtrees: a node shared by more than a small part of all
conversations belongs to the top of the trie, and everything below the top is dealt to
shards by its highest node. The sums of the shards' roots, added up by parent, then pass
through the top in the same way.

Turns follow each other by ``turn``, null first; equal ones keep the table's order. A
null role or text is an empty one. Rows without a conversation id are left out, repeated
rows are repeated turns, and other columns are ignored. No conversations give no nodes.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.frames import stored

QUEUE_MESSAGES = 500_000   # held in memory by one queue
SHARDS_PER_PARTITION = 8   # subtrees that an even trie would give each task
KEY = ["key1", "key2"]
PARENT = ["parent1", "parent2"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


class SpillingQueue:
    """A priority queue of tuples that moves sorted runs to temporary files when full.

    The files belong to the task that made them and vanish with it; a task that runs
    again makes its own.
    """

    def __init__(self, limit: int = QUEUE_MESSAGES):
        self._limit = limit
        self._held: list[tuple] = []
        self._runs: list[tuple[tuple, int, Iterator[tuple]]] = []
        self._made = 0

    def push(self, item: tuple) -> None:
        if len(self._held) >= self._limit:
            self._spill()
        heapq.heappush(self._held, item)

    def _spill(self) -> None:
        self._held.sort()
        file = tempfile.TemporaryFile()
        for start in range(0, len(self._held), 10_000):
            pickle.dump(self._held[start:start + 10_000], file)
        file.seek(0)
        self._held = []
        self._follow(self._read(file), self._made)
        self._made += 1

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return

    def _follow(self, run: Iterator[tuple], number: int) -> None:
        for item in run:
            heapq.heappush(self._runs, (item, number, run))
            break

    def pop_for(self, address: tuple) -> Iterator[tuple]:
        """Take all items that start with ``address``, which no smaller item may precede."""
        size = len(address)
        while self._held and self._held[0][:size] == address:
            yield heapq.heappop(self._held)
        while self._runs and self._runs[0][0][:size] == address:
            item, number, run = heapq.heappop(self._runs)
            yield item
            self._follow(run, number)


def _pass_up(nodes: DataFrame, queue_messages: int) -> DataFrame:
    """Complete the totals of nodes that come partitioned in whole subtrees.

    ``nodes`` has the totals known so far: what arrived from shards below, and the
    node's own saving. ``is_root`` marks the nodes whose parents are elsewhere.
    """
    nodes = nodes.select("depth", *KEY, *PARENT, "is_root", *TOTALS, "conv_id", "n_convs")

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(queue_messages)
        for batch in batches:
            done = []
            columns = (c.to_pylist() for c in batch.columns[:9])
            for depth, key1, key2, parent1, parent2, is_root, children, leaves, saved in zip(*columns):
                for message in queue.pop_for((-depth, key1, key2)):
                    children += 1
                    leaves += message[3]
                    saved += message[4]
                leaves = leaves or 1
                if not is_root:
                    queue.push((1 - depth, parent1, parent2, leaves, saved))
                done.append((children, leaves, saved))
            totals = np.array(done, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:6], *map(pa.array, totals), *batch.columns[9:]], batch.schema.names)

    return nodes.sortWithinPartitions(F.desc("depth"), *KEY).mapInArrow(forward, nodes.schema)


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and depth, with the keys of its node and of the nodes above and below."""
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.lit(1).alias("said"), "turn", F.monotonically_increasing_id().alias("row"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).select(
        "conv_id", "said", "turn", "row", F.octet_length("text").cast("long").alias("bytes"),
        F.xxhash64("role", "text").alias("turn1"), F.xxhash64(F.lit(1), "role", "text").alias("turn2"))
    begun = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().select(
        "conv_id", F.lit(0).alias("said"), F.lit(None).cast(said.schema["turn"].dataType).alias("turn"),
        *[F.lit(0).cast("long").alias(c) for c in ("row", "bytes", "turn1", "turn2")])
    order = Window.partitionBy("conv_id").orderBy("said", F.col("turn").asc_nulls_first(), "row")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = said.unionByName(begun).withColumn("depth", F.row_number().over(order) - 1)
    own = [F.when(F.col("depth") > 0, F.xxhash64("depth", f"turn{k}")).otherwise(F.lit(0).cast("long")) for k in (1, 2)]
    return (
        placed.select("conv_id", "said", "turn", "row", "bytes", "depth", own[0].alias("own1"), own[1].alias("own2"))
        .withColumns({"key1": F.bit_xor("own1").over(so_far), "key2": F.bit_xor("own2").over(so_far)})
        .select(
            "conv_id", "depth", "bytes", *KEY,
            F.col("key1").bitwiseXOR(F.col("own1")).alias("parent1"), F.col("key2").bitwiseXOR(F.col("own2")).alias("parent2"),
            F.lead(F.struct(F.col("key1").alias("below1"), F.col("key2").alias("below2"))).over(order).alias("below"))
    )


def _ends(paths: DataFrame) -> DataFrame:
    """For each node where conversations end: SHA-256 of their ids, ascending, joined by commas.

    Such a hash is sequential by nature, so one task reads the ids of a node, yet only
    as a stream of numbers.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            key1, key2, ids = (c.to_numpy() for c in batch.columns)
            starts = np.flatnonzero(np.r_[True, (key1[1:] != key1[:-1]) | (key2[1:] != key2[:-1])]) if len(ids) else []
            done = []
            for a, b in zip(starts, [*starts[1:], len(ids)]):
                key = (int(key1[a]), int(key2[a]))
                listed = ",".join(map(str, ids[a:b].tolist())).encode()
                if key == current:
                    running.update(b"," + listed)
                    continue
                if current is not None:
                    done.append((*current, running.hexdigest()))
                current, running = key, hashlib.sha256(listed)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*KEY, "ends_sha256"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*current, running.hexdigest())], [*KEY, "ends_sha256"])

    return (
        paths.where("below IS NULL").select(*KEY, "conv_id")
        .repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
        .mapInArrow(digest, "key1 long, key2 long, ends_sha256 string")
    )


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, queue_messages: int = QUEUE_MESSAGES
) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) names those to count even if they have no turns. A node
    is named by the least id among its conversations and its depth. A queue holds
    ``queue_messages`` in memory.
    """
    spark = turns.sparkSession
    paths = stored(_paths(turns, turns if conversations is None else conversations), "conversation-paths")
    nodes = stored(
        paths.groupBy(*KEY).agg(
            F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
            *[F.min(c).alias(c) for c in PARENT], F.min("bytes").alias("bytes"))
        .select("*", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), "trie-nodes")

    # At each depth at most ``shards`` nodes are shared by more conversations than this.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = partitions * SHARDS_PER_PARTITION
    most = (nodes.agg(F.max("n_convs")).first()[0] or 0) // shards
    is_top = (F.col("depth") == 0) | (F.col("n_convs") > most)
    leaving = paths.join(nodes.where(is_top).select(*KEY), KEY, "left_semi")
    shard_of = leaving.groupBy("conv_id").agg(F.max(F.struct("depth", "below")).alias("last")).select("conv_id", "last.below.*")
    nothing = [F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves")]
    below = (
        nodes.where(~is_top).join(shard_of, "conv_id")
        .select("*", *nothing, ((F.col("key1") == F.col("below1")) & (F.col("key2") == F.col("below2"))).alias("is_root"))
        .repartition("below1", "below2")
    )
    below = stored(_pass_up(below, queue_messages), "trie-shards")

    arrived = below.where("is_root").groupBy(*PARENT).agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    ).select(F.col("parent1").alias("key1"), F.col("parent2").alias("key2"), "children", "leaves", "saved")
    known = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    top = nodes.where(is_top).join(arrived, KEY, "left").select(
        "depth", *KEY, *PARENT, "conv_id", "n_convs", (F.col("depth") == 0).alias("is_root"),
        known("children").alias("n_children"), known("leaves").alias("n_leaves"),
        (F.col("saved_tokens") + known("saved")).alias("saved_tokens"))
    whole = stored(below.unionByName(_pass_up(top.repartition(1), queue_messages)), "trie")

    parents = whole.select(F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), F.col("conv_id").alias("above"))
    return (
        whole.join(parents, PARENT, "left").join(stored(_ends(paths), "conversation-ends"), KEY, "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), F.when(F.col("depth") > 0, F.col("above")).alias("parent_conv_id"),
            "n_convs", *TOTALS, F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
    )
