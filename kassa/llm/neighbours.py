"""Nearest neighbours by inner product, found by counting collisions.

Vectors are dealt into shards. Each shard projects its vectors on a number of random
directions and keeps every projection as an array sorted by value. A query opens a
window around its own value in each array. The windows grow step by step, which has
the effect of hashing again with wider buckets, and only the newly covered stretches are
counted. Vectors that lie in enough of a query's windows are compared exactly. The
search stops at the radius within which the wanted number of neighbours lies, as all
vectors of that radius have passed the count but for a small, fixed share. Nothing is
capped: in the last step the windows cover the whole shard.

To search for large inner products by distance, each vector gets one more component
that lifts it to the length of its shard's longest vector, where queries have zero.

Vectors that are null, zero, incomplete or not finite take no part, nor do those shorter
than the longest. Of rows that share an id the least vector counts; rows without an id
take no part. Equal scores are ordered by id. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.frames import read_table, stored
from kassa.llm.vectors import usable_vectors

NEIGHBOURS = 20
DIRECTIONS = 48
HALF_WIDTH = 2.0     # of a window, in radii; it holds 95 % of the vectors at the radius
COLLISIONS = 44      # of 48; 93 % of the vectors at the radius reach it, nearer ones more often
FIRST_RADIUS, GROWTH = 0.3, 1.08  # in lengths of the longest vector; no two lie further apart than 2
ROUGH = 1e-5         # more than single precision changes the inner product of two unit vectors
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 1_024


class CollisionIndex:
    """The sorted projections of one shard's vectors, taken in units of the longest one."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 1):
        self.ids, self.vectors = ids, vectors
        self.directions = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, DIRECTIONS))
        units = vectors / np.linalg.norm(vectors, axis=1).max()
        lift = np.sqrt(np.maximum(0, 1 - np.einsum("nd,nd->n", units, units)))
        projected = (units @ self.directions[:-1] + lift[:, None] * self.directions[-1]).T
        self.rough = units.astype(np.float32)
        self.order = np.argsort(projected, axis=1)
        self.values = np.take_along_axis(projected, self.order, axis=1)
        steps = int(np.ceil(np.log(2 / FIRST_RADIUS) / np.log(GROWTH))) + 1
        self.radii = FIRST_RADIUS * GROWTH ** np.arange(steps)

    def windows(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each query's windows begin and end: (query, radius, direction)."""
        centres = queries / np.linalg.norm(queries, axis=1)[:, None] @ self.directions[:-1]
        shape = (len(queries), len(self.radii), DIRECTIONS)
        begin, end = np.empty(shape, dtype=np.int64), np.empty(shape, dtype=np.int64)
        reach = HALF_WIDTH * self.radii
        for k in range(DIRECTIONS):
            begin[:, :, k] = np.searchsorted(self.values[k], centres[:, k, None] - reach)
            end[:, :, k] = np.searchsorted(self.values[k], centres[:, k, None] + reach, "right")
        return begin, end

    def search(self, own: Sequence[int], queries: np.ndarray, wanted: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``wanted`` nearest vectors of each query but ``own``, nearest first.

        A query starts with the radius that the one before it needed.
        """
        begin, end = self.windows(queries)
        found, step = [], 0
        for q, query in enumerate(queries):
            answer, distance = self._search(own[q], query, begin[q], end[q], wanted, step)
            found.append(answer)
            step = min(int(np.searchsorted(self.radii, distance)), len(self.radii) - 2)
        return found

    def _search(self, own: int, query: np.ndarray, begin: np.ndarray, end: np.ndarray, wanted: int, step: int):
        scores = np.full(len(self.ids), -np.inf, dtype=np.float32)
        rough = (query / np.linalg.norm(query)).astype(np.float32)
        open_ = self.ids != own  # not compared yet
        wanted = min(wanted, int(open_.sum()))
        if not wanted:
            return (self.ids[:0], np.zeros(0)), 0.0
        # Windows soon cover most of an array, so the vectors outside them are counted.
        outside = [row[:i] for row, i in zip(self.order, begin[step])] + [row[j:] for row, j in zip(self.order, end[step])]
        missed = np.bincount(np.concatenate(outside), minlength=len(scores))
        while True:
            near = np.flatnonzero((missed <= DIRECTIONS - COLLISIONS) & open_)
            scores[near] = self.rough[near] @ rough
            open_[near] = False
            last = np.partition(scores, len(scores) - wanted)[-wanted]
            distance = float(np.sqrt(max(0.0, 2 - 2 * last)))
            if distance <= self.radii[step] or not open_.any():
                break
            step += 1
            if step == len(self.radii) - 1:
                missed[:] = 0  # nothing lies beyond the last radius
                continue
            covered = [row[i:j] for row, i, j in zip(self.order, begin[step], begin[step - 1])]
            covered += [row[i:j] for row, i, j in zip(self.order, end[step - 1], end[step])]
            missed -= np.bincount(np.concatenate(covered), minlength=len(scores))
        # All that may be among the nearest are compared in double precision.
        close = np.flatnonzero(scores >= last - ROUGH)
        exact = (self.vectors[close] * query).sum(axis=1)
        first = np.lexsort((self.ids[close], -exact))[:wanted]
        return (self.ids[close[first]], exact[first]), distance


def _rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    vectors = table["vector"].combine_chunks()
    return table["id"].to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def nearest(
    rows: DataFrame, is_query: Column, wanted: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding",
    shard_vectors: int = SHARD_VECTORS, block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest other vectors of the rows that ``is_query`` selects.

    Each block of queries meets each shard in a task of its own; the shards' answers
    are merged by query.
    """
    found, size = usable_vectors(rows.where(F.col(f"`{id_col}`").isNotNull()), vector_col)
    zero = F.forall(F.col(f"`{vector_col}`"), lambda x: x == 0)
    doubles = F.transform(F.col(f"`{vector_col}`"), lambda x: x.cast("double"))
    vectors = stored(
        found.where(~zero).groupBy(F.col(f"`{id_col}`").cast("long").alias("id"))
        .agg(F.min(doubles).alias("vector"), F.bool_or(is_query).alias("asks")), "vectors")
    count, asking = vectors.agg(F.count("*"), F.count(F.when(F.col("asks"), 1))).first()
    shards, blocks = max(1, -(-count // shard_vectors)), max(1, -(-asking // block_queries))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    searched = vectors.select("id", "vector", dealt(shards).alias("shard"), every(blocks).alias("block"))
    queries = vectors.where("asks").select("id", "vector", dealt(blocks).alias("block"), every(shards).alias("shard"))

    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        answers = []
        if queries.num_rows and shard.num_rows:
            own, vectors = _rows(queries)
            answers = CollisionIndex(*_rows(shard)).search(own, vectors, wanted)
            answers = [(np.full(len(ids), q), ids, scores) for q, (ids, scores) in zip(own, answers)]
        columns = zip(*answers) if answers else ([np.zeros(0, dtype=t)] for t in ("i8", "i8", "f8"))
        return pa.table([np.concatenate(c) for c in columns], ["query_id", "vec_id", "score"])

    merged = (
        queries.groupBy("shard", "block").cogroup(searched.groupBy("shard", "block"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every row whose id is divisible by 20."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
