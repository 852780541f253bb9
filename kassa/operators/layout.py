"""Dealing rows to tasks, and removing repeated ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Stored bytes of the tables read for each partition. Compressed files unfold to many times
# their size, and a task may hold its rows twice while it sorts or compares them.
TARGET_PARTITION_BYTES = 4 * 1024 * 1024
# Catalyst gives rows whose size it cannot tell, such as those of a stream's batch, about 2**63 bytes.
UNKNOWN_BYTES = 1 << 60


def range_partitions(df: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """How many partitions ``df`` needs: one for every ``target_bytes`` of the tables it
    reads, and at least one per core of the cluster.

    With that number a task's memory stays the same however large the tables are. Where
    Spark chooses, it merges partitions by their compressed size, until each core has one.

    The tables' sizes are added up. Catalyst's own estimate multiplies the sides of a
    join, which would cut a small ledger into thousands of partitions.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    estimate = sum(int(str(leaves.apply(k).stats().sizeInBytes())) for k in range(leaves.size()))
    if estimate > UNKNOWN_BYTES:
        return max(cores, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return max(cores, -(-estimate // target_bytes))


def unique_rows(df: DataFrame, key: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """One row per ``key``, for inputs whose rows under one key are exact copies.

    Rows are dealt by their key first and compared afterwards. Few lines are repeated, so
    comparing them before the shuffle would hold nearly all rows of a task in memory, and
    a task that reads a large file has millions; a dealt part stays small.
    """
    return df.repartition(range_partitions(df), *key).distinct()
