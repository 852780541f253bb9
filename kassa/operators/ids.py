"""Dense row numbers 1..N in a global order, without a single-partition window.

``row_number()`` over a window without ``PARTITION BY`` moves every row into one
task. Instead the rows are range-partitioned on the sort key, sorted inside each
partition and stamped with their place. Once they are stored, the sizes of the
partitions (one small row each) give every partition its offset. A unique tie-breaker
makes the order total, so a recomputed partition numbers its rows the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.operators.layout import range_partitions
from kassa.session import ensure_checkpoint_dir


def _sort_key(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def text_key(columns: Sequence[str], chars: int = 256) -> Column:
    """One short text that sorts like ``columns`` do one after another (ascending, NULLs last).

    It is the start of all their texts in a row, so a cut keeps the order. Rows that
    are equal in the first columns still differ by the later ones. Whole numbers are
    padded to sort as numbers.
    """
    ends = []
    for name in columns:
        text = F.col(name) if name != "line_no" else F.lpad(F.col(name).cast("string"), 10, "0")
        ends.append(F.when(F.col(name).isNull(), F.lit("\u0002")).otherwise(F.concat(F.lit("\u0001"), F.substring(text, 1, chars), F.lit("\u0000"))))
    return F.substring(F.concat(*ends), 1, chars)


def placed(
    df: DataFrame, order_by: Sequence[Column | str], tie_breakers: Sequence[str], place: str,
    num_partitions: int | None = None, range_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """``df`` dealt and sorted by the order, with a ``place`` that rises along it but has gaps.

    ``place >> 33`` is the partition; within one the places have no gaps.
    """
    keys = [_sort_key(c) for c in list(order_by) + list(tie_breakers)]
    bounds = [_sort_key(c) for c in range_by] if range_by else keys
    return (
        df.repartitionByRange(num_partitions or range_partitions(df), *bounds)
        .sortWithinPartitions(*keys)
        .withColumn(place, F.monotonically_increasing_id())
    )


def dense_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    tie_breakers: Sequence[str],
    id_col: str = "id",
    num_partitions: int | None = None,
    range_by: Sequence[Column | str] | None = None,
    keep: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering all rows 1..N by ``order_by`` then ``tie_breakers``
    (all ascending, NULLs last). ``tie_breakers`` must make the order unique.

    ``range_by`` sets the columns the range boundaries are sampled on (default:
    the whole order). It must be a prefix of the order whose last column may be
    replaced by a monotone function of it, such as a string prefix: then every
    partition still holds one contiguous stretch of the order, while the sample
    the driver collects stays small even when the order ends in free text.

    ``keep`` tells what is needed of a row besides its id. All rows are numbered, but
    only that much of them is stored meanwhile.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.columns if keep is None else keep
    stamped = (
        placed(df, order_by, tie_breakers, "__pos", num_partitions, range_by)
        .select(*kept, "__pos", F.spark_partition_id().alias("__part"))
        .checkpoint(eager=True)
    )
    sizes = stamped.groupBy("__part").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first")
    )
    # One row per partition: the running total needs no partitioning.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "__part", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    return (
        stamped.join(F.broadcast(offsets), "__part")
        .withColumn(id_col, (F.col("__offset") + F.col("__pos") - F.col("__first") + 1).cast("long"))
        .drop("__part", "__pos", "__first", "__offset")
    )
