"""Data checks on a table: each returns the offending rows and passes when it returns none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str = "id") -> DataFrame:
    """Non-NULL values of ``column`` that occur in more than one row, with their count ``n``.

    Partial aggregation collapses repeats before the shuffle, so a hot value
    costs one row per map task.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, columns: Sequence[str] = ("id", "amount")) -> DataFrame:
    """One row per (row, failed column): ``check`` names the NULL column, then all columns.

    A row failing several checks appears once per check; the table is scanned once.
    """
    failed = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull(),
    )
    return (
        df.where(F.exists(F.array(*[F.col(c).isNull() for c in columns]), lambda x: x))
        .select(F.explode(failed).alias("check"), *df.columns)
    )


def check_accepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``accepted`` (exact comparison) with their count ``n``."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_summary(failures: dict[str, DataFrame]) -> DataFrame:
    """Failure count per named check as (check, failures, passed), one row each.

    Each value is a DataFrame whose single column ``failures`` holds one count.
    """
    frames = [
        f.select(F.lit(name).alias("check"), F.col("failures").cast("long").alias("failures"))
        for name, f in failures.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("passed", F.col("failures") == 0)
