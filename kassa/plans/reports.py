"""Spending reports: per budget group, its share of the period, and the panel's text.

Every report takes the grouping keys as column names (``month``,
``year_month``, ``account_id`` ...; see ``periods.with_period``) and computes
all groups in one job. Aggregations combine map-side, so a hot account or
month costs one partial row per task; the period totals are a window over the
already aggregated rows, never a second scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.amounts import euro_text, percent_label
from kassa.plans.ledger import EXPENSE
from kassa.plans.periods import fill_keys
from kassa.schemas import AMOUNT_SUM

NEEDS, WANTS, SAVINGS = "needs", "wants", "savings"
# Display order of the groups; anything else comes last.
GROUP_ORDER = [NEEDS, WANTS, SAVINGS]


def is_expense() -> Column:
    return F.col("transaction_type") == F.lit(EXPENSE)


def as_amount_sum(c: Column) -> Column:
    return c.cast(AMOUNT_SUM)


def spend_by_group(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Absolute spending per key and group, over expense rows; groups without expenses are absent."""
    return (
        ledger.where(is_expense())
        .groupBy(*keys, "parent_category")
        .agg(as_amount_sum(F.abs(F.sum("amount"))).alias("total"))
    )


def attach_period_total(groups: DataFrame, keys: Sequence[str], total: str = "total", out: str = "month_total") -> DataFrame:
    """Add the key's total over all its groups (expense amounts all share one sign,
    so the sum of per-group absolute totals equals the absolute total)."""
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return groups.withColumn(out, as_amount_sum(F.sum(total).over(w)))


def share_percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` in doubles: both sums converted, divided, then scaled."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def spend_share(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each group's share, 0..100, of its key's spending."""
    with_total = attach_period_total(spend_by_group(ledger, keys), keys)
    return with_total.select(
        *keys, "parent_category", "total", share_percent(F.col("total"), F.col("month_total")).alias("relative_amount")
    )


def group_position(group: Column | str = "parent_category") -> Column:
    """1 needs, 2 wants, 3 savings, 4 anything else."""
    g = F.col(group) if isinstance(group, str) else group
    chain = None
    for pos, name in enumerate(GROUP_ORDER, start=1):
        chain = F.when(g == name, F.lit(pos)) if chain is None else chain.when(g == name, F.lit(pos))
    return chain.otherwise(F.lit(len(GROUP_ORDER) + 1)).cast("int")


def group_priority_order(shares: DataFrame, keys: Sequence[str]) -> DataFrame:
    return shares.select(*keys, "parent_category", group_position().alias("position"))


def spend_report(shares: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table as displayed: euro text and the share rounded up as a percent label."""
    return shares.select(
        *keys,
        "parent_category",
        euro_text("total").alias("total"),
        percent_label("relative_amount").alias("relative"),
    )


def spend_share_series(shares: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The bar chart's data."""
    return shares.select(*keys, "parent_category", "relative_amount")


def spend_panel(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Spending per group with share, label, euro text and display position."""
    shares = spend_share(ledger, keys)
    return shares.select(
        *keys,
        group_position().alias("position"),
        "parent_category",
        "total",
        euro_text("total").alias("total_text"),
        "relative_amount",
        percent_label("relative_amount").alias("relative"),
    )


def needs_net(ledger: DataFrame, keys: Sequence[str], spine: DataFrame | None = None, absolute: bool = False) -> DataFrame:
    """Signed net of the needs bookings per key, credits included (NULL amounts ignored).

    With ``spine`` every key gets a row; ``absolute`` gives the absolute net with
    0 for keys without needs bookings.
    """
    net = (
        ledger.where(F.col("parent_category") == F.lit(NEEDS))
        .groupBy(*keys)
        .agg(as_amount_sum(F.sum("amount")).alias("total"))
    )
    net = fill_keys(net, spine, keys)
    if absolute:
        net = net.withColumn("total", as_amount_sum(F.abs(F.coalesce(F.col("total"), F.lit(0)))))
    return net
