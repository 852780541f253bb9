"""The drill-down and selector panels: option lists, selected rows and their totals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.dates import month_name
from kassa.plans.ledger import EXPENSE
from kassa.plans.reports import GROUP_ORDER, NEEDS, as_amount_sum
from kassa.operators.groups import UNKNOWN

# Group choices of the drill-down: '' means any group.
ANY_GROUP = ""
GROUP_CHOICES = [ANY_GROUP] + GROUP_ORDER + [UNKNOWN]

# The month selector's range: monthly steps from the start, end excluded.
SPINE_START = dt.date(2009, 1, 1)
SPINE_END = dt.date(2013, 12, 31)


def _expenses(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("transaction_type") == F.lit(EXPENSE))


def expenses_in(ledger: DataFrame, category: str, group: str = ANY_GROUP) -> DataFrame:
    """All columns of the expense rows in ``category`` (and ``group`` unless '')."""
    rows = _expenses(ledger).where(F.col("category") == F.lit(category))
    if group != ANY_GROUP:
        rows = rows.where(F.col("parent_category") == F.lit(group))
    return rows


def selection_total(ledger: DataFrame, category: str, group: str = ANY_GROUP) -> DataFrame:
    """One row: the signed total of the selection, 0 when it is empty."""
    return expenses_in(ledger, category, group).agg(
        as_amount_sum(F.coalesce(F.sum("amount"), F.lit(0))).alias("total")
    ).select(F.lit(category).alias("category"), "total")


def selection_mean(ledger: DataFrame, category: str, group: str = ANY_GROUP) -> DataFrame:
    """One row: the signed mean amount of the selection as a double, NULL when it is empty."""
    return expenses_in(ledger, category, group).agg(
        F.try_divide(F.sum("amount").cast("double"), F.count("amount").cast("double")).alias("mean")
    ).select(F.lit(category).alias("category"), "mean")


def category_drilldown(ledger: DataFrame) -> DataFrame:
    """Count, signed total and mean of expenses for every category in use and every group choice.

    One pass over the ledger: a single aggregate per (category, group) holds the
    expense count and sum, and every category in use (NULL included) appears in
    it. Each of those few rows is expanded by the fixed list of choices and
    counts toward a choice when the choice is '' (any group) or its own group,
    so the option grid and its figures come from the same rows without a join.
    A NULL category selects nothing.
    """
    is_expense = F.col("transaction_type") == F.lit(EXPENSE)
    facts = ledger.groupBy("category", "parent_category").agg(
        F.count(F.when(is_expense, F.lit(1))).alias("n_rows"),
        F.sum(F.when(is_expense, F.col("amount"))).alias("total"),
    )
    choices = F.array(*[F.lit(g) for g in GROUP_CHOICES])
    expanded = facts.select("category", "parent_category", "n_rows", "total", F.explode(choices).alias("selected_group"))
    counts = F.col("category").isNotNull() & (
        (F.col("selected_group") == F.lit(ANY_GROUP)) | (F.col("selected_group") == F.col("parent_category"))
    )
    per_choice = expanded.groupBy("category", "selected_group").agg(
        F.sum(F.when(counts, F.col("n_rows")).otherwise(F.lit(0))).alias("n_rows"),
        F.sum(F.when(counts, F.col("total"))).alias("total"),
    )
    return per_choice.select(
        "category",
        "selected_group",
        F.col("n_rows").cast("long").alias("n_rows"),
        as_amount_sum(F.coalesce(F.col("total"), F.lit(0))).alias("total"),
        F.try_divide(F.col("total").cast("double"), F.col("n_rows").cast("double")).alias("mean"),
    )


def category_totals(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count, signed total and mean of expenses per key and category (NULL is its own category)."""
    return (
        _expenses(ledger)
        .groupBy(*keys, "category", "parent_category")
        .agg(F.count(F.lit(1)).alias("n_rows"), as_amount_sum(F.sum("amount")).alias("total"))
        .withColumn("mean", F.col("total").cast("double") / F.col("n_rows").cast("double"))
        .select(*keys, "category", "parent_category", F.col("n_rows").cast("long"), "total", "mean")
    )


def distinct_categories(ledger: DataFrame) -> DataFrame:
    return ledger.select("category").distinct()


def distinct_groups(ledger: DataFrame) -> DataFrame:
    return ledger.select("parent_category").distinct()


def group_options(ledger: DataFrame) -> DataFrame:
    """Groups in use plus '' meaning any group, each once."""
    blank = ledger.sparkSession.range(1).select(F.lit(ANY_GROUP).alias("parent_category"))
    return distinct_groups(ledger).unionByName(blank).distinct()


def month_rows(ledger: DataFrame, month: str) -> DataFrame:
    """Rows booked in a month of this English name, any year."""
    return ledger.where(month_name("booking_date") == F.lit(month))


def month_expenses(ledger: DataFrame, month: str) -> DataFrame:
    return _expenses(month_rows(ledger, month))


def month_needs(ledger: DataFrame, month: str) -> DataFrame:
    """The needs rows of the month name, credits included, with the needs panel's columns."""
    return month_rows(ledger, month).where(F.col("parent_category") == F.lit(NEEDS)).select(
        "booking_date", "category", "amount", "description", "transaction_type", "parent_category"
    )


def month_spine(ledger: DataFrame, start: dt.date = SPINE_START, end: dt.date = SPINE_END) -> DataFrame:
    """The months offered by the selector, ``start`` up to ``end`` (excluded) in monthly
    steps, with each month's name and how many bookings selecting that name shows."""
    spark = ledger.sparkSession
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 month"))).alias("month_start")
    ).where(F.col("month_start") < F.lit(end))
    months = months.withColumn("month", month_name("month_start"))
    counts = (
        ledger.where(F.col("booking_date").isNotNull())
        .groupBy(month_name("booking_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("bookings"))
    )
    return months.join(counts, "month", "left").select(
        "month_start", "month", F.coalesce(F.col("bookings"), F.lit(0)).cast("long").alias("bookings")
    )
