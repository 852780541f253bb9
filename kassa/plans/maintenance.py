"""Reports for maintaining the rule set and watching where money goes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.dates import year_month
from kassa.operators.rules import RuleSet
from kassa.plans.ledger import EXPENSE
from kassa.plans.reports import as_amount_sum


def rule_overlaps(staged: DataFrame, rules: RuleSet, line: Sequence[str]) -> DataFrame:
    """For every pair of rules that both match a booking, how many bookings the
    earlier rule wins while the later one would also have matched.

    Each booking carries the ordered list of rules it matches (bounded by the
    size of the rule set, never by the data); the first is the winner and each
    other one is shadowed by it. Lines repeated under one ``line`` key count once.
    """
    hits = F.filter(
        F.array(*[F.when(r.condition(), F.lit(r.priority).cast("long")) for r in rules.rules]),
        lambda x: x.isNotNull(),
    ) if rules.rules else F.array().cast("array<bigint>")
    matched = staged.select(*line, hits.alias("__hits")).where(F.size("__hits") > 1).distinct()
    pairs = matched.select(
        F.element_at("__hits", 1).alias("winner_priority"),
        F.explode(F.slice("__hits", 2, 1 << 20)).alias("shadowed_priority"),
    )
    return pairs.groupBy("winner_priority", "shadowed_priority").agg(F.count(F.lit(1)).alias("bookings"))


def category_overrides(categorised: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: bookings, how many got a category other than the bank's own
    (lower-cased) one, and that share in percent."""
    changed = ~F.col("category").eqNullSafe(F.col("raw_category"))
    return (
        categorised.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("bookings"), F.count(F.when(changed, F.lit(1))).alias("overridden"))
        .withColumn("override_share", F.col("overridden").cast("double") / F.col("bookings").cast("double") * 100.0)
    )


def top_counterparties(ledger: DataFrame, keys: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` counterparties with the largest absolute spending per key.

    Counterparty names are compared ignoring case and surrounding spaces, so
    spelling variants of one merchant count together; a missing name is its own
    counterparty. The limit is the report itself: only the ranking is cut, and
    every booking counts in its counterparty's total. Ties rank by name.
    """
    name = F.lower(F.trim(F.col("sender_or_recipient")))
    totals = (
        ledger.where(F.col("transaction_type") == F.lit(EXPENSE))
        .groupBy(*keys, name.alias("counterparty"))
        .agg(as_amount_sum(F.abs(F.sum("amount"))).alias("total"), F.count(F.lit(1)).alias("bookings"))
    )
    w = Window.partitionBy(*keys).orderBy(F.col("total").desc(), F.col("counterparty").asc_nulls_last())
    return totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


# A payment recurs when it is made in at least this many calendar months ...
RECURRING_MIN_MONTHS = 3
# ... once per month, and its largest amount is at most this factor of its smallest.
RECURRING_MAX_SPREAD = 1.1


def recurring_payments(
    ledger: DataFrame,
    min_months: int = RECURRING_MIN_MONTHS,
    max_spread: float = RECURRING_MAX_SPREAD,
) -> DataFrame:
    """Counterparties an account pays once a month with a near-constant amount
    (rent, subscriptions, standing orders).

    Per account and counterparty (names compared ignoring case and surrounding
    spaces) over the expense bookings: the number of calendar months and of
    bookings, the first and last month, the total and the mean amount. A pair
    recurs when it has at least ``min_months`` months, exactly one booking in
    each, and its largest absolute amount is at most ``max_spread`` times its
    smallest. One aggregate per pair; a hot account only meets partial
    aggregation.
    """
    name = F.lower(F.trim(F.col("sender_or_recipient")))
    expenses = ledger.where((F.col("transaction_type") == F.lit(EXPENSE)) & name.isNotNull())
    pairs = expenses.groupBy("account_id", name.alias("counterparty")).agg(
        F.countDistinct(year_month("booking_date")).alias("months"),
        F.count(F.lit(1)).alias("bookings"),
        F.min(year_month("booking_date")).alias("first_month"),
        F.max(year_month("booking_date")).alias("last_month"),
        as_amount_sum(F.abs(F.sum("amount"))).alias("total"),
        F.min(F.abs("amount")).alias("smallest"),
        F.max(F.abs("amount")).alias("largest"),
    )
    recurring = (
        (F.col("months") >= min_months)
        & (F.col("bookings") == F.col("months"))
        & (F.col("largest").cast("double") <= F.col("smallest").cast("double") * F.lit(max_spread))
    )
    return pairs.where(recurring).select(
        "account_id",
        "counterparty",
        F.col("months").cast("long").alias("months"),
        "first_month",
        "last_month",
        "total",
        (F.col("total").cast("double") / F.col("bookings").cast("double")).alias("mean_amount"),
    )


def category_drift(bookings: DataFrame) -> DataFrame:
    """Per bank category, month and resulting category: bookings, their share, and changed merchants.

    A merchant has changed if it was booked in an earlier month, but never under this bank
    category. Both first months come from one row for each merchant, bank category,
    month and category, so bookings are never joined with each other.
    """
    key = ["raw_category", "year_month"]
    merchant = "sender_or_recipient"
    counts = bookings.groupBy(merchant, *key, "category").agg(F.count(F.lit(1)).alias("n"))
    known = counts.where(F.col(merchant).isNotNull())
    under = known.groupBy(merchant, "raw_category").agg(F.min("year_month").alias("under"))
    ever = under.groupBy(merchant).agg(F.min("under").alias("ever"))
    firsts = under.join(ever, merchant).select(
        F.col(merchant).alias("who"), F.col("raw_category").alias("bank"), "under", "ever")
    same = (F.col(merchant) == F.col("who")) & F.col("raw_category").eqNullSafe(F.col("bank"))
    changed = (F.col("ever") < F.col("year_month")) & (F.col("under") == F.col("year_month"))
    rows = counts.join(firsts, same, "left").groupBy(*key, "category").agg(
        F.sum("n").alias("bookings"), F.count(F.when(changed, F.lit(1))).alias("changed_merchants"))
    whole = F.sum("bookings").over(Window.partitionBy(*key))
    return rows.select(
        *key, "category", "bookings", (F.col("bookings").cast("double") / whole).alias("share"), "changed_merchants")
