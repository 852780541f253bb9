"""Rule cascade, budget groups, configuration limits and text formats on small made-up rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kassa import schemas
from kassa.functions.amounts import euro_text, percent_label
from kassa.functions.dates import month_name, year_month
from kassa.operators.config import read_configuration
from kassa.operators.groups import BudgetGroups
from kassa.operators.quality import check_not_null
from kassa.operators.rules import Rule, RuleSet

from fixtures import CREDITS_ARE_INCOME, GROUPS

BOOKINGS = "raw_category string, sender_or_recipient string, description string, amount decimal(18,3)"


def _categorise(spark, rules, rows):
    df = spark.createDataFrame(rows, BOOKINGS)
    return [(r.category, r.rule_priority) for r in rules.apply(df).collect()]


def test_first_matching_rule_wins_and_null_never_matches(spark):
    rules = RuleSet([
        Rule(1, "raw_category", "equals", "pets & stables", "animals"),
        Rule(2, "sender_or_recipient", "equals", "Kite Attic", "hobbies"),
        Rule(3, "sender_or_recipient", "ilike", "% choir %", "music"),
        Rule(4, "description", "ilike", "sleigh%", "winter"),
        Rule(5, "amount", "above", "0", "income"),
    ])
    got = _categorise(
        spark,
        rules,
        [
            ("pets & stables", "Kite Attic", "Hay", Decimal("-200")),  # rule 1 beats rule 2
            ("shopping", "kite attic", "String", Decimal("-9")),  # equality respects case
            ("education", "Choir School", None, Decimal("-31")),  # the pattern needs both spaces
            ("education", "The CHOIR fund", None, Decimal("-31")),
            ("other", "Fjord", "SLEIGH refund", Decimal("80")),  # a refund keeps its spending rule
            (None, None, None, None),
            ("groceries", None, None, Decimal("0")),
        ],
    )
    assert got == [
        ("animals", 1), ("shopping", None), ("education", None), ("music", 3), ("winter", 4), (None, None), ("groceries", None),
    ]


def test_patterns_treat_backslash_dot_and_underscore_as_specified(spark):
    rules = RuleSet([
        Rule(1, "description", "ilike", r"a\b%", "backslash"),
        Rule(2, "description", "ilike", "x.y", "dot"),
        Rule(3, "description", "ilike", "c_t", "one char"),
    ])
    got = _categorise(
        spark,
        rules,
        [
            (None, None, r"A\Bc", None),
            (None, None, "x.y", None),
            (None, None, "xzy", None),
            (None, None, "CAT", None),
            (None, None, "cart", None),
        ],
    )
    assert [c for c, _ in got] == ["backslash", "dot", None, "one char", None]


def test_invalid_rules_are_refused():
    with pytest.raises(ValueError):
        Rule(1, "iban", "equals", "x", "y")
    with pytest.raises(ValueError):
        Rule(1, "description", "above", "0", "y")
    with pytest.raises(ValueError):
        Rule(1, "amount", "above", "zero", "y")
    with pytest.raises(ValueError):
        RuleSet([Rule(1, "amount", "above", "0", "a"), Rule(1, "amount", "above", "1", "b")])


def test_configuration_is_bounded(spark):
    rules = spark.createDataFrame(CREDITS_ARE_INCOME, schemas.CATEGORY_RULES)
    groups = spark.createDataFrame(GROUPS, schemas.CATEGORY_GROUPS)
    rule_set, budget = read_configuration(rules, groups)
    assert [r.priority for r in rule_set.rules] == [r[0] for r in CREDITS_ARE_INCOME]
    assert budget.accepted_categories()[:3] == ["atm withdrawal", "business", "direct debit"]
    with pytest.raises(ValueError):
        read_configuration(rules, groups, max_rules=0)
    with pytest.raises(ValueError):
        read_configuration(rules, groups, max_categories=3)
    conflicting = spark.createDataFrame([("rent", "needs"), ("rent", "wants")], schemas.CATEGORY_GROUPS)
    with pytest.raises(ValueError):
        read_configuration(rules, conflicting)


def test_groups_compare_exactly(spark):
    groups = BudgetGroups(dict(GROUPS))
    df = spark.createDataFrame([("rent",), (" groceries",), ("income",), (None,), ("Rent",)], "category string")
    assert [r.parent_category for r in groups.apply(df).collect()] == ["needs", "unknown", "unknown", "unknown", "unknown"]


def test_text_formats(spark):
    df = spark.createDataFrame(
        [(Decimal("1234.5"), 7.000000000000001), (Decimal("0.005"), 75.0), (Decimal("1234567.125"), 0.0)],
        "total decimal(28,3), share double",
    )
    got = [(r.t, r.p) for r in df.select(euro_text("total").alias("t"), percent_label("share").alias("p")).collect()]
    assert got == [("1.234,50 €", "8%"), ("0,00 €", "75%"), ("1.234.567,12 €", "0%")]


def test_month_keys(spark):
    df = spark.createDataFrame([("2024-01-31",), ("2023-12-01",), (None,)], "d string").select(F.to_date("d").alias("d"))
    assert [(r.m, r.ym) for r in df.select(month_name("d").alias("m"), year_month("d").alias("ym")).collect()] == [
        ("January", "2024-01"),
        ("December", "2023-12"),
        (None, None),
    ]


def test_not_null_check_lists_a_row_once_per_failed_column(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, Decimal("1"))], "id long, amount decimal(18,3)")
    got = sorted(((r.check, r.id) for r in check_not_null(df, ["id", "amount"]).collect()), key=repr)
    assert got == sorted([("amount", None), ("amount", 1), ("id", None)], key=repr)


def test_each_id_check_finds_its_injected_defect(spark):
    from kassa.operators.quality import check_accepted_values, check_summary, check_unique

    ledger = spark.createDataFrame(
        [(1, Decimal("-5"), "rent"), (2, Decimal("-6"), "rent"), (2, Decimal("-7"), "GROCERIES"), (None, Decimal("1"), None)],
        "id long, amount decimal(18,3), category string",
    )
    assert [(r.id, r.n) for r in check_unique(ledger, "id").collect()] == [(2, 2)]
    assert [r.check for r in check_not_null(ledger, ["id", "amount"]).collect()] == ["id"]
    accepted = BudgetGroups(dict(GROUPS)).accepted_categories()
    assert [(r.category, r.n) for r in check_accepted_values(ledger, "category", accepted).collect()] == [("GROCERIES", 1)]
    summary = check_summary({
        "id_unique": check_unique(ledger, "id").agg(F.count(F.lit(1)).alias("failures")),
        "id_not_null": ledger.agg(F.count(F.when(F.col("id").isNull(), 1)).alias("failures")),
    })
    assert {r.check: (r.failures, r.passed) for r in summary.collect()} == {"id_unique": (1, False), "id_not_null": (1, False)}
