"""Reading the rule set and the budget groups together.

Both tables are small configuration. They are fetched in one Spark job, each
capped at its size limit plus one row, so an oversized table is refused rather
than pulled whole into the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.operators.groups import MAX_CATEGORIES, BudgetGroups
from kassa.operators.rules import MAX_RULES, Rule, RuleSet


def read_configuration(
    rules: DataFrame,
    groups: DataFrame,
    max_rules: int = MAX_RULES,
    max_categories: int = MAX_CATEGORIES,
) -> tuple[RuleSet, BudgetGroups]:
    text = "string"
    rule_rows = rules.select(
        F.lit("rule").alias("kind"),
        F.col("priority").cast("long").alias("priority"),
        "field",
        "match",
        "pattern",
        "category",
        F.lit(None).cast(text).alias("parent_category"),
    ).limit(max_rules + 1)
    group_rows = groups.select(
        F.lit("group").alias("kind"),
        F.lit(None).cast("long").alias("priority"),
        F.lit(None).cast(text).alias("field"),
        F.lit(None).cast(text).alias("match"),
        F.lit(None).cast(text).alias("pattern"),
        "category",
        "parent_category",
    ).limit(max_categories + 1)
    rows = rule_rows.unionByName(group_rows).collect()
    found_rules = [r for r in rows if r.kind == "rule"]
    found_groups = [r for r in rows if r.kind == "group"]
    if len(found_rules) > max_rules:
        raise ValueError(f"more than {max_rules} categorisation rules")
    if len(found_groups) > max_categories:
        raise ValueError(f"more than {max_categories} categories in the group table")
    mapping: dict[str, str] = {}
    for row in found_groups:
        if row.category in mapping and mapping[row.category] != row.parent_category:
            raise ValueError(f"category {row.category!r} is in two groups")
        mapping[row.category] = row.parent_category
    rule_set = RuleSet(Rule(int(r.priority), r.field, r.match, r.pattern, r.category) for r in found_rules)
    return rule_set, BudgetGroups(mapping)
