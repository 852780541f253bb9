"""Operators the jobs are assembled from: rules, groups, ids and checks."""

from kassa.operators.groups import BudgetGroups
from kassa.operators.ids import dense_ids
from kassa.operators.quality import (
    check_accepted_values,
    check_not_null,
    check_summary,
    check_unique,
)
from kassa.operators.rules import Rule, RuleSet

__all__ = [
    "BudgetGroups",
    "Rule",
    "RuleSet",
    "dense_ids",
    "check_accepted_values",
    "check_not_null",
    "check_summary",
    "check_unique",
]
