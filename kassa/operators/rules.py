"""Ordered categorisation rules, compiled into one Spark ``CASE`` expression.

A rule says: when ``field`` matches ``pattern`` (by ``match``), the booking's
category is ``category``. Rules are tested in ascending ``priority`` and the
first that matches wins; a NULL field never matches. Unmatched bookings fall
back to the bank's own (lower-cased) category.

The rule table is configuration, not data: it is read once, bounded in size,
and compiled into literals, so Catalyst folds it into a single whole-stage
code-generated projection with no join and no shuffle. Each text field that a
pattern rule reads is lower-cased once; the patterns, lower-cased the same way,
become ``StartsWith``/``Contains``/``EqualTo`` tests on it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields a rule may test, and the ways it may test them.
FIELDS = ("raw_category", "sender_or_recipient", "description", "amount")
MATCHES = ("equals", "ilike", "above")

# Upper bound on the rule table read into the plan. A CASE chain of this many
# branches still compiles; larger rule sets should be split by field first.
MAX_RULES = 5000


@dataclass(frozen=True)
class Rule:
    priority: int
    field: str
    match: str
    pattern: str
    category: str

    def __post_init__(self) -> None:
        if self.field not in FIELDS:
            raise ValueError(f"rule {self.priority}: unknown field {self.field!r}")
        if self.match not in MATCHES:
            raise ValueError(f"rule {self.priority}: unknown match {self.match!r}")
        if self.match == "above" and self.field != "amount":
            raise ValueError(f"rule {self.priority}: 'above' needs the amount field")
        if self.match == "ilike" and self.field == "amount":
            raise ValueError(f"rule {self.priority}: 'ilike' needs a text field")
        if self.field == "amount":
            _number(self.pattern, self.priority)

    def condition(self, lowered: dict[str, Column] | None = None) -> Column:
        """Boolean column that is true when this rule matches; NULL when the field is NULL.

        ``lowered`` may map a text field to its lower-cased value computed once
        for all rules: ``x ILIKE p`` is ``lower(x) LIKE lower(p)``.
        """
        value = F.col(self.field)
        if self.field == "amount":
            number = F.lit(_number(self.pattern, self.priority))
            return value > number if self.match == "above" else value == number
        if self.match == "equals":
            return value == F.lit(self.pattern)
        # LIKE treats backslash as its escape character; double it so that a
        # backslash in a pattern stays a literal character like everything
        # except '%' and '_'.
        pattern = self.pattern.replace("\\", "\\\\")
        if lowered and self.field in lowered:
            # Folded like ILIKE folds it, then simplified to StartsWith/Contains/EqualTo.
            return F.like(lowered[self.field], F.lower(F.lit(pattern)))
        return value.ilike(pattern)


def _number(text: str, priority: int) -> Decimal:
    try:
        return Decimal(text.strip())
    except (InvalidOperation, AttributeError) as exc:
        raise ValueError(f"rule {priority}: pattern {text!r} is not a number") from exc


class RuleSet:
    """An ordered list of rules that compiles to column expressions."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules: list[Rule] = sorted(rules, key=lambda r: r.priority)
        priorities = [r.priority for r in self.rules]
        if len(set(priorities)) != len(priorities):
            raise ValueError("rule priorities must be unique")

    @classmethod
    def from_dataframe(cls, rules: DataFrame, max_rules: int = MAX_RULES) -> "RuleSet":
        """Read a rule table (priority, field, match, pattern, category).

        Only ``max_rules + 1`` rows are ever fetched, so an oversized table is
        refused instead of being pulled whole into the driver.
        """
        rows = (
            rules.select("priority", "field", "match", "pattern", "category")
            .orderBy("priority")
            .limit(max_rules + 1)
            .collect()
        )
        if len(rows) > max_rules:
            raise ValueError(f"more than {max_rules} categorisation rules")
        return cls(Rule(int(r.priority), r.field, r.match, r.pattern, r.category) for r in rows)

    def only(self, field: str | None = None, match: str | None = None) -> "RuleSet":
        """The rules of one field and/or one kind of match, in the same order."""
        return RuleSet(
            r for r in self.rules if (field is None or r.field == field) and (match is None or r.match == match)
        )

    def lowered_fields(self) -> list[str]:
        """Text fields that some pattern rule matches ignoring case."""
        return sorted({r.field for r in self.rules if r.match == "ilike"})

    def first_match(self, lowered: dict[str, Column] | None = None) -> Column:
        """1-based position of the first matching rule; NULL when none matches."""
        chain: Column | None = None
        for position, rule in enumerate(self.rules, start=1):
            cond = rule.condition(lowered)
            chain = F.when(cond, F.lit(position)) if chain is None else chain.when(cond, F.lit(position))
        return chain if chain is not None else F.lit(None).cast("int")

    def lowered_columns(self) -> dict[str, Column]:
        """``__lower_<field>`` columns to project once before ``first_match``."""
        return {f: F.lower(F.col(f)).alias(f"__lower_{f}") for f in self.lowered_fields()}

    def lowered_refs(self) -> dict[str, Column]:
        return {f: F.col(f"__lower_{f}") for f in self.lowered_fields()}

    def outcome(self, hit: Column, fallback: Column) -> tuple[Column, Column]:
        """(category, priority) of the rule at 1-based position ``hit``; the fallback and NULL when none."""
        if not self.rules:
            return fallback, F.lit(None).cast("long")
        categories = F.array(*[F.lit(r.category) for r in self.rules])
        priorities = F.array(*[F.lit(r.priority).cast("long") for r in self.rules])
        category = F.when(hit.isNull(), fallback).otherwise(F.element_at(categories, hit))
        priority = F.when(hit.isNotNull(), F.element_at(priorities, hit)).cast("long")
        return category, priority

    def apply(
        self,
        df: DataFrame,
        category: str = "category",
        priority: str | None = "rule_priority",
        fallback: Column | str | None = "raw_category",
    ) -> DataFrame:
        """Add the winning rule's category (or the fallback) and its priority.

        Two projections: the lower-cased text fields, then the rule index and
        what it selects.
        """
        fallback_col = (
            F.lit(None).cast("string")
            if fallback is None
            else (F.col(fallback) if isinstance(fallback, str) else fallback)
        )
        lowered = self.lowered_columns()
        with_lowered = df.select("*", *lowered.values())
        hit = self.first_match(self.lowered_refs())
        chosen, rank = self.outcome(hit, fallback_col)
        keep = [c for c in df.columns if c not in (category, priority)]
        out = [chosen.alias(category)] + ([rank.alias(priority)] if priority else [])
        return with_lowered.select(*keep, *out)
