"""Budget groups: each category belongs to needs, wants or savings; the rest is unknown."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
# The category every credit without a more specific rule receives.
INCOME = "income"
# Most categories a group table may hold before it is refused.
MAX_CATEGORIES = 10000


class BudgetGroups:
    """Category -> group lookup compiled to ``IN`` lists (hash sets after optimisation)."""

    def __init__(self, mapping: Mapping[str, str]):
        self.mapping = dict(mapping)

    @classmethod
    def from_dataframe(cls, groups: DataFrame, max_rows: int = MAX_CATEGORIES) -> "BudgetGroups":
        rows = groups.select("category", "parent_category").limit(max_rows + 1).collect()
        if len(rows) > max_rows:
            raise ValueError(f"more than {max_rows} categories in the group table")
        mapping: dict[str, str] = {}
        for row in rows:
            if row.category in mapping and mapping[row.category] != row.parent_category:
                raise ValueError(f"category {row.category!r} is in two groups")
            mapping[row.category] = row.parent_category
        return cls(mapping)

    def group_of(self, category: Column | str) -> Column:
        """The group of ``category`` compared exactly; ``unknown`` for anything else, NULL included."""
        cat = F.col(category) if isinstance(category, str) else category
        by_group: dict[str, list[str]] = {}
        for name, group in self.mapping.items():
            by_group.setdefault(group, []).append(name)
        chain: Column | None = None
        for group in sorted(by_group):
            members = sorted(by_group[group])
            chain = F.when(cat.isin(members), F.lit(group)) if chain is None else chain.when(
                cat.isin(members), F.lit(group)
            )
        return chain.otherwise(F.lit(UNKNOWN)) if chain is not None else F.lit(UNKNOWN)

    def accepted_categories(self) -> list[str]:
        """Every category a ledger may carry: the grouped ones plus ``income``."""
        return sorted(set(self.mapping) | {INCOME})

    def apply(self, df: DataFrame, category: str = "category", out: str = "parent_category") -> DataFrame:
        return df.withColumn(out, self.group_of(category))
