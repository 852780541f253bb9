"""Rows whose vectors can be computed with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vector_col: str) -> tuple[DataFrame, int]:
    """The rows whose vector is complete and finite, and how many components it has.

    A null vector, or one with a null, infinite or undefined component, is left out.
    The longest vectors set the number of components; shorter ones are left out too.
    """
    vector = F.col(f"`{vector_col}`")
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = rows.where(vector.isNotNull() & ~broken)
    size = whole.agg(F.max(F.size(vector))).first()[0] or 0
    return whole.where(F.size(vector) == size), size
