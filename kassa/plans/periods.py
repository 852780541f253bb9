"""Report keys: which period (and account) a booking is reported under."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.dates import month_name, year_month

# Period columns a report can group by, derived from booking_date.
PERIODS = {
    "month": lambda d: month_name(d),
    "year_month": lambda d: year_month(d),
    "year": lambda d: F.year(d),
}


def with_period(ledger: DataFrame, period: str | None) -> DataFrame:
    """Add the period column (``month`` merges years; ``year_month`` does not)."""
    if period is None:
        return ledger
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; expected one of {sorted(PERIODS)}")
    return ledger.withColumn(period, PERIODS[period](F.col("booking_date")))


def month_names(spark: SparkSession) -> DataFrame:
    """The twelve English month names, one row each, in a ``month`` column."""
    return spark.range(1, 13).select(month_name(F.make_date(F.lit(2000), F.col("id").cast("int"), F.lit(1))).alias("month"))


def fill_keys(frame: DataFrame, spine: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Right-join ``frame`` onto ``spine`` so every key of the spine has a row."""
    if spine is None:
        return frame
    return spine.select(*keys).join(frame, list(keys), "left")
