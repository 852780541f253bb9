"""Column expressions shared by the jobs; all are built-in Spark functions."""

from kassa.functions.amounts import (
    amount_cents,
    euro_text,
    normalize_amount,
    parse_amount,
    percent_label,
)
from kassa.functions.dates import month_name, parse_iso_date, year_month

__all__ = [
    "amount_cents",
    "euro_text",
    "normalize_amount",
    "parse_amount",
    "percent_label",
    "month_name",
    "parse_iso_date",
    "year_month",
]
