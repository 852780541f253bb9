"""Date parsing and the period keys reports group by."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English full month names in calendar order; reports that merge years group by these.
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(text: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Date from text such as ``2024-01-31``. NULL or empty gives NULL; other
    text that does not parse fails the job, whatever the ANSI setting."""
    t = _col(text)
    parsed = F.try_to_date(t, fmt)
    return (
        F.when(t.isNull() | (t == ""), F.lit(None).cast("date"))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit("malformed date: '"), t, F.lit("'"))))
        .otherwise(parsed)
    )


def month_name(date: Column | str) -> Column:
    """English full month name (``January``); every year's January shares it.

    A lookup in a literal array by month number, cheaper per row than a date formatter.
    """
    month = F.month(_col(date))
    return F.when(month.isNotNull(), F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month))


def year_month(date: Column | str) -> Column:
    """Calendar month as ``YYYY-MM``."""
    return F.date_format(_col(date), "yyyy-MM")
