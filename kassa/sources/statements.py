"""Semicolon exports that start with a preamble: ``;``-separated, double-quoted
fields, a trailing ``;`` and four lines before the header.

The lines arrive numbered per file (from ``files.numbered_lines`` or a stored
line table), so the preamble and header are dropped by line number: once per
file, however the files were split into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa import schemas
from kassa.operators.layout import unique_rows
from kassa.sources.exports import NULL_MARKER

# Lines before the header in every file.
PREAMBLE_LINES = 4

# Column names of the parsed fields, in header order.
STATEMENT_COLUMNS = [name for _, name in schemas.STATEMENT_HEADER]


def parse_statement_lines(lines: DataFrame, preamble: int = PREAMBLE_LINES, sep: str = ";") -> DataFrame:
    """Data lines of semicolon exports split into the header's five text columns.

    ``lines`` has (file_name, line_no, line). Lines 1..``preamble`` and the
    header after them are skipped. Fields split at ``sep`` outside double
    quotes; quotes around a field are removed and a doubled quote inside stands
    for one quote, so a ``;`` inside quotes is data. The empty field after the
    trailing ``;`` is dropped. ``""`` gives the empty string. Every data line
    read gives one row.
    """
    trailing = "__trailing"
    fields = ", ".join(f"`{c}` string" for c in STATEMENT_COLUMNS + [trailing])
    parsed = F.from_csv(
        F.col("line"),
        fields,
        {"sep": sep, "quote": '"', "escape": '"', "nullValue": NULL_MARKER, "mode": "PERMISSIVE"},
    )
    # Taken from the struct directly, each field would parse the whole line again.
    return lines.where(F.col("line_no") > preamble + 1).select(
        "file_name", "line_no", F.inline(F.array(parsed))
    ).drop(trailing)


def rename_to_ledger(raw: DataFrame) -> DataFrame:
    """Stage the loaded semicolon export under the ledger's column names, uncast."""
    return raw.select(
        F.col("buchungstag").alias("booking_date"),
        F.col("vorgang").alias("booking_type"),
        F.col("buchungstext").alias("description"),
        F.col("umsatz_in_eur").alias("amount"),
    )


def load_statements(lines: DataFrame, delivered: DataFrame | None = None, preamble: int = PREAMBLE_LINES) -> DataFrame:
    """Raw table of the semicolon source: lines of ``delivered`` files (if given),
    each (file_name, line_no) once, parsed into the header's columns."""
    lines = lines.where(F.col("line_no") > preamble + 1)
    if delivered is not None:
        lines = lines.join(delivered, "file_name", "left_semi")
    unique = unique_rows(lines)
    return parse_statement_lines(unique, preamble)
