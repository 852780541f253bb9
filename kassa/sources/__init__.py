"""Where bookings come from: export files, stored line tables and deliveries."""

from kassa.sources.deliveries import (
    KNOWN_SOURCES,
    check_source,
    delivered_files,
    duplicate_deliveries,
    late_bookings,
)
from kassa.sources.exports import (
    load_categorised,
    read_categorised_csv,
    unique_lines,
    with_normalized_amount,
)
from kassa.sources.files import numbered_lines
from kassa.sources.statements import load_statements, parse_statement_lines, rename_to_ledger
from kassa.sources.storage import replace_table
from kassa.sources.tables import Tables, read_table

__all__ = [
    "KNOWN_SOURCES",
    "Tables",
    "check_source",
    "delivered_files",
    "duplicate_deliveries",
    "late_bookings",
    "load_categorised",
    "load_statements",
    "numbered_lines",
    "parse_statement_lines",
    "read_categorised_csv",
    "read_table",
    "rename_to_ledger",
    "replace_table",
    "unique_lines",
    "with_normalized_amount",
]
