"""Declared schemas of every table the jobs read or write.

Exports are read as text and cast afterwards: inferring types would read an
amount such as ``1.200`` as the number 1.2.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Text columns of a categorised export file, in file order.
EXPORT_FIELDS = [
    "account_type",
    "booking_date",
    "valuta_date",
    "sender_or_recipient",
    "iban",
    "booking_type",
    "description",
    "category",
    "amount",
    "currency",
]

# One parsed line of a categorised export: where it came from, whose account,
# and the ten text fields exactly as written.
EXPORT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("account_id", T.LongType()),
    ]
    + [T.StructField(name, T.StringType()) for name in EXPORT_FIELDS]
)

# Raw table of the categorised source: export lines plus the dot-decimal amount.
RAW_TOMORROW = T.StructType(
    EXPORT_LINES.fields + [T.StructField("normalized_amount", T.StringType())]
)

# One text line of a semicolon export, numbered from 1.
STATEMENT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# The header fields of a semicolon export, in order, and their column names.
STATEMENT_HEADER = [
    ("Buchungstag", "buchungstag"),
    ("Wertstellung (Valuta)", "wertstellung_valuta"),
    ("Vorgang", "vorgang"),
    ("Buchungstext", "buchungstext"),
    ("Umsatz in EUR", "umsatz_in_eur"),
]

RAW_COMDIRECT = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
    + [T.StructField(name, T.StringType()) for _, name in STATEMENT_HEADER]
)

DELIVERIES = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

CATEGORY_RULES = T.StructType(
    [
        T.StructField("priority", T.LongType()),
        T.StructField("field", T.StringType()),
        T.StructField("match", T.StringType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

ACCOUNT_RULES = T.StructType(
    [T.StructField("rule_id", T.LongType()), T.StructField("account_id", T.LongType())] + CATEGORY_RULES.fields
)

EXPORT_VERSIONS = T.StructType(
    [
        T.StructField("version_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("checksum", T.StringType()),
    ]
)

VERSION_LINES = T.StructType(
    [
        T.StructField("version_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

CATEGORY_GROUPS = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("parent_category", T.StringType()),
    ]
)

AMOUNT = T.DecimalType(18, 3)
# Sums of amounts: Spark widens decimal(18,3) by 10 digits under sum().
AMOUNT_SUM = T.DecimalType(28, 3)

# The ledger, in column order.
LEDGER_COLUMNS = [
    "id",
    "account_id",
    "category",
    "booking_date",
    "sender_or_recipient",
    "booking_type",
    "description",
    "currency",
    "amount",
    "amount_cents",
    "transaction_type",
    "parent_category",
]
