"""Small hand-made input tables. Every merchant, account and amount here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from kassa import schemas

# The one rule most tests need; a test that needs others states them itself.
CREDITS_ARE_INCOME = [(9, "amount", "above", "0", "income")]

# Budget group of each category.
GROUPS = [
    ("rent", "needs"),
    ("transport", "needs"),
    ("atm withdrawal", "needs"),
    ("groceries", "needs"),
    ("utilities", "needs"),
    ("healthcare", "needs"),
    ("shopping", "wants"),
    ("leisure", "wants"),
    ("restaurants", "wants"),
    ("transfers", "wants"),
    ("travel", "wants"),
    ("other", "wants"),
    ("direct debit", "wants"),
    ("business", "wants"),
    ("donations", "wants"),
    ("savings", "savings"),
    ("investments", "savings"),
]

# (account_type, booking_date, valuta_date, sender_or_recipient, iban, booking_type, description, category, amount)
GOLDEN = [
    ("Personal Account", "2023-01-15", "2023-01-15", "Corner Market", None, "Card", "Weekly shop", "Groceries", "-50,00"),
    ("Personal Account", "2024-01-01", "2024-01-01", "Acme Payroll", "XX0001", "Transfer", "Salary", "Transfers", "3.000,00"),
    ("Personal Account", "2024-01-02", "2024-01-03", "Landlord Ltd", "XX0002", "Transfer", "January", "Rent", "-1.000,00"),
    ("Personal Account", "2024-01-05", "2024-01-05", "Sock Shed", None, "Card", "Socks", "Shopping", "-9,00"),
    ("Personal Account", "2024-01-05", "2024-01-05", "Old Mill", None, "Card", "Dinner", "Restaurants", "-200,00"),
    ("Personal Account", "2024-01-05", "2024-01-05", "Puppet Stage", None, "Card", "Tickets", "Leisure", "-10,00"),
    ("Personal Account", "2024-01-10", "2024-01-10", "Tidewater Fund", "XX0003", "Transfer", "Monthly plan", "Investments", "-100,00"),
    ("Personal Account", "2024-01-11", "2024-01-11", "Hill School", "XX0004", "Transfer", None, "Education", "-31,00"),
    ("Personal Account", "2024-01-12", "2024-01-12", "Ferry Line", None, "Card", "Refund", "Travel", "80,00"),
    ("Personal Account", "2024-01-13", "2024-01-13", "Corner Market", None, "Card", "Refund", "Groceries", "20,00"),
    ("Personal Account", "2024-01-14", "2024-01-14", "Village Water", "XX0005", "Transfer", "Credit note", "Utilities", "10,00"),
    ("Personal Account", "2024-01-20", "2024-01-20", "Corner Market", None, "Card", "Card check", "Other", "0,00"),
    ("Pocket", "2024-01-21", "2024-01-21", "Self", "XX0006", "Transfer", "Holiday pot", "Transfers", "-500,00"),
    ("Personal Account", "2024-02-01", "2024-02-01", "Acme Payroll", "XX0001", "Transfer", "Salary", "Transfers", "1.000,00"),
    ("Personal Account", "2024-02-02", "2024-02-02", "Landlord Ltd", "XX0002", "Transfer", "February", "Rent", "-930,00"),
    ("Personal Account", "2024-02-03", "2024-02-03", "Self", "XX0006", "Transfer", "Set aside", "Savings", "-70,00"),
    ("Personal Account", "2024-03-01", "2024-03-01", "Kiosk", None, "Card", "Unlabelled", None, "-5,00"),
]

GOLDEN_FILE = "exports/tomorrow/7/2024-01_1.csv"


def export_rows(bookings, file_name: str = GOLDEN_FILE, account_id: int = 7, currency: str = "EUR"):
    """Bookings as stored export lines, numbered from line 2 of one file."""
    return [
        (file_name, i + 2, account_id, *b[:8], b[8], currency)
        for i, b in enumerate(bookings)
    ]


def write_tables(spark: SparkSession, folder: str, lines, deliveries=None, statements=None, rules=CREDITS_ARE_INCOME) -> str:
    """Write a complete set of input tables under ``folder`` and return it."""
    os.makedirs(folder, exist_ok=True)
    files = sorted({r[0] for r in lines})
    if deliveries is None:
        deliveries = [
            (i + 1, f, "tomorrow", 7, dt.date(2024, 1, 1), dt.datetime(2024, 2, 1, 8, i))
            for i, f in enumerate(files)
        ]
    tables = {
        "bank_export": spark.createDataFrame(lines, schemas.EXPORT_LINES),
        "statement_lines": spark.createDataFrame(statements or [], schemas.STATEMENT_LINES),
        "export_deliveries": spark.createDataFrame(deliveries, schemas.DELIVERIES),
        "category_rules": spark.createDataFrame(rules, schemas.CATEGORY_RULES),
        "category_groups": spark.createDataFrame(GROUPS, schemas.CATEGORY_GROUPS),
    }
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
