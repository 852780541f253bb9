"""Reading export files and lines: dialects, line numbers, amounts and refused inputs.

All file contents below are made up for the tests.
"""

from __future__ import annotations

import os
import re
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kassa import jobs, schemas
from kassa.functions.amounts import amount_cents, normalize_amount, parse_amount
from kassa.sources import deliveries as D
from kassa.sources.exports import parse_export_lines, read_categorised_csv
from kassa.sources.files import numbered_lines, split_lines
from kassa.sources.statements import load_statements, parse_statement_lines
from kassa.sources.storage import read_stored, replace_table

from fixtures import GOLDEN, export_rows, write_tables

HEADER = ",".join(schemas.EXPORT_FIELDS)
STATEMENT = [
    ";",
    '"Kontoauszug";"Januar 2024";',
    '"Kontostand";"1.234,56 EUR";',
    "",
    '"Buchungstag";"Wertstellung (Valuta)";"Vorgang";"Buchungstext";"Umsatz in EUR";',
    '"02.01.2024";"03.01.2024";"Überweisung";"Miete; Januar";"-1.000,00";',
    '"offen";"";"Gutschrift";"Rechnung ""650""; Teil 2";"2.234,56";',
]


def _write(path: str, text: str, encoding: str = "utf-8", newline: str = "\n") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as out:
        out.write(newline.join(text.split("\n")))


def test_a_file_is_split_into_lines_once(spark):
    texts = ["", "\n", "\r\n", "a", "a\r", "a\nü", "a\r\nü\r\n", "a\n\n", "\r\r\na\r\n\r\n"]
    split = spark.createDataFrame([(t,) for t in texts], "text string").select("text", split_lines(F.col("text")).alias("lines"))
    assert {r.text: r.lines for r in split.collect()} == {t: re.split(r"\r?\n", re.sub(r"\r?\n\Z", "", t)) if t else [] for t in texts}
    assert split._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_csv_fields_stay_text_and_quotes_hold(spark, scratch_dir):
    root = os.path.join(scratch_dir, "csv1")
    body = "\n".join(
        [
            HEADER,
            'Personal Account,2024-01-02,,"Smith, J.",,Transfer,"He said ""hi"", then left",Other,"1.200",EUR',
            'Pocket,2024-01-03,"",Kiosk,,Card,"",,"-12,50",EUR',
        ]
    )
    _write(os.path.join(root, "exports/tomorrow/42/2024-01_1.csv"), body + "\n")
    rows = read_categorised_csv(spark, root, root).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 3]
    first, second = rows
    assert first.file_name == "exports/tomorrow/42/2024-01_1.csv" and first.account_id == 42
    assert first.sender_or_recipient == "Smith, J."
    assert first.description == 'He said "hi", then left'
    assert first.amount == "1.200"  # never re-typed
    assert first.valuta_date is None  # unquoted empty field
    assert second.valuta_date == "" and second.description == ""  # quoted empty field
    assert second.category is None


def test_line_numbers_survive_small_splits(spark, scratch_dir):
    root = os.path.join(scratch_dir, "csv2")
    for f in range(3):
        lines = [HEADER] + [f"Personal Account,2024-01-{d:02d},,Shop {f},,Card,Item {d},Other,\"-{d},00\",EUR" for d in range(1, 29)]
        _write(os.path.join(root, f"exports/tomorrow/{f}/2024-01_{f}.csv"), "\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        rows = read_categorised_csv(spark, root, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 3 * 28
    for r in rows:
        day = int(r.description.split()[-1])
        assert r.line_no == day + 1


def test_preamble_files_split_and_latin1(spark, scratch_dir):
    root = os.path.join(scratch_dir, "stmt")
    text = "\n".join(STATEMENT) + "\n"
    _write(os.path.join(root, "exports/comdirect/5/2024-01_1.csv"), text)
    _write(os.path.join(root, "exports/comdirect/5/2024-02_2.csv"), text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        parsed = parse_statement_lines(numbered_lines(spark, root, root)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(parsed) == 4
    row = [r for r in parsed if r.line_no == 7][0]
    assert (row.buchungstag, row.wertstellung_valuta) == ("offen", "")
    assert row.buchungstext == 'Rechnung "650"; Teil 2'
    assert row.umsatz_in_eur == "2.234,56"

    legacy = os.path.join(scratch_dir, "stmt-latin1")
    _write(os.path.join(legacy, "exports/comdirect/6/2024-01_3.csv"), text, encoding="iso-8859-1", newline="\r\n")
    rows = parse_statement_lines(numbered_lines(spark, legacy, legacy, encoding="ISO-8859-1")).orderBy("line_no").collect()
    assert rows[0].vorgang == "Überweisung" and rows[0].buchungstext == "Miete; Januar"
    assert rows[-1].umsatz_in_eur == "2.234,56"


def test_statement_lines_deduplicated_and_filtered(spark):
    lines = [("f1", i + 1, t) for i, t in enumerate(STATEMENT)]
    lines += lines[5:]  # the same file delivered twice
    df = spark.createDataFrame(lines, schemas.STATEMENT_LINES)
    assert parse_statement_lines(df).count() == 4
    delivered = spark.createDataFrame([("f1",)], "file_name string")
    assert load_statements(df, delivered).count() == 2
    assert load_statements(df, spark.createDataFrame([("other",)], "file_name string")).count() == 0


@pytest.mark.parametrize(
    "text, normalized, cents",
    [
        ("-1.234,56", "-1234.56", -123456),
        ("12.50", "1250", 125000),
        ("-1,005", "-1.005", -101),
        ("21.474.836,48", "21474836.48", 2147483648),
        ("0,00", "0.00", 0),
        ("", "", None),
        (None, None, None),
    ],
)
def test_amounts(spark, text, normalized, cents):
    df = spark.createDataFrame([(text,)], "amount string")
    row = df.select(
        normalize_amount("amount").alias("n"), amount_cents(parse_amount(normalize_amount("amount"))).alias("c")
    ).first()
    assert (row.n, row.c) == (normalized, cents)


def test_malformed_amount_fails_the_job(spark):
    df = spark.createDataFrame([("abc",)], "amount string")
    with pytest.raises(PySparkException):
        df.select(parse_amount(normalize_amount("amount"))).collect()


def test_empty_amount_is_null_income_and_reported(spark, scratch_dir):
    bookings = list(GOLDEN[:3]) + [("Personal Account", "2024-01-09", "", "Kiosk", None, "Card", "Gum", "Other", "")]
    folder = write_tables(spark, os.path.join(scratch_dir, "empty-amount"), export_rows(bookings))
    ledger = jobs.build_ledger(spark, folder)
    row = ledger.where(F.col("amount").isNull()).first()
    assert row.transaction_type == "income" and row.category == "other"
    failed = jobs.check_not_null(spark, folder).collect()
    assert [r.check for r in failed] == ["amount"]


def test_identical_lines_are_both_kept(spark, scratch_dir):
    twice = [GOLDEN[4], GOLDEN[4]]
    folder = write_tables(spark, os.path.join(scratch_dir, "twins"), export_rows(twice))
    ids = sorted(r.id for r in jobs.build_ledger(spark, folder).collect())
    assert ids == [1, 2]


def test_unknown_source_is_refused_and_table_kept(spark, scratch_dir):
    with pytest.raises(ValueError):
        D.check_source("Tomorrow")
    df = spark.createDataFrame([(1,)], "x int")
    root = os.path.join(scratch_dir, "warehouse-keep")
    replace_table(df, "tomorrow", "raw_transactions", root, register=False)
    with pytest.raises(PySparkException):
        replace_table(spark.read.parquet(os.path.join(scratch_dir, "no-such-input")), "tomorrow", "raw_transactions", root, register=False)
    kept = read_stored(spark, "tomorrow", "raw_transactions", root)
    assert kept.collect()[0].x == 1


def test_routing_statuses(spark, scratch_dir):
    import datetime as dt

    lines = export_rows(GOLDEN[:2], file_name="exports/tomorrow/7/a.csv")
    statements = [("exports/comdirect/7/b.csv", i + 1, t) for i, t in enumerate(STATEMENT)]
    deliveries = [
        (1, "exports/tomorrow/7/a.csv", "tomorrow", 7, dt.date(2024, 1, 1), dt.datetime(2024, 2, 1)),
        (2, "exports/tomorrow/7/a.csv", "tomorrow", 7, dt.date(2024, 1, 1), dt.datetime(2024, 2, 2)),
        (3, "exports/comdirect/7/b.csv", "comdirect", 7, dt.date(2024, 1, 1), dt.datetime(2024, 2, 1)),
        (4, "exports/x/7/c.csv", "comdirect ", 7, dt.date(2024, 1, 1), dt.datetime(2024, 2, 1)),
        (5, "exports/tomorrow/7/empty.csv", "tomorrow", 7, dt.date(2024, 1, 1), dt.datetime(2024, 2, 1)),
    ]
    folder = write_tables(spark, os.path.join(scratch_dir, "routing"), lines, deliveries, statements)
    got = {r.delivery_id: (r.status, r.data_rows) for r in jobs.ingest_by_source(spark, folder).collect()}
    assert got == {1: ("loaded", 2), 2: ("repeat", 0), 3: ("loaded", 2), 4: ("unknown_source", 0), 5: ("loaded", 0)}


def test_replacing_a_partitioned_table_drops_old_partitions(spark, scratch_dir):
    root = os.path.join(scratch_dir, "warehouse-static")
    first = spark.createDataFrame([(1, "2024-01"), (2, "2024-02")], "x int, m string")
    replace_table(first, "ns", "t", root, partition_by=["m"], register=False)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        replace_table(spark.createDataFrame([(3, "2024-02")], "x int, m string"), "ns", "t", root, partition_by=["m"], register=False)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    kept = read_stored(spark, "ns", "t", root).collect()
    assert [(r.x, r.m) for r in kept] == [(3, "2024-02")]


def test_failed_build_keeps_the_stored_ledger(spark, scratch_dir):
    from kassa.plans import ledger_store as L

    root = os.path.join(scratch_dir, "ledger-keep")
    good = write_tables(spark, os.path.join(scratch_dir, "good-build"), export_rows(GOLDEN))
    jobs.build_ledger(spark, good, root=root)
    # The amount text below is deliberately malformed for the test.
    bad_rows = list(GOLDEN[:2]) + [("Personal Account", "2024-01-09", "", "Kiosk", None, "Card", "Gum", "Other", "1x,00")]
    bad = write_tables(spark, os.path.join(scratch_dir, "bad-build"), export_rows(bad_rows))
    with pytest.raises(PySparkException):
        jobs.build_ledger(spark, bad, root=root)
    assert L.read_ledger(spark, root).count() == 16
    # The stored build still stands for the inputs it came from, and only for those.
    assert L.current_ledger(spark, lambda: jobs.Inputs(spark, good).inputs, root) is not None
    assert L.current_ledger(spark, lambda: jobs.Inputs(spark, bad).inputs, root) is None


def test_packed_files_read_like_single_ones(spark, scratch_dir):
    """The export file is made up."""
    text = ",".join(schemas.EXPORT_FIELDS) + '\nA,2024-01-02,,"Shop, ""B""",,Card,"",Food,"-1.200,50",EUR\n'
    name, single, packs = "exports/tomorrow/7/2024-01_1.csv", os.path.join(scratch_dir, "single"), os.path.join(scratch_dir, "packs")
    os.makedirs(os.path.dirname(os.path.join(single, name)))
    with open(os.path.join(single, name), "w", encoding="utf-8") as out:
        out.write(text)
    spark.createDataFrame([(name, text)], "path string, value string").write.parquet(packs)
    expected = read_categorised_csv(spark, single, single).collect()
    assert len(expected) == 1 and expected[0].sender_or_recipient == 'Shop, "B"'
    assert read_categorised_csv(spark, packs, packs, packed=True).collect() == expected


def test_fields_are_taken_without_a_function_call_for_each_line(spark):
    # Lines made up for this test.
    lines = spark.createDataFrame(
        [("a/1/x.csv", 1, "amount,category"), ("a/1/x.csv", 2, '"1,50",rent')], "file_name string, line_no int, line string")
    rows = parse_export_lines(lines)
    assert [(r.account_id, r.amount, r.category, r.description) for r in rows.collect()] == [(1, "1,50", "rent", None)]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan  # such functions are interpreted
