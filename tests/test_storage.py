"""Replacing stored tables, and what counts as a current ledger."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fixtures import export_rows, write_tables
from kassa import jobs
from kassa.operators.ids import placed
from kassa.plans import ledger_store
from kassa.plans.ledger import ID_ORDER, ID_TIE_BREAK, id_range_keys
from kassa.plans.ledger_store import input_fingerprint
from kassa.schemas import LEDGER_COLUMNS
from kassa.sources.storage import KEPT_VERSIONS, append_table, read_stored, replace_table, scan_table


def test_failed_write_leaves_the_previous_table(spark):
    root = tempfile.mkdtemp(prefix="kassa-storage-")
    replace_table(spark.range(5), "raw", "kept", root, register=False)
    broken = spark.range(3).select(F.expr("CASE WHEN id = 2 THEN raise_error('made up') ELSE id END").cast("long").alias("id"))
    with pytest.raises(Exception, match="made up"):
        replace_table(broken, "raw", "kept", root, register=False)
    assert read_stored(spark, "raw", "kept", root).count() == 5
    replace_table(spark.range(7), "raw", "kept", root, register=False)
    assert read_stored(spark, "raw", "kept", root).count() == 7


def test_readers_keep_the_version_they_opened(spark):
    root = tempfile.mkdtemp(prefix="kassa-storage-")
    first = replace_table(spark.range(5), "raw", "read", root)
    opened = scan_table(spark, "raw", "read")
    grown = append_table(spark.range(2), "raw", "read", root)
    last = replace_table(spark.range(9), "raw", "read", root)
    assert [f.count() for f in (first, opened, grown, last)] == [5, 5, 7, 9]
    assert scan_table(spark, "raw", "read").count() == 9


def test_own_old_versions_are_removed_with_their_data(spark):
    root = tempfile.mkdtemp(prefix="kassa-storage-")
    replace_table(spark.range(1), "raw", "old", root, register=False)
    for _ in range(KEPT_VERSIONS + 2):
        grown = append_table(spark.range(1), "raw", "old", root)
    assert grown.count() == KEPT_VERSIONS + 3  # data of removed versions stays while a later one lists it
    for _ in range(KEPT_VERSIONS + 1):
        replace_table(spark.range(1), "raw", "old", root, register=False)
    folder = os.path.join(root, "raw.db", "old")
    assert len(os.listdir(os.path.join(folder, "data"))) == KEPT_VERSIONS
    assert len([n for n in os.listdir(os.path.join(folder, "versions")) if n.endswith(".json")]) == KEPT_VERSIONS


def test_merging_gives_the_ledger_of_a_full_build(spark, sf_small):
    root = tempfile.mkdtemp(prefix="kassa-merge-")
    rows = jobs.Inputs(spark, sf_small).ledger_rows()
    part = F.pmod(F.xxhash64("file_name"), F.lit(3))
    before = ledger_store.write_ledger(rows.where(part == 0), root)
    opened = ledger_store.stored_bookings(spark, before)
    some = rows.where((part == 1) & (F.year("booking_date") == 2022))
    merged = ledger_store.merge_bookings(some, root)
    assert {m[:4] for m in merged.parts[1]["months"]} == {"2022"}  # other years keep their files
    ledger_store.merge_bookings(rows.where(part >= 1), root)
    last = ledger_store.merge_bookings(rows, root)
    got = sorted(map(tuple, ledger_store.read_ledger(spark, root).collect()))
    full = ledger_store.write_ledger(rows, tempfile.mkdtemp(prefix="kassa-merge-"))
    assert got == sorted(map(tuple, ledger_store.stored_bookings(spark, full).select(*LEDGER_COLUMNS).collect()))
    assert ledger_store.merge_bookings(rows, root).number == last.number  # nothing new, no new version
    assert opened.count() == rows.where(part == 0).count()


def test_a_merge_never_sends_all_stored_keys_to_every_task(spark, sf_small, monkeypatch):
    root, plans = tempfile.mkdtemp(prefix="kassa-merge-"), []
    rows = jobs.Inputs(spark, sf_small).ledger_rows()
    ledger_store.write_ledger(rows.where("line_no > 5"), root)
    write = ledger_store.set_aside
    monkeypatch.setattr(ledger_store, "set_aside", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df))
    ledger_store.merge_bookings(rows, root)
    joins = [line for line in plans[0].split("\n") if "LeftAnti" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_equal_bookings_spread_over_tasks(spark):
    equal = spark.range(4000).select(
        F.to_date(F.lit("2024-01-01")).alias("booking_date"), F.lit(1).alias("amount"), F.lit(7).alias("account_id"),
        *[F.lit("same").alias(c) for c in ID_ORDER[3:]], F.lit("f").alias("file_name"), F.col("id").cast("int").alias("line_no"))
    dealt = placed(equal, ID_ORDER, ID_TIE_BREAK, "place", 8, id_range_keys())
    assert dealt.select(F.shiftright("place", 33)).distinct().count() > 4
    assert [r.line_no for r in dealt.orderBy("place").collect()] == list(range(4000))


def test_refresh_reports_the_budgets_that_new_files_changed(spark, scratch_dir):
    """All bookings here are made up: one file is there already, one arrives later."""
    old = export_rows([("Personal Account", "2024-06-03", "", "Corner Market", None, "Card", "Shop", "Groceries", "-50,00"),
                       ("Personal Account", "2024-06-04", "", "Acme Payroll", None, "Transfer", "Salary", "Transfers", "1.000,00")],
                      file_name="exports/tomorrow/7/2024-06_1.csv")
    new = export_rows([("Personal Account", "2024-06-30", "", "Corner Market", None, "Card", "Shop", "Groceries", "-20,00"),
                       ("Personal Account", "2024-07-01", "", "Kiosk", None, "Card", "Gum", "Other", "-2,50")],
                      file_name="exports/tomorrow/7/2024-07_1.csv")
    at = lambda month, day: dt.datetime(2024, month, day)
    deliveries = [(1, old[0][0], "tomorrow", 7, dt.date(2024, 6, 1), at(6, 30)), (2, new[0][0], "tomorrow", 7, dt.date(2024, 7, 1), at(7, 31)),
                  (3, old[0][0], "tomorrow", 7, dt.date(2024, 6, 1), at(8, 1))]
    folder = write_tables(spark, os.path.join(scratch_dir, "refresh"), old + new, deliveries)
    expected = [(7, "2024-06", 1, 1000, 50, 50, 1000, 70, 70), (7, "2024-07", 1, 0, 0, 0, 0, 2.5, 0)]
    for _ in range(2):
        got = sorted(tuple(r) for r in jobs.refresh_ledger(spark, folder).collect())
        assert [tuple(map(float, r[2:])) for r in got] == [tuple(map(float, r[2:])) for r in expected]
        assert [r[:2] for r in got] == [r[:2] for r in expected]
    assert jobs.Inputs(spark, folder).stored().count() == 4  # later reports read the merged ledger
    assert scan_table(spark, "tomorrow", jobs.RAW_TABLE).count() == 4


def test_a_new_file_changes_the_fingerprint(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="kassa-inputs-"), "t")
    spark.range(3).write.parquet(folder)
    before = input_fingerprint(spark, [folder])
    spark.range(1).write.mode("append").parquet(folder)
    assert input_fingerprint(spark, [folder]) != before
