"""Continuous loads over small inboxes the tests write. All bookings here are made up."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kassa import schemas
from kassa.streaming import loads
from kassa.streaming.loads import StreamLocations

from fixtures import CREDITS_ARE_INCOME, GROUPS

HEADER = ",".join(schemas.EXPORT_FIELDS)


def _line(date: str, who: str, what: str, category: str, amount: str, account_type: str = "Personal Account") -> str:
    return f'{account_type},{date},{date},{who},,Card,{what},{category},"{amount}",EUR'


def _deliver(inbox: str, delivery_id: int, file_name: str, lines: list[str]) -> None:
    path = os.path.join(inbox, str(delivery_id), file_name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join([HEADER] + lines) + "\n")


def _deliveries(spark, rows):
    return lambda: spark.createDataFrame(
        [(i, f, s, 7, dt.date(2024, 1, 1), dt.datetime(2024, 2, 1, 0, i)) for i, f, s in rows], schemas.DELIVERIES
    )


def _configuration(spark):
    def rules():
        return spark.createDataFrame(CREDITS_ARE_INCOME, schemas.CATEGORY_RULES)

    def groups():
        return spark.createDataFrame(GROUPS, schemas.CATEGORY_GROUPS)

    return rules, groups


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def where(scratch_dir, request):
    root = os.path.join(scratch_dir, request.node.name)
    return StreamLocations(os.path.join(root, "inbox"), os.path.join(root, "table"), os.path.join(root, "state"))


JAN = "exports/tomorrow/7/2024-01_1.csv"
FEB = "exports/tomorrow/7/2024-02_2.csv"


def test_each_file_once_across_repeats_refusals_and_replays(spark, where):
    deliveries = _deliveries(spark, [(1, JAN, "tomorrow"), (2, JAN, "tomorrow"), (3, FEB, "Tomorrow"), (4, FEB, "tomorrow")])
    jan = [_line("2024-01-03", "Corner Market", "Weekly shop", "Groceries", "-1.050,00"), _line("2024-01-04", "Kiosk", "Gum", "Other", "-2,50")]
    feb = [_line("2024-02-01", "Corner Market", "Weekly shop", "Groceries", "-12,00")]
    _deliver(where.inbox, 1, JAN, jan)
    _run(loads.load_exports(spark, where, deliveries))
    _deliver(where.inbox, 2, JAN, jan)  # the same file again
    _deliver(where.inbox, 3, FEB, feb)  # declared under an unknown source
    _run(loads.load_exports(spark, where, deliveries))
    first = sorted((r.file_name, r.line_no, r.normalized_amount) for r in spark.read.parquet(where.table).collect())
    assert first == [(JAN, 2, "-1050.00"), (JAN, 3, "-2.50")]

    _deliver(where.inbox, 4, FEB, feb)
    _run(loads.load_exports(spark, where, deliveries))
    # A crash after the last batch wrote its rows but before it was committed: the batch replays.
    commits = os.path.join(where.checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    _run(loads.load_exports(spark, where, deliveries))
    rows = sorted((r.file_name, r.line_no) for r in spark.read.parquet(where.table).collect())
    assert rows == [(JAN, 2), (JAN, 3), (FEB, 2)]


def test_a_file_waits_until_its_delivery_is_registered(spark, where):
    _deliver(where.inbox, 1, JAN, [_line("2024-01-03", "Corner Market", "Weekly shop", "Groceries", "-50,00")])
    _run(loads.load_exports(spark, where, _deliveries(spark, [(9, FEB, "tomorrow")])))
    assert spark.read.parquet(where.table).count() == 0
    for number in (2, 3):
        _deliver(where.inbox, number, FEB, [_line("2024-02-01", "Kiosk", "Gum", "Other", "-2,50")])
        _run(loads.load_exports(spark, where, _deliveries(spark, [(1, JAN, "tomorrow"), (2, FEB, "tomorrow"), (3, FEB, "tomorrow")])))
        assert sorted(r.file_name for r in spark.read.parquet(where.table).collect()) == [JAN, FEB]


def test_late_booking_updates_its_own_month(spark, where):
    deliveries = _deliveries(spark, [(1, JAN, "tomorrow"), (2, FEB, "tomorrow")])
    rules, groups = _configuration(spark)
    _deliver(where.inbox, 1, JAN, [_line("2024-01-03", "Corner Market", "Weekly shop", "Groceries", "-50,00")])
    _run(loads.spend_totals(spark, where, deliveries, rules, groups))
    # February's file carries a January booking that arrives a month late.
    _deliver(where.inbox, 2, FEB, [
        _line("2024-01-30", "Corner Market", "Weekly shop", "Groceries", "-20,00"),
        _line("2024-02-02", "Landlord Ltd", "February", "Rent", "-900,00"),
        _line("2024-02-03", "Self", "Pocket money", "Transfers", "-5,00", account_type="Pocket"),
    ])
    _run(loads.spend_totals(spark, where, deliveries, rules, groups))
    totals = {(r.year_month, r.parent_category): r.total for r in loads.read_spend_totals(spark, where.table).collect()}
    assert totals == {("2024-01", "needs"): Decimal("70.000"), ("2024-02", "needs"): Decimal("900.000")}


def test_a_batch_writes_few_files_for_a_month(spark, where):
    deliveries = _deliveries(spark, [(1, JAN, "tomorrow")])
    rules, groups = _configuration(spark)
    _deliver(where.inbox, 1, JAN, [
        _line("2024-01-03", "Shop", "Made up", category, "-1,00") for category in ("Groceries", "Leisure", "Savings", "Other")])
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # else so few rows lie in one partition anyway
    try:
        _run(loads.spend_totals(spark, where, deliveries, rules, groups))
    finally:
        spark.conf.set(merging, "true")
    for month in (os.path.join(where.state, "deltas", "batch_id=0", "year_month=2024-01"), os.path.join(where.table, "year_month=2024-01")):
        assert len([n for n in os.listdir(month) if n.endswith(".parquet")]) == 1


def test_merge_renumbers_when_a_back_dated_booking_arrives(spark, where):
    deliveries = _deliveries(spark, [(1, FEB, "tomorrow"), (2, JAN, "tomorrow"), (3, FEB, "tomorrow")])
    rules, groups = _configuration(spark)
    feb = [_line("2024-02-01", "Corner Market", "Weekly shop", "Groceries", "-12,00")]
    _deliver(where.inbox, 1, FEB, feb)
    _run(loads.merge_ledger(spark, where, deliveries, rules, groups))
    _deliver(where.inbox, 2, JAN, [_line("2024-01-15", "Kiosk", "Gum", "Other", "-2,50")])
    _deliver(where.inbox, 3, FEB, feb)  # a repeat changes nothing
    _run(loads.merge_ledger(spark, where, deliveries, rules, groups))
    ledger = loads.read_merged_ledger(spark, where.table).orderBy("id").collect()
    assert [(r.id, str(r.booking_date)) for r in ledger] == [(1, "2024-01-15"), (2, "2024-02-01")]
    assert ledger[1].category == "groceries" and ledger[1].parent_category == "needs"


def test_statement_stream_skips_preamble_once(spark, where):
    deliveries = _deliveries(spark, [(1, "exports/comdirect/7/2024-01_1.csv", "comdirect")])
    path = os.path.join(where.inbox, "1", "exports/comdirect/7/2024-01_1.csv")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(
            ';\n"Konto";"x";\n"Stand";"1,00 EUR";\n\n'
            '"Buchungstag";"Wertstellung (Valuta)";"Vorgang";"Buchungstext";"Umsatz in EUR";\n'
            '"02.01.2024";"03.01.2024";"Überweisung";"Miete; Januar";"-1.000,00";\n'
        )
    _run(loads.load_statements(spark, where, deliveries))
    rows = spark.read.parquet(where.table).select("line_no", "vorgang", "buchungstext", F.col("umsatz_in_eur")).collect()
    assert [tuple(r) for r in rows] == [(6, "Überweisung", "Miete; Januar", "-1.000,00")]


def test_deliveries_may_arrive_in_packs(spark, where):
    packed = StreamLocations(where.inbox, where.table, where.state, packed=True)
    deliveries = _deliveries(spark, [(1, JAN, "tomorrow"), (2, FEB, "tomorrow")])
    text = "\n".join([HEADER, _line("2024-01-03", "Kiosk", "Gum", "Other", "-2,50")]) + "\n"
    for k, name in enumerate((JAN, FEB), start=1):
        files = spark.createDataFrame([(f"{k}/{name}", text), (f"1/{JAN}", text)], "path string, value string")
        files.write.parquet(os.path.join(where.inbox, f"pack-{k}"))
        _run(loads.load_exports(spark, packed, deliveries))
    assert sorted((r.file_name, r.line_no) for r in spark.read.parquet(where.table).collect()) == [(JAN, 2), (FEB, 2)]
