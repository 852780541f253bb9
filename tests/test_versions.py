"""Export files with changing columns and corrected versions, against plain Python."""

from __future__ import annotations

import csv
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from kassa import jobs, schemas
from kassa.plans import ledger as L
from kassa.sources.deliveries import corrected_lines, version_changes
from kassa.sources.exports import fields_by_header, load_versions
from kassa.sources.files import numbered_lines

FIELDS = schemas.EXPORT_FIELDS


def _table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _rows(folder: str) -> dict[int, dict[int, tuple]]:
    """Fields of every version's lines by Python's own CSV reader."""
    lines = defaultdict(dict)
    for r in _table(folder, "version_lines"):
        lines[r["version_id"]][r["line_no"]] = r["line"]
    out = {}
    for version, own in lines.items():
        header = next(csv.reader([own.pop(1)]))
        parsed = {n: dict(zip(header, next(csv.reader([line]), []))) for n, line in own.items()}
        out[version] = {n: tuple(fields.get(f) or None for f in FIELDS) for n, fields in parsed.items()}
    return out


def _amount(row: tuple) -> Decimal:
    text = row[FIELDS.index("amount")]
    return Decimal(text.replace(".", "").replace(",", ".")) if text else Decimal(0)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_fields_follow_their_headers(spark, folder):
    got = {(r.version_id, r.line_no): tuple(r)[2:12] for r in jobs.load_exports_by_header(spark, folder).collect()}
    assert got == {(v, n): row for v, own in _rows(folder).items() for n, row in own.items()}


def test_corrections_count_changed_rows(spark, folder):
    rows, chains = _rows(folder), defaultdict(list)
    for v in sorted(_table(folder, "export_versions"), key=lambda v: (v["received_at"], v["version_id"])):
        chains[v["file_name"]].append(v)
    expected = {}
    for chain in chains.values():
        for before, v in zip([None, *chain], chain):
            old = Counter(rows.get(before["version_id"], {}).values()) if before else Counter()
            new = Counter(rows.get(v["version_id"], {}).values())
            status = "first" if before is None else "repeat" if before["checksum"] == v["checksum"] else "changed"
            money = sum(map(_amount, new.elements()), Decimal(0)) - sum(map(_amount, old.elements()), Decimal(0))
            expected[v["version_id"]] = (status, (new - old).total(), (old - new).total(), money)
    got = {r.version_id: (r.status, r.rows_added, r.rows_removed, r.amount_change) for r in jobs.export_corrections(spark, folder).collect()}
    assert got == expected and {s for s, *_ in got.values()} == {"first", "repeat", "changed"}


def test_ledger_has_the_latest_versions_only(spark, folder, scratch_dir):
    rows, latest = _rows(folder), {}
    for v in sorted(_table(folder, "export_versions"), key=lambda v: (v["received_at"], v["version_id"])):
        latest[v["file_name"]] = v
    lines = {(r["file_name"], r["line_no"]): tuple(r[c] for c in schemas.EXPORT_LINES.names)
             for r in _table(folder, "bank_export") if r["file_name"] not in latest}
    lines = [*lines.values(), *[(f, n, v["account_id"], *row) for f, v in latest.items() for n, row in rows.get(v["version_id"], {}).items()]]
    inputs = jobs.Inputs(spark, folder)
    plain = L.number_ledger(L.ledger_rows(spark.createDataFrame(lines, schemas.EXPORT_LINES), inputs.rules, inputs.groups))
    got = jobs.ledger_with_corrections(spark, folder, os.path.join(scratch_dir, "corrected", os.path.basename(folder)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))


def test_reordering_changes_nothing(spark):
    """Made-up versions of one file: columns and lines change places, then a row goes and one comes twice."""
    texts = {1: ["amount,category,extra", '"-1,00",Rent,x', '"2.000,50","A ""b"", c",y'],
             2: ["category,amount", '"A ""b"", c","2.000,50"', 'Rent,"-1,00"'],
             3: ["category,amount", 'Rent,"-1,00"', 'Rent,"-1,00"'], 4: ["category,amount"]}
    lines = spark.createDataFrame([(v, n + 1, t) for v, own in texts.items() for n, t in enumerate(own)] * 2, schemas.VERSION_LINES)
    import datetime as dt
    versions = spark.createDataFrame([(v, "f", 7, dt.datetime(2024, 1, v), str(v)) for v in (3, 1, 4, 2)], schemas.EXPORT_VERSIONS)
    rows = load_versions(lines)
    changes = {r.version_id: (r.rows_added, r.rows_removed, r.amount_change) for r in version_changes(versions, rows).collect()}
    assert changes == {1: (2, 0, Decimal("1999.5")), 2: (0, 0, 0), 3: (1, 1, Decimal("-2001.5")), 4: (0, 2, Decimal("2"))}
    old = spark.createDataFrame([("f", 2, 7, *[None] * 10), ("g", 2, 7, *[None] * 10)], schemas.EXPORT_LINES)
    assert [r.file_name for r in corrected_lines(old, versions, rows).collect()] == ["g"]
    assert [r.file_name for r in corrected_lines(old, versions.where("version_id < 4"), rows).collect()].count("f") == 2


def test_a_large_file_is_numbered_over_several_splits(spark, scratch_dir):
    root = os.path.join(scratch_dir, "large")
    os.makedirs(os.path.join(root, "a"))
    for name, count in (("a/large.csv", 3000), ("a/other.csv", 2000), ("small.csv", 3)):
        with open(os.path.join(root, name), "w", newline="") as out:
            out.write("line\r\n" + "".join(f"{k}\r\n" for k in range(2, count + 1)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = numbered_lines(spark, root, root, whole_file_bytes=500)
        assert lines.rdd.getNumPartitions() > 10
        rows = lines.collect()
        assert Counter(r.file_name for r in rows) == {"a/large.csv": 3000, "a/other.csv": 2000, "small.csv": 3}
        assert all(r.line == ("line" if r.line_no == 1 else str(r.line_no)) for r in rows)
        named = fields_by_header(lines, names=["line", "absent"])
        assert named.where("line = line_no AND absent IS NULL").count() == 5000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_narrow_jobs_do_not_read_free_text(spark, folder):
    plan = jobs.transaction_type(spark, folder)._jdf.queryExecution().toString()
    scans = [line for line in plan.split("== Physical Plan ==")[1].split("\n") if "ReadSchema" in line and "amount" in line]
    assert scans and not any("description" in line.split("ReadSchema")[1] for line in scans)


def test_the_ledger_can_be_built_from_the_view_by_sql(spark, sf_small):
    jobs.staging_view(spark, sf_small)
    columns = ", ".join(schemas.LEDGER_COLUMNS)
    assert {"valuta_date", "iban", "account_type"} <= set(spark.table(jobs.STAGED_TOMORROW_VIEW).columns)
    from_view = sorted(map(tuple, spark.sql(f"SELECT {columns} FROM {jobs.STAGED_TOMORROW_VIEW}").collect()))
    assert from_view == sorted(map(tuple, jobs.Inputs(spark, sf_small).built_ledger().collect()))
