"""The stored ledger: one table that builds replace, new files are merged into, and reports read.

Bookings are stored by calendar month. A row does not hold its id but its place among
the rows it was written with; a small table of places turns it into the id, which
counts all bookings before it. When late bookings arrive, only the months they fall in
are written again, and every later month keeps its files while its ids move up.

Each build or merge gives a new version of the table (see ``sources.storage``). Its
notes tell what it was made from, so reports use it only while that is current.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa import schemas
from kassa.functions.dates import year_month
from kassa.operators.ids import placed
from kassa.operators.layout import range_partitions
from kassa.plans.ledger import ID_ORDER, ID_TIE_BREAK, id_range_keys
from kassa.session import table_path
from kassa.sources.storage import Version, newest_version, publish, publish_in_catalog, set_aside, write_part

LEDGER_NAMESPACE = "finance"
LEDGER_TABLE = "transactions"

MONTH = "year_month"
UNDATED = "undated"   # sorts after every month, as bookings without a date do
FOLDER = "month"      # partition column of the data folders
PLACE = "place"
# Loads after which a merge writes the whole table anew.
MOST_PARTS = 24

# What a booking is stored with: where it came from, the ledger's columns, and the rest of the id order.
KEPT = [*ID_TIE_BREAK, *[c for c in schemas.LEDGER_COLUMNS if c != "id"], "raw_category"]

# Part of every input record. Raise it when a change of the code changes the
# ledger's rows, so that stored ledgers of the older code are not used any more.
LEDGER_VERSION = 3


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> tuple[int, int]:
    """(files, fingerprint) of the files under ``paths``.

    The fingerprint folds each file's path, size and modification time into one
    number, in any order, on the cluster; only the two numbers reach the driver,
    and no file content is read.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    row = listing.select(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.bit_xor(F.xxhash64(F.lit(LEDGER_VERSION), "path", "length", "modificationTime")), F.lit(0)).alias("fingerprint"),
    ).first()
    return int(row["files"]), int(row["fingerprint"])


def ledger_path(spark: SparkSession, root: str | None = None) -> str:
    return table_path(spark, LEDGER_NAMESPACE, LEDGER_TABLE, root)


def _write_months(rows: DataFrame, path: str) -> tuple[dict, DataFrame]:
    """Write bookings in id order; returns the new part and its (month, stretch, first, n) places."""
    dated = rows.select(*KEPT).withColumn(MONTH, F.coalesce(year_month("booking_date"), F.lit(UNDATED)))
    ordered = placed(dated, ID_ORDER, ID_TIE_BREAK, PLACE, range_by=id_range_keys())
    folder = write_part(ordered.withColumn(FOLDER, F.col(MONTH)), path, [FOLDER])
    stored = _stored_rows(rows.sparkSession, folder)
    places = stored.groupBy(MONTH, _stretch().alias("stretch")).agg(F.min(PLACE).alias("first"), F.count(F.lit(1)).alias("n"))
    return {"folder": folder}, places


def _stretch():
    return F.shiftright(PLACE, 33)


def _stored_schema() -> str:
    types = {f.name: f.dataType.simpleString() for f in schemas.EXPORT_LINES.fields}
    types |= {"booking_date": "date", "amount": schemas.AMOUNT.simpleString(), "amount_cents": "bigint"}
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in [*KEPT, MONTH]) + f", {PLACE} bigint, {FOLDER} string"


def _stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_stored_schema()).parquet(folder)


def _publish(spark: SparkSession, path: str, parts: list[dict], places: DataFrame, notes: dict, register: bool) -> Version:
    """Number the stretches of all months and publish the version with its table of places."""
    # One row for each month and task of a load: the running total needs no partitioning.
    before = Window.orderBy(MONTH, "stretch").rowsBetween(Window.unboundedPreceding, -1)
    numbered = places.withColumn("shift", F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1)
    index = {"folder": write_part(numbered.coalesce(1), path), "places": True}
    found = [r[MONTH] for r in spark.read.parquet(index["folder"]).select(MONTH).distinct().collect()]
    # A month belongs to the load that wrote it last.
    owner = {month: k for k, part in enumerate(parts) for month in part.get("months", found)}
    kept = [{**part, "months": sorted(m for m in found if owner[m] == k)} for k, part in enumerate(parts)]
    version = publish(spark, path, [*[p for p in kept if p["months"]], index], notes)
    if register:
        publish_in_catalog(spark, LEDGER_NAMESPACE, LEDGER_TABLE, _query(version))
    return version


def _query(version: Version) -> str:
    """The version's rows with their ids, as SQL."""
    columns = ", ".join(c for c in schemas.LEDGER_COLUMNS if c != "id")
    *parts, index = version.parts
    listed = lambda months: ", ".join(f"'{m}'" for m in months)
    rows = " UNION ALL ".join(
        f"SELECT {columns}, {MONTH}, {PLACE} FROM parquet.`{p['folder']}` WHERE {FOLDER} IN ({listed(p['months'])})" for p in parts)
    if not parts:
        return "SELECT " + ", ".join(f"CAST(NULL AS {_TYPES[c]}) AS {c}" for c in schemas.LEDGER_COLUMNS) + " WHERE false"
    return (f"SELECT {PLACE} + shift AS id, {columns} FROM ({rows}) JOIN (SELECT {MONTH} AS of, stretch, shift "
            f"FROM parquet.`{index['folder']}`) ON {MONTH} = of AND shiftright({PLACE}, 33) = stretch")


_TYPES = {c: "string" for c in schemas.LEDGER_COLUMNS} | {
    "id": "bigint", "account_id": "bigint", "booking_date": "date", "amount": schemas.AMOUNT.simpleString(), "amount_cents": "bigint"}


def write_ledger(
    rows: DataFrame, root: str | None = None, inputs: tuple[int, int] | None = None, path: str | None = None, **notes
) -> Version:
    """Make categorised bookings (``plans.ledger.ledger_rows``) the newest version of the ledger.

    ``inputs`` (see ``input_fingerprint``) records what they were built from.
    """
    spark = rows.sparkSession
    where = path or ledger_path(spark, root)
    part, places = _write_months(rows, where)
    return _publish(spark, where, [part], places, {"inputs": inputs, **notes}, register=path is None)


def merge_bookings(
    rows: DataFrame, root: str | None = None, inputs: tuple[int, int] | None = None, path: str | None = None, **notes
) -> Version:
    """Merge categorised bookings into the stored ledger, which then equals a build over all files.

    Lines that the ledger has already change nothing, so a merge can be repeated. Only the
    months that get bookings are written again.
    """
    spark = rows.sparkSession
    where = path or ledger_path(spark, root)
    version = newest_version(spark, where)
    if version is None:
        with set_aside(rows.select(*KEPT)) as first:  # writing by month reads them twice
            return write_ledger(first, root, inputs, path, **notes)
    notes = {"inputs": inputs, **notes}
    with set_aside(_unknown(rows.select(*KEPT), _scan(spark, version))) as fresh:
        month = F.coalesce(year_month("booking_date"), F.lit(UNDATED))
        touched = [r[0] for r in fresh.select(month).distinct().collect()]  # bounded by the calendar
        if touched:
            return _merge_months(spark, where, version, fresh, touched, notes, register=path is None)
    if inputs is None or version.notes.get("inputs") == list(inputs):
        return version
    return publish(spark, where, version.parts, notes)


def _unknown(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``rows`` whose file and line no ``stored`` booking has.

    Both sides are dealt by that key. The stored table compresses so well that Spark takes
    its keys for a small table otherwise, and sends all of them to every task.
    """
    parts = max(range_partitions(rows), range_partitions(stored))
    known = stored.select(*ID_TIE_BREAK).repartition(parts, *ID_TIE_BREAK)
    return rows.repartition(parts, *ID_TIE_BREAK).join(known.hint("merge"), ID_TIE_BREAK, "left_anti")


def _merge_months(
    spark: SparkSession, path: str, version: Version, fresh: DataFrame, touched: list[str], notes: dict, register: bool
) -> Version:
    """Write the ``touched`` months again with the ``fresh`` bookings."""
    *parts, index = version.parts
    if len(parts) >= MOST_PARTS:
        touched = sorted({*touched, *(m for p in parts for m in p["months"])})
    again = _scan(spark, version, lambda m: m in touched).select(*KEPT).unionByName(fresh)
    part, places = _write_months(again, path)
    kept = spark.read.parquet(index["folder"]).where(~F.col(MONTH).isin(touched)).select(*places.columns)
    return _publish(spark, path, [*parts, {**part, "months": touched}], kept.unionByName(places), notes, register)


def _scan(spark: SparkSession, version: Version, wanted: Callable[[str], bool] = lambda month: True) -> DataFrame:
    """The version's stored rows of the months that are ``wanted``."""
    *parts, _ = version.parts
    rows = None
    for part in parts:
        months = [m for m in part["months"] if wanted(m)]
        if months:
            own = _stored_rows(spark, part["folder"]).where(F.col(FOLDER).isin(months))
            rows = own if rows is None else rows.unionByName(own)
    return spark.createDataFrame([], _stored_schema()) if rows is None else rows


def stored_bookings(
    spark: SparkSession, version: Version, year: int | None = None, month: int | None = None, with_ids: bool = True
) -> DataFrame:
    """A version's bookings in ledger columns, followed by where each came from.

    Only the folders of the chosen year and/or month number are read.
    """
    chosen = lambda m: (year is None or m[:4] == f"{year:04d}") and (month is None or m[5:] == f"{month:02d}")
    rows = _scan(spark, version, chosen if year is not None or month is not None else lambda m: True)
    columns = [c for c in schemas.LEDGER_COLUMNS if c != "id"] + ID_TIE_BREAK
    if not with_ids:
        return rows.select(*columns)
    index = spark.read.parquet(version.parts[-1]["folder"]).select(F.col(MONTH).alias("of"), "stretch", "shift")
    return rows.join(index, (F.col(MONTH) == F.col("of")) & (_stretch() == F.col("stretch"))).select(
        (F.col(PLACE) + F.col("shift")).alias("id"), *columns)


def read_ledger(
    spark: SparkSession, root: str | None = None, year: int | None = None, month: int | None = None, path: str | None = None
) -> DataFrame:
    """The stored ledger in ledger columns, reading only the chosen year and/or month number."""
    version = newest_version(spark, path or ledger_path(spark, root))
    if version is None:
        raise ValueError("no ledger has been built yet")
    return stored_bookings(spark, version, year, month).select(*schemas.LEDGER_COLUMNS)


def current_ledger(
    spark: SparkSession, inputs: Callable[[], tuple[int, int]], root: str | None = None,
    month: int | None = None, with_ids: bool = True,
) -> DataFrame | None:
    """The stored ledger if it was made from exactly the ``inputs()``, else None;
    with ``month`` only that month number's folders.

    ``inputs`` is only called when a ledger that recorded its own is stored.
    """
    version = newest_version(spark, ledger_path(spark, root))
    if version is None or not version.notes.get("inputs") or version.notes["inputs"] != list(inputs()):
        return None
    rows = stored_bookings(spark, version, month=month, with_ids=with_ids)
    return rows.select(*[c for c in schemas.LEDGER_COLUMNS if with_ids or c != "id"])
