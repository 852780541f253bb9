"""Export deliveries: which reader a file goes to, repeats, and late bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.amounts import parse_amount
from kassa.functions.dates import parse_iso_date
from kassa.operators.layout import unique_rows
from kassa.schemas import AMOUNT_SUM, EXPORT_FIELDS

TOMORROW = "tomorrow"
COMDIRECT = "comdirect"
# Sources a reader exists for; names are compared exactly (case and spaces matter).
KNOWN_SOURCES = (TOMORROW, COMDIRECT)

LOADED = "loaded"
REPEAT = "repeat"
UNKNOWN_SOURCE = "unknown_source"


def check_source(source: str) -> str:
    if source not in KNOWN_SOURCES:
        raise ValueError(f"unknown source {source!r}; expected one of {', '.join(KNOWN_SOURCES)}")
    return source


def delivered_files(deliveries: DataFrame, source: str) -> DataFrame:
    """Distinct file names delivered with exactly this ``source``."""
    check_source(source)
    return deliveries.where(F.col("source") == F.lit(source)).select("file_name").distinct()


def _first_delivery(deliveries: DataFrame) -> DataFrame:
    """Earliest delivery of each file (by delivered_at, then delivery_id)."""
    return deliveries.groupBy("file_name").agg(
        F.min(F.struct("delivered_at", "delivery_id")).alias("__first"),
        F.max(F.struct("delivered_at", "delivery_id")).alias("__last"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def delivery_status(deliveries: DataFrame) -> DataFrame:
    """Each delivery with its ``status``: ``unknown_source`` when the source is not
    exactly a known one, else ``repeat`` when the same file arrived earlier (by
    delivered_at, then delivery_id), else ``loaded``."""
    firsts = _first_delivery(deliveries).select("file_name", "__first")
    known = F.col("source").isin(list(KNOWN_SOURCES))
    is_first = F.struct("delivered_at", "delivery_id") == F.col("__first")
    status = F.when(~known, F.lit(UNKNOWN_SOURCE)).when(~is_first, F.lit(REPEAT)).otherwise(F.lit(LOADED))
    return deliveries.join(firsts, "file_name", "left").select(
        "delivery_id", "file_name", "source", "account_id", "period_start", "delivered_at", status.alias("status")
    )


def with_data_rows(statuses: DataFrame, rows_per_file: DataFrame) -> DataFrame:
    """Add ``data_rows`` to loaded deliveries from (file_name, source, rows); 0 otherwise."""
    counts = rows_per_file.withColumnRenamed("file_name", "__file").withColumnRenamed("source", "__source")
    joined = statuses.join(
        counts, (F.col("file_name") == F.col("__file")) & (F.col("source") == F.col("__source")), "left"
    )
    rows = F.when(F.col("status") == LOADED, F.coalesce(F.col("rows"), F.lit(0))).otherwise(F.lit(0))
    return joined.select(*statuses.columns, rows.cast("long").alias("data_rows"))


def files_since(deliveries: DataFrame, source: str, since: str) -> DataFrame:
    """Files whose first delivery with exactly this ``source`` came at or after ``since`` (with its UTC offset)."""
    check_source(source)
    firsts = deliveries.where(F.col("source") == F.lit(source)).groupBy("file_name").agg(F.min("delivered_at").alias("first"))
    return firsts.where(F.col("first") >= F.lit(since).cast("timestamp")).select("file_name")


def missing_months(deliveries: DataFrame) -> DataFrame:
    """Months between an account's first and last delivery for which no readable export came.

    ``refused_deliveries`` counts what came for the month from sources no reader exists for.
    Months are filled in between neighbouring ones only, from one row for each account and month.
    """
    month = F.trunc("period_start", "month")
    seen = deliveries.groupBy("account_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.bool_or(F.col("source").isin(list(KNOWN_SOURCES))).alias("readable"))
    before = F.lag("month").over(Window.partitionBy("account_id").orderBy("month"))
    empty = F.expr("filter(sequence(coalesce(before, month), month, interval 1 month), m -> m > before AND m < month)")
    gaps = seen.withColumn("before", before).select("account_id", F.explode(empty).alias("month"), F.lit(0).cast("long").alias("refused_deliveries"))
    return seen.where(~F.col("readable")).select("account_id", "month", F.col("deliveries").alias("refused_deliveries")).unionByName(gaps)


def version_changes(versions: DataFrame, rows: DataFrame) -> DataFrame:
    """What each version of an export file changed against the one before (see ``exports.load_versions``).

    Every row counts +1 in its own version and -1 in the next one. The sums of equal rows
    are what was added or removed, whatever the order of lines and columns.
    """
    order = Window.partitionBy("file_name").orderBy("received_at", "version_id")
    chain = versions.withColumns({
        "next": F.lead("version_id").over(order), "place": F.row_number().over(order),
        "before": F.lag("checksum").over(order)})
    content = F.struct(*[c for c in EXPORT_FIELDS])
    narrow = rows.select("version_id", F.xxhash64(content).alias("key1"), F.xxhash64(F.lit(1), content).alias("key2"),
                         parse_amount("normalized_amount").alias("amount"))
    counted = narrow.groupBy("version_id", "key1", "key2").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    later = counted.join(chain.where("next IS NOT NULL").select("version_id", "next"), "version_id").select(
        F.col("next").alias("version_id"), "key1", "key2", (-F.col("n")).alias("n"), (-F.col("amount")).alias("amount"))
    changes = (
        counted.unionByName(later).groupBy("version_id", "key1", "key2").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
        .groupBy("version_id").agg(
            F.sum(F.greatest("n", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("removed"),
            F.sum("amount").alias("amount"))
    )
    status = F.when(F.col("place") == 1, "first").when(F.col("checksum") == F.col("before"), "repeat").otherwise("changed")
    figure = lambda c: F.coalesce(c, F.lit(0))
    return chain.join(changes, "version_id", "left").select(
        "version_id", "file_name", "account_id", "received_at", status.alias("status"),
        figure("added").cast("long").alias("rows_added"), figure("removed").cast("long").alias("rows_removed"),
        figure("amount").cast(AMOUNT_SUM).alias("amount_change"))


def corrected_lines(export_lines: DataFrame, versions: DataFrame, rows: DataFrame) -> DataFrame:
    """``export_lines`` with each file that has versions replaced by its latest one.

    The latest is the one received last, then that of the greater id, in whatever order
    the versions are given. A version without rows leaves its file without any.
    """
    latest = versions.groupBy("file_name").agg(
        F.max(F.struct("received_at", "version_id", "account_id")).alias("latest")).select("file_name", "latest.version_id", "latest.account_id")
    columns = ["file_name", "line_no", "account_id", *EXPORT_FIELDS]
    kept = export_lines.join(latest.select("file_name"), "file_name", "left_anti").select(*columns)
    return kept.unionByName(rows.join(latest, "version_id").select(*columns))


def duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Files delivered more than once, with their first and last delivery."""
    return (
        _first_delivery(deliveries)
        .where(F.col("deliveries") > 1)
        .select(
            "file_name",
            F.col("deliveries").cast("long").alias("deliveries"),
            F.col("__first.delivery_id").alias("first_delivery_id"),
            F.col("__last.delivery_id").alias("last_delivery_id"),
            F.col("__first.delivered_at").alias("first_delivered_at"),
            F.col("__last.delivered_at").alias("last_delivered_at"),
        )
    )


def _month_index(d):
    return F.year(d) * 12 + F.month(d)


def late_bookings(export_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines booked before the month their file covers, with how many months late.

    Only the five needed columns are shuffled, never the free-text fields.
    """
    periods = deliveries.select("file_name", "period_start").dropDuplicates(["file_name"])
    narrow = export_lines.select("file_name", "line_no", "account_id", "booking_date")
    lines = unique_rows(narrow)
    booked = parse_iso_date("booking_date")
    return (
        lines.join(periods, "file_name")
        .withColumn("booking_date", booked)
        .where(F.col("booking_date") < F.col("period_start"))
        .select(
            "file_name",
            "line_no",
            "account_id",
            "booking_date",
            "period_start",
            (_month_index(F.col("period_start")) - _month_index(F.col("booking_date"))).cast("int").alias("months_late"),
        )
    )
