"""Continuous jobs fed by arriving export files.

* ``load_exports``      raw table of the categorised source, each file's lines once
* ``load_statements``   raw table of the semicolon source, parsed
* ``stream_ledger``     categorised ledger rows (no ids), appended per batch
* ``spend_totals``      absolute spending per account, calendar month and group,
                        kept current as late bookings arrive
* ``merge_ledger``      the full ledger with dense ids, upserted per batch

Each returns the running ``StreamingQuery``; with ``available_now`` it
processes what has arrived and stops, so a scheduler can run it repeatedly
against the same checkpoint. ``deliveries`` is called once per batch, so
deliveries registered after the query started are seen.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassa import schemas
from kassa.functions.dates import year_month
from kassa.operators.config import read_configuration
from kassa.plans import ledger_store
from kassa.plans.ledger import EXPENSE, LEDGER_INPUTS, classify, ledger_columns, main_account
from kassa.sources.deliveries import COMDIRECT, TOMORROW
from kassa.sources.exports import parse_export_lines, with_normalized_amount
from kassa.sources.statements import parse_statement_lines
from kassa.streaming import arrivals as A

Tables = Callable[[], DataFrame]


@dataclass(frozen=True)
class StreamLocations:
    """Where a continuous job reads, writes and records its progress."""

    inbox: str
    table: str
    state: str
    packed: bool = False  # whether files arrive in packs (see ``sources.files``)

    @property
    def log(self) -> str:
        return posixpath.join(self.state, "arrival_log")

    @property
    def pending(self) -> str:
        return posixpath.join(self.state, "pending")

    @property
    def checkpoint(self) -> str:
        return posixpath.join(self.state, "checkpoint")


def load_exports(
    spark: SparkSession, where: StreamLocations, deliveries: Tables, available_now: bool = True,
    processing_time: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append arriving categorised exports to the raw table, each file's lines once."""
    columns = [f.name for f in schemas.RAW_TOMORROW.fields]

    def handle(batch: DataFrame, batch_id: int) -> None:
        with A.arrived(spark, batch, where.inbox) as lines:
            fresh = A.new_lines(lines, deliveries(), TOMORROW, where.log, where.pending, batch_id)
            written = A.write_batch(with_normalized_amount(parse_export_lines(fresh)).select(*columns), where.table, batch_id)
        A.log_files(spark, written, where.log, batch_id)

    stream = A.file_stream(spark, where.inbox, max_files_per_trigger, where.packed)
    return A.run(stream, handle, where.checkpoint, available_now, processing_time)


def load_statements(
    spark: SparkSession, where: StreamLocations, deliveries: Tables, available_now: bool = True,
    processing_time: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append arriving semicolon exports to their raw table: preamble and header
    skipped once per file, each data line parsed once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with A.arrived(spark, batch, where.inbox) as lines:
            fresh = A.new_lines(lines, deliveries(), COMDIRECT, where.log, where.pending, batch_id)
            written = A.write_batch(parse_statement_lines(fresh), where.table, batch_id)
        A.log_files(spark, written, where.log, batch_id)

    stream = A.file_stream(spark, where.inbox, max_files_per_trigger, where.packed)
    return A.run(stream, handle, where.checkpoint, available_now, processing_time)


def _fresh_bookings(arrived: DataFrame, batch_id: int, where: StreamLocations, deliveries: Tables,
                    rules: Tables, groups: Tables, dedupe_files: bool = True) -> DataFrame:
    fresh = A.new_lines(arrived, deliveries(), TOMORROW, where.log, where.pending, batch_id, dedupe_files)
    lines = main_account(parse_export_lines(fresh)).select(*LEDGER_INPUTS)
    rule_set, budget_groups = read_configuration(rules(), groups())
    return classify(lines, rule_set, budget_groups)


def stream_ledger(
    spark: SparkSession, where: StreamLocations, deliveries: Tables, rules: Tables, groups: Tables,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Append categorised bookings (without ids) as their files arrive.

    Back-dated bookings are kept whenever they arrive; rules and groups are
    read as they stand at each batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        with A.arrived(spark, batch, where.inbox) as arrived:
            rows = _fresh_bookings(arrived, batch_id, where, deliveries, rules, groups)
            written = A.write_batch(ledger_columns(rows, with_keys=True), where.table, batch_id)
        A.log_files(spark, written, where.log, batch_id)

    return A.run(A.file_stream(spark, where.inbox, packed=where.packed), handle, where.checkpoint, available_now, processing_time)


SPEND_KEYS = ["account_id", "year_month", "parent_category"]
SPEND_INPUTS = ["file_name", "account_id", "booking_date", "amount", "transaction_type", "parent_category"]


def spend_totals(
    spark: SparkSession, where: StreamLocations, deliveries: Tables, rules: Tables, groups: Tables,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Keep absolute spending per account, calendar month and group up to date.

    Each batch appends its signed per-key sums to ``<state>/deltas``; then the
    months the batch touched (late bookings included) are re-summed from all
    deltas and only those month partitions of the totals table are replaced.
    Both steps are idempotent, so a replayed batch cannot count twice.
    """
    deltas = posixpath.join(where.state, "deltas")

    def handle(batch: DataFrame, batch_id: int) -> None:
        with A.arrived(spark, batch, where.inbox) as arrived:
            bookings = _fresh_bookings(arrived, batch_id, where, deliveries, rules, groups)
            with A.kept(bookings.select(*SPEND_INPUTS)) as rows:
                _add_spend(spark, rows, deltas, where, batch_id)

    return A.run(A.file_stream(spark, where.inbox, packed=where.packed), handle, where.checkpoint, available_now, processing_time)


# Per-batch signed sums, stored under <state>/deltas/batch_id=<n>/year_month=<m>.
SPEND_DELTAS = "account_id bigint, parent_category string, delta decimal(28,3), batch_id int, year_month string"


def _add_spend(spark: SparkSession, rows: DataFrame, deltas: str, where: StreamLocations, batch_id: int) -> None:
    """Write one batch's signed spending per key, then re-sum the months it touched.

    Deltas are partitioned by batch and month, so re-summing reads only the
    touched months' folders; a replayed batch rewrites its own folder.
    """
    expenses = rows.where(F.col("transaction_type") == F.lit(EXPENSE))
    sums = (
        expenses.withColumn("year_month", year_month("booking_date"))
        .groupBy(*SPEND_KEYS)
        .agg(F.sum("amount").cast(schemas.AMOUNT_SUM).alias("delta"))
    )
    batch_dir = posixpath.join(deltas, f"{A.BATCH}={batch_id}")
    # Rebalanced by month, a month's folder gets few files instead of one from every task.
    sums.hint("rebalance", "year_month").write.mode("overwrite").partitionBy("year_month").parquet(batch_dir)
    A.write_batch(rows.select("file_name").distinct(), where.log, batch_id)
    # The months of one batch: a short list, bounded by the calendar.
    # The schema is given, as a batch of repeated files only writes no rows.
    written = spark.read.schema(SPEND_DELTAS).parquet(batch_dir)
    touched = [r.year_month for r in written.select("year_month").distinct().collect()]
    if not touched:
        return
    totals = (
        spark.read.schema(SPEND_DELTAS).parquet(deltas)
        .where(F.col("year_month").isin(touched))
        .groupBy(*SPEND_KEYS)
        .agg(F.abs(F.sum("delta")).cast(schemas.AMOUNT_SUM).alias("total"))
    )
    (
        totals.hint("rebalance", "year_month").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year_month")
        .parquet(where.table)
    )


SPEND_TOTALS = "account_id bigint, parent_category string, total decimal(28,3), year_month string"


def read_spend_totals(spark: SparkSession, table: str) -> DataFrame:
    """The totals table; the month partition column is read as text, never re-typed."""
    return spark.read.schema(SPEND_TOTALS).parquet(table).select(*SPEND_KEYS, "total")


def merge_ledger(
    spark: SparkSession, where: StreamLocations, deliveries: Tables, rules: Tables, groups: Tables,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Merge each batch's bookings into the ledger stored at ``where.table``, ids included.

    Every batch gives a new version of the table that equals a full build of the files
    so far (see ``plans.ledger_store``). Only months that get bookings are written
    again; a repeated file, or a batch that runs again after a stop, changes nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        with A.arrived(spark, batch, where.inbox) as arrived:
            incoming = _fresh_bookings(arrived, batch_id, where, deliveries, rules, groups, dedupe_files=False)
            ledger_store.merge_bookings(incoming, path=where.table)

    return A.run(A.file_stream(spark, where.inbox, packed=where.packed), handle, where.checkpoint, available_now, processing_time)


def read_merged_ledger(spark: SparkSession, table: str) -> DataFrame:
    """The merged ledger's newest version, in ledger columns."""
    return ledger_store.read_ledger(spark, path=table)
