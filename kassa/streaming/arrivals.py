"""Export files arriving in an inbox, loaded exactly once across stops and restarts.

Layout: every delivery lands in its own folder, ``<inbox>/<delivery_id>/<file_name>``,
or many deliveries together in a pack that holds their files under the same paths,
and ``export_deliveries`` says which source each delivery declares. A
Structured Streaming file source picks up new files; its checkpoint records
which files each micro-batch owns, so a restarted query replays an
unfinished batch with exactly the same files.

Each micro-batch (``foreachBatch``) then:

1. splits its files into numbered lines (``files.lines_of_files``) and sets them aside,
   so that the later steps do not split them again and are planned by their real size,
2. keeps only deliveries of the expected source; files whose delivery is not
   registered yet wait in ``<pending>/batch_id=<n>`` and take part in every later
   batch until it is,
3. keeps each (file_name, line_no) once within the batch,
4. drops files an earlier batch already loaded, using the arrival log (one
   small row per file, never one per line),
5. writes its rows to ``<table>/batch_id=<n>`` and its files to
   ``<log>/batch_id=<n>``, both overwriting only that batch's folder.

Replaying batch ``n`` therefore rewrites the same folders with the same rows,
and step 4 ignores batch ``n``'s own earlier attempt: a restart neither loses
nor repeats a file.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from kassa.operators.layout import unique_rows
from kassa.sources.files import PACKED, lines_of_files
from kassa.sources.storage import set_aside

BATCH = "batch_id"


def file_stream(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None, packed: bool = False) -> DataFrame:
    """Streaming whole files arriving under ``inbox``, singly or ``packed``: one row per file, with its path."""
    # By default files dated a week before the newest one seen are never read.
    reader = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if packed:
        return reader.schema(PACKED).parquet(inbox)
    return reader.text(inbox, wholetext=True).select("value", "_metadata")


@contextmanager
def arrived(spark: SparkSession, batch: DataFrame, inbox: str) -> Iterator[DataFrame]:
    """``arrival_lines`` of a micro-batch, set aside and read back by ``spark``.

    Plans over the batch itself are never adapted to its size: each of their steps runs in
    the full number of shuffle partitions, however few lines arrived.
    """
    with set_aside(arrival_lines(batch, inbox), spark) as lines:
        yield lines


def arrival_lines(batch: DataFrame, inbox: str) -> DataFrame:
    """A micro-batch's files as numbered lines, with the delivery taken from the path."""
    lines = lines_of_files(batch, inbox)
    return lines.select(
        F.substring_index(F.col("file_name"), "/", 1).cast("long").alias("delivery_id"),
        F.expr("substring(file_name, instr(file_name, '/') + 1)").alias("file_name"),
        "line_no",
        "line",
    )


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise  # an unreadable table is not a missing one
        return None


def loaded_before(spark: SparkSession, log: str, batch_id: int) -> DataFrame | None:
    """Files that batches before ``batch_id`` loaded, from the arrival log."""
    earlier = read_if_present(spark, log)
    if earlier is None:
        return None
    return earlier.where(F.col(BATCH) < batch_id).select("file_name").distinct()


def with_waiting(rows: DataFrame, deliveries: DataFrame, pending: str, batch_id: int) -> DataFrame:
    """The batch's lines and those that waited for their delivery to be registered."""
    registered = deliveries.select("delivery_id")
    write_batch(rows.join(registered, "delivery_id", "left_anti"), pending, batch_id)
    waited = rows.sparkSession.read.schema(f"{WAITING}, {BATCH} int").parquet(pending)
    return rows.unionByName(waited.where(F.col(BATCH) < batch_id).select(*rows.columns))


WAITING = "delivery_id bigint, file_name string, line_no int, line string"


def accepted_deliveries(deliveries: DataFrame, source: str) -> DataFrame:
    """Deliveries that declare exactly ``source``."""
    return deliveries.where(F.col("source") == F.lit(source)).select("delivery_id")


def new_lines(
    rows: DataFrame,
    deliveries: DataFrame,
    source: str,
    log: str,
    pending: str,
    batch_id: int,
    dedupe_files: bool = True,
) -> DataFrame:
    """Steps 2-4: accepted deliveries, each line once, files not loaded before."""
    rows = with_waiting(rows, deliveries, pending, batch_id)
    rows = rows.join(accepted_deliveries(deliveries, source), "delivery_id", "left_semi")
    rows = unique_rows(rows.drop("delivery_id"))
    if dedupe_files:
        before = loaded_before(rows.sparkSession, log, batch_id)
        if before is not None:
            rows = rows.join(before, "file_name", "left_anti")
    return rows


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """Keep a micro-batch's rows while a handler reads them several times.

    The rows are bounded by the batch; a lost block is recomputed from the
    batch's own files, which the stream's checkpoint pins.
    """
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield held
    finally:
        held.unpersist()


def write_batch(df: DataFrame, table: str, batch_id: int) -> str:
    """Overwrite this batch's folder of ``table``; replays rewrite the same folder."""
    path = posixpath.join(table, f"{BATCH}={batch_id}")
    df.write.mode("overwrite").parquet(path)
    return path


def log_files(spark: SparkSession, written: str, log: str, batch_id: int) -> None:
    """Record the files a batch wrote, read back from what was written."""
    files = spark.read.parquet(written).select("file_name").distinct()
    write_batch(files, log, batch_id)


def run(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream with its checkpoint; ``available_now`` processes what has arrived and stops."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
