"""Token-ID output: whole texts as coded id segments, written and read by Spark.

Documents are written in ascending order of their id, each as the token ids of
its whole text followed by an end id. A stored row is one segment of the range
coder with the documents it holds; segments end at document borders and are
numbered by their task and place, which keeps their order. Spark commits the
files, so a lost executor costs a rewrite of its tasks only.

A null text is written like an empty one, as the end id alone. Null ids come
first, rows with the same id in no particular order, and no row is dropped. Other
columns are ignored. An empty table gives a folder without segments.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.frames import read_table, shared_folder
from kassa.llm.range_coder import SEGMENT_IDS, pack, unpack
from kassa.llm.tokens import piece_encoder

SEGMENTS = "task int, place int, documents array<long>, lengths array<long>, n_ids long, segment binary"
_ARROW = pa.schema([
    ("task", pa.int32()), ("place", pa.int32()), ("documents", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("segment", pa.binary()),
])


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode ``docs`` and write the segments to the new folder ``path``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_file)
        task, place = TaskContext.get().partitionId(), 0
        ids, keys, lengths, held = [], [], [], 0

        def segment() -> pa.RecordBatch:
            row = [task, place, np.concatenate(keys), np.concatenate(lengths), held, pack(np.concatenate(ids))]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _ARROW.types)], schema=_ARROW)

        for batch in batches:
            done = 0
            for block, counts in encoder.encode(value.as_py() for value in batch.column(1)):
                ids.append(np.insert(block, np.cumsum(counts), end_id))
                keys.append(np.array(batch.column(0).slice(done, len(counts)).to_pylist(), dtype=object))
                lengths.append(counts + 1)
                done += len(counts)
                held += len(ids[-1])
                if held >= SEGMENT_IDS:
                    yield segment()
                    ids, keys, lengths, held, place = [], [], [], 0, place + 1
        if held:
            yield segment()

    (
        docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
        .repartitionByRange("id").sortWithinPartitions("id")
        .mapInArrow(encode, SEGMENTS)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the folder back: one row per document with its place, length and CRC-32.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is taken over
    the document's ids as little-endian 32-bit integers.
    """
    stored = spark.read.schema(SEGMENTS).parquet(path)
    # Running totals over tasks first, then over the segments of each task.
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = stored.groupBy("task").agg(F.sum("n_ids").alias("n")).select(
        "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("task_start"))
    within = Window.partitionBy("task").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.select("task", "place", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("offset")).join(
        tasks, "task").select("task", "place", (F.col("task_start") + F.col("offset")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, lengths, start, segment = (column[row].as_py() for column in batch.columns)
                ids = unpack(segment).astype("<u4")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[e - n:e]) for e, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(start + ends - lengths, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (
        stored.join(starts, ["task", "place"])
        .select("documents", "lengths", "start", "segment")
        .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files and describe each from what the files hold."""
    return write_and_read(read_table(spark, data_dir, "documents"), tokenizer_file)


def write_and_read(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write ``docs`` to a new folder on shared storage and read it back."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = shared_folder(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_file, end_id)
    return read_token_files(docs.sparkSession, path)
