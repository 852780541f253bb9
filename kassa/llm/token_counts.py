"""Token counts: an exact histogram of encoded lengths that answers every context limit.

Documents are aggregated by their encoded length. Sums from each length upward
then tell, for any context limit, how many documents fit, how many tokens
remain after truncation and which share of documents is at most that long.

A null or empty text has no tokens and is counted at length 0. Repeated rows
count each time, other columns are not looked at, and an empty table gives an
empty histogram.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.frames import read_table, stored
from kassa.llm.tokens import piece_encoder

BUCKET = 1024  # lengths whose running sums are taken in one task


def encoded_lengths(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """One row per document: ``length``, the number of its token ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_file)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(encoder.counts(_texts(batch.column(0))), pa.int64())], ["length"])

    return docs.select(F.col(f"`{text_col}`").alias("text")).mapInArrow(count, "length long")


def _texts(column: pa.Array) -> Iterator[str | None]:
    return (value.as_py() for value in column)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Documents by ``length``, with the sums that answer questions about a context limit.

    Row L states for a limit of L tokens: ``documents`` of that length,
    ``documents_within`` and ``tokens_within`` for those at most as long,
    ``documents_over`` for longer ones, ``truncated_tokens`` for the total left when
    every document is cut at L, and ``share_within`` for the quantile that L is.
    """
    # Stored, because the sums read it twice and the texts should be encoded once.
    counts = stored(lengths.groupBy("length").agg(F.count("*").alias("documents")), "length-counts").withColumns({
        "bucket": F.expr(f"length div {BUCKET}"),
        "tokens": F.col("length") * F.col("documents"),
    })
    # Suffix sums in two steps: over buckets, a table smaller by the bucket size,
    # then within each bucket.
    down = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        counts.groupBy("bucket").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
        .select(
            "bucket",
            F.coalesce(F.sum("d").over(down), F.lit(0)).alias("later_documents"),
            F.coalesce(F.sum("t").over(down), F.lit(0)).alias("later_tokens"),
            F.sum("d").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("all_documents"),
            F.sum("t").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("all_tokens"),
        )
    )
    inside = Window.partitionBy("bucket").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.join(buckets, "bucket")
        .select(
            "length", "documents", "all_documents", "all_tokens",
            (F.col("later_documents") + F.coalesce(F.sum("documents").over(inside), F.lit(0))).alias("documents_over"),
            (F.col("later_tokens") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))).alias("tokens_over"),
        )
        .select(
            "length", "documents",
            (F.col("all_documents") - F.col("documents_over")).alias("documents_within"),
            (F.col("all_tokens") - F.col("tokens_over")).alias("tokens_within"),
            "documents_over",
            (F.col("all_tokens") - F.col("tokens_over") + F.col("length") * F.col("documents_over")).alias("truncated_tokens"),
            (1 - F.col("documents_over") / F.col("all_documents")).alias("share_within"),
        )
    )


def token_length_histogram(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """The length histogram of all documents under a vocabulary file."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return length_histogram(encoded_lengths(read_table(spark, data_dir, "documents"), tokenizer_file))
