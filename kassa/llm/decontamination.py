"""Benchmark decontamination by spaced-seed hashing.

A seed is a mask over a few consecutive words: it hashes some of them and ignores
the rest, so a hit survives substitutions at the ignored places. Benchmark items and
documents are hashed at every place with every mask.

An overlap is found in either of two ways. The equal words under hits are counted
together as long as document and item are shifted about alike, so words put in or left
out do not matter; a dozen of them are a quotation, or half of a shorter item. And the
stretch between hits of one shift is compared word by word with a margin on both sides,
which finds altered passages and those that the end of a text cuts short.

Words are runs without ASCII white space, in lower case. Null and empty texts, and
items shorter than a mask, match nothing. Rows that repeat both id and text are one
document; extra columns are ignored by the search and pass through the filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.frames import read_table, stored, word_array

MASKS = ("11011011", "10111101")
MARGIN = 8              # words compared before and after the hits of an overlap
LEAST_AGREEMENT = 0.75  # share of compared words that must be equal
LEAST_WORDS = 8         # equal words an overlap needs
QUOTED_WORDS = 12       # equal words that are a quotation, whatever surrounds them
SLIP = 8                # words put in or left out between parts of one quotation
BROADCAST_SEEDS = 500_000  # seeds of a benchmark sent to every executor; more are shuffled

_SPAN = len(MASKS[0])


def _seed(mask: int) -> str:
    """SQL hash of the words at place ``i`` that the mask looks at."""
    places = (k for k, used in enumerate(MASKS[mask]) if used == "1")
    return f"xxhash64({mask}, {', '.join(f'get(hashes, i + {k})' for k in places)})"


def _seeds(texts: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep``, and place and hash of every seed of a table with ``text``.

    It is exploded with ``posexplode_outer``: to a plain explode Spark adds a filter
    on the array, and would compute every array twice.
    """
    every = ", ".join(_seed(m) for m in range(len(MASKS)))
    seeds = f"flatten(transform(sequence(0, size(hashes) - {_SPAN}), i -> array({every})))"
    return (
        texts.selectExpr(*keep, f"transform({word_array('lower(text)')}, w -> xxhash64(w)) AS hashes")
        .selectExpr(*keep, f"posexplode_outer(CASE WHEN size(hashes) >= {_SPAN} THEN {seeds} END) AS (n, seed)")
        .selectExpr(*keep, f"n div {len(MASKS)} AS at", "seed")
    )


def overlaps(
    docs: DataFrame, benchmark: DataFrame,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item that share a passage, with the best overlap.

    Columns: ``id`` and ``digest`` of the document, ``item``, the first compared
    word of either, and how many words were compared and equal.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    items = benchmark.select(F.col(f"`{item_col}`").alias("item"), F.col(f"`{item_text_col}`").alias("text")).distinct()
    seeds = stored(_seeds(items, "item").where("seed IS NOT NULL").withColumnRenamed("at", "item_at"), "benchmark-seeds")
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    spans = (
        _seeds(docs.withColumn("digest", F.xxhash64("text")), "id", "digest").join(seeds, "seed")
        .groupBy("id", "digest", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("item_at").alias("hits"))
    )
    spans = stored(spans, "seed-hits").withColumnsRenamed({"id": "of", "item": "of_item"})
    compared = (
        docs.join(spans, F.col("id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("digest")))
        .join(items.select("item", F.expr(word_array("lower(text)")).alias("item_words")), F.col("item").eqNullSafe(F.col("of_item")))
        .withColumn("words", F.expr(word_array("lower(text)")))
        .selectExpr(
            "id", "digest", "item", "shift", "words", "item_words",
            f"array_distinct(flatten(transform(hits, h -> sequence(h, h + {_SPAN - 1})))) AS under",
            f"greatest(0, -shift, array_min(hits) - {MARGIN}) AS item_start",
            f"least(size(item_words), size(words) - shift, array_max(hits) + {_SPAN + MARGIN}) AS item_end",
        )
        .selectExpr(
            "id", "digest", "item", "shift", "size(item_words) AS item_size", "under", "item_start", "item_end - item_start AS compared",
            "filter(under, k -> get(words, k + shift) = get(item_words, k)) AS quoted",
            "size(filter(sequence(item_start, item_end - 1), k -> get(words, k + shift) = get(item_words, k))) AS equal",
        )
    )
    compared = stored(compared, "compared-passages")
    found = _quotations(compared).union(
        compared.where(f"equal >= {LEAST_WORDS} AND equal >= {LEAST_AGREEMENT} * compared")
        .selectExpr("id", "digest", "item", "equal", "compared", "item_start + shift AS doc_start", "item_start"))
    best = F.max(F.struct("equal", "compared", "doc_start", "item_start")).alias("best")
    return found.groupBy("id", "digest", "item").agg(best).select("id", "digest", "item", "best.*")


def _quotations(compared: DataFrame) -> DataFrame:
    """Overlaps with enough equal words under hits, whose shifts differ by a few words.

    Shifts are dealt into two rows of ranges that lie half a range apart, so any two
    shifts that differ by ``SLIP`` at most have a range in common.
    """
    ranges = f"array(struct(0, floor(shift / {2 * SLIP})), struct(1, floor((shift + {SLIP}) / {2 * SLIP})))"
    together = "size(array_distinct(flatten(collect_list({}))))"
    return (
        compared.withColumn("range", F.explode(F.expr(ranges)))
        .groupBy("id", "digest", "item", "item_size", "range")
        .agg(F.expr(together.format("quoted")).alias("equal"), F.expr(together.format("under")).alias("compared"),
             F.min(F.expr("array_min(under) + shift")).alias("doc_start"), F.min(F.array_min("under")).alias("item_start"))
        .where(f"equal >= greatest({LEAST_WORDS}, least({QUOTED_WORDS}, item_size / 2))")
        .select("id", "digest", "item", "equal", "compared", "doc_start", "item_start")
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark."""
    found = overlaps(docs, benchmark, id_col, text_col).select(F.col("id").alias("of"), "digest").distinct()
    same = docs[id_col].eqNullSafe(found["of"]) & (F.xxhash64(docs[text_col]) == found["digest"])
    return docs.join(found, same, "left_anti")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and the overlap."""
    found = overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "doc_start", "item_start",
        F.col("compared").alias("n_compared"), F.col("equal").alias("n_equal"),
    )
