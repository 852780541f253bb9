"""Line deduplication: later copies of repeated three-line passages are removed.

Every three consecutive lines form a window, overlapping its neighbours. Windows
are compared by hash over the whole corpus; in order of document id and place the
first occurrence stays, and the lines that later occurrences cover are removed.
Where a document repeats itself, lines that the first occurrence of a repeated window
covers stay. They do not stay if an earlier document has them in a repeated window,
so every removed line has an earlier copy that is kept.

Lines with white space only belong to no window and stay. A text of one or two
lines forms a single window, which only equals another such text. A null text
stays null. Rows that repeat both id and text are one document and are treated
alike; rows that share only the id are told apart by their text. Extra columns
pass through, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.frames import read_table

WINDOW_LINES = 3
_HAS_WORD = r"[^\x20\x09-\x0D]"


def _numbered(text: str):
    """The lines of ``text`` that hold a word, each with its number."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("i"), line.alias("line")))
    return F.filter(lines, lambda x: x["line"].rlike(_HAS_WORD))


def line_windows(docs: DataFrame) -> DataFrame:
    """One row per window of a table (id, text): document, first line's place, and hashes.

    ``explode_outer`` with a later filter, because Spark adds a filter on the array
    to a plain ``explode`` and would compute every array twice.
    """
    size = WINDOW_LINES
    forward = ", ".join(f"get(lines, w + {k}).line" for k in range(size))
    backward = ", ".join(f"get(lines, w + {k}).line" for k in reversed(range(size)))
    return (
        docs.select("id", F.xxhash64("text").alias("digest"), _numbered("text").alias("lines"))
        .select("id", "digest", F.expr(f"""explode_outer(CASE WHEN size(lines) > 0 THEN transform(
            sequence(0, greatest(0, size(lines) - {size})),
            w -> struct(w AS w, xxhash64({forward}) AS a, xxhash64({backward}) AS b)) END)""").alias("window"))
        .where("window IS NOT NULL")
        .select("id", "digest", "window.*")
    )


def removed_lines(docs: DataFrame) -> DataFrame:
    """Per document of (id, text): the numbers, among lines with a word, of those to remove."""
    windows = line_windows(docs)
    place = F.struct("id", "digest", "w")
    repeated = windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    cover = f"array_distinct(flatten(transform(%s, w -> sequence(w, w + {WINDOW_LINES - 1}))))"
    own = F.struct("id", "digest").eqNullSafe(F.struct("first.id", "first.digest"))
    first = place.eqNullSafe(F.col("first"))
    return (
        windows.join(repeated, ["a", "b"])
        .groupBy("id", "digest")
        .agg(F.collect_set(F.when(~own, F.col("w"))).alias("copied"),
             F.collect_set(F.when(own & ~first, F.col("w"))).alias("again"),
             F.collect_set(F.when(first, F.col("w"))).alias("kept"))
        .where("size(copied) + size(again) > 0")
        .select("id", "digest", F.expr(
            f"array_union({cover % 'copied'}, array_except({cover % 'again'}, {cover % 'kept'}))").alias("remove"))
    )


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with later copies of repeated passages cut from the text.

    Adds ``n_lines`` (lines with a word) and ``n_removed``.
    """
    packed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row"),
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"),
    )
    removed = removed_lines(packed.select("id", "text")).withColumnsRenamed({"id": "of", "digest": "of_digest"})
    joined = packed.join(
        removed,
        F.col("id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("of_digest")),
        "left",
    )
    numbers = F.transform(_numbered("text"), lambda x: x["i"])
    cut = """array_join(transform(
        array_except(sequence(0, size(split(text, '\\n')) - 1), transform(remove, r -> get(numbers, r))),
        i -> get(lines, i)), '\\n')"""
    own = [F.col(f"row.`{c}`") if c != text_col else F.col("cut").alias(text_col)
           for c in docs.columns if c not in ("n_lines", "n_removed")]
    return (
        joined.withColumns({"numbers": numbers, "lines": F.split("text", "\n")})
        .withColumn("cut", F.expr(f"CASE WHEN size(remove) > 0 THEN {cut} ELSE text END"))
        .select(
            *own,
            F.greatest(F.size("numbers"), F.lit(0)).cast("long").alias("n_lines"),
            F.expr("cast(coalesce(size(filter(remove, r -> r < size(numbers))), 0) AS bigint)").alias("n_removed"),
        )
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with later copies of repeated passages removed."""
    return without_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
