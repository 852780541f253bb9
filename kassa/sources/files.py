"""Text files as numbered lines.

Export files mostly cover one account and one month. Such a file is read whole (one row)
and split with ``posexplode``, so a line's number comes from its place in its own file and
nothing is shuffled. A file larger than ``WHOLE_FILE_BYTES`` is read in blocks by several
tasks; the number of lines in each block, counted first, tells where the next one starts.

Opening and listing millions of small files takes far longer than reading them. They can
be delivered in packs instead: Parquet files with one row, path and text, for every file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# What a pack holds of each file: its path below the folder of packs, and its whole text.
PACKED = "path string, value string"


def relative_name(path: Column, root: str) -> Column:
    """``path`` (a URI from ``_metadata.file_path``) relative to the directory ``root``."""
    bare = root.rstrip("/")
    for prefix in ("file://", "file:"):
        if bare.startswith(prefix):
            bare = bare[len(prefix):]
            break
    bare = "/" + bare.lstrip("/")
    # Drop the scheme and authority, then the root directory.
    local = F.regexp_replace(path, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    local = F.regexp_replace(local, r"^/+", "/")
    return F.when(local.startswith(bare + "/"), F.substring(local, len(bare) + 2, 1 << 30)).otherwise(local)


def split_lines(text: Column) -> Column:
    """The lines of a whole file: split at LF or CRLF; a final line end adds no empty line.

    The text is split once, at a plain character: a pattern takes several times as long.
    """
    plain = F.replace(text, F.lit("\r\n"), F.lit("\n"))
    ended = F.when(text.endswith("\n"), plain.substr(F.lit(1), F.length(plain) - 1)).otherwise(plain)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(ended, "\n"))


def lines_of_files(whole_files: DataFrame, root: str, encoding: str = "UTF-8") -> DataFrame:
    """(file_name, line_no, line) from a whole-text file DataFrame (``value`` plus ``_metadata``, or ``path`` in packs).

    Files in a single-byte legacy encoding are decoded from their bytes
    (``encoding='ISO-8859-1'`` keeps umlauts intact).
    """
    value = F.col("value")
    text = value if encoding.upper() in ("UTF-8", "UTF8") else F.decode(value.cast("binary"), encoding)
    name = F.col("path") if "path" in whole_files.columns else relative_name(F.col("_metadata.file_path"), root)
    exploded = whole_files.select(
        name.alias("file_name"),
        F.posexplode(split_lines(text)).alias("__pos", "line"),
    )
    return exploded.select("file_name", (F.col("__pos") + 1).cast("int").alias("line_no"), "line")


# Larger files are read in blocks.
WHOLE_FILE_BYTES = 64 * 1024 * 1024


def _lines_of_blocks(rows: DataFrame, root: str, encoding: str) -> DataFrame:
    """(file_name, line_no, line) from rows of single lines (``value`` plus ``_metadata``).

    The lines of a block follow one another in one task, so their running ids have no gaps.
    """
    value = F.col("value") if encoding.upper() in ("UTF-8", "UTF8") else F.decode(F.col("value").cast("binary"), encoding)
    lines = rows.select(
        relative_name(F.col("_metadata.file_path"), root).alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.regexp_replace(value, r"\r$", "").alias("line"))
    order = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "file_name", "block", (F.coalesce(F.sum("n").over(order), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(blocks, ["file_name", "block"]).select(
        "file_name", (F.col("row") + F.col("shift")).cast("int").alias("line_no"), "line")


def numbered_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    root: str,
    encoding: str = "UTF-8",
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    packed: bool = False,
) -> DataFrame:
    """Every line of the text files under ``paths``, or in the packs there, as (file_name, line_no, line).

    ``file_name`` is relative to ``root``; ``line_no`` counts from 1 in each file.
    """
    where = paths if isinstance(paths, str) else list(paths)
    reader = spark.read.option("recursiveFileLookup", "true")
    if packed:
        return lines_of_files(reader.schema(PACKED).parquet(*([where] if isinstance(where, str) else where)), root)
    size = F.col("_metadata.file_size")
    whole = reader.text(where, wholetext=True).where(size <= whole_file_bytes).select("value", "_metadata")
    lines = lines_of_files(whole, root, encoding)
    large = reader.text(where, lineSep="\n").where(size > whole_file_bytes).select("value", "_metadata")
    return lines.unionByName(_lines_of_blocks(large, root, encoding))
