"""Categorised CSV exports: read the files, or take the same lines from a table, and load them.

An export file has a header and ten text fields per line; the account it
belongs to is part of its path, ``<source>/<account_id>/<YYYY-MM>_<n>.csv``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa import schemas
from kassa.functions.amounts import normalize_amount
from kassa.operators.layout import unique_rows
from kassa.sources.files import numbered_lines

# Written for NULL by no exporter: with it as the CSV null marker an unquoted
# empty field reads as NULL and a quoted empty field ("") as the empty string.
NULL_MARKER = "\u0000"

# A line of an export file.
LINE_KEY = ["file_name", "line_no"]

# Account id = the directory that holds the export file.
ACCOUNT_IN_PATH = r"([^/]+)/[^/]+$"


def csv_options(sep: str = ",") -> dict[str, str]:
    """Parser options of an export dialect: quoted fields, doubled quotes inside."""
    return {"sep": sep, "quote": '"', "escape": '"', "nullValue": NULL_MARKER, "mode": "PERMISSIVE"}


def fields_by_header(
    lines: DataFrame, file_key: str = "file_name", names: Sequence[str] = schemas.EXPORT_FIELDS, sep: str = ","
) -> DataFrame:
    """The columns of ``lines`` but ``line``, and every data line's fields under their headers' names.

    Line 1 of each file is its header. A column takes the field below exactly its name, wherever
    that stands; it is NULL in files that lack it, and fields under other headers are dropped.
    The headers, one small row for each file, are joined to the lines, so a large file's lines
    may lie in any number of tasks.
    """
    first = lines.where("line_no = 1").groupBy(file_key).agg(F.min("line").alias("line"))
    # No file has more fields than its header has separators, and one.
    width = first.agg(F.max(F.size(F.split("line", re.escape(sep))))).first()[0] or 1
    headers = _with_fields(first, width, sep).select(
        file_key, F.array(*[F.array_position("__fields", n).cast("int") for n in names]).alias("__places"))
    kept = [c for c in lines.columns if c != "line"]
    placed = _with_fields(lines.where("line_no > 1"), width, sep).join(headers, file_key, "left")
    at = lambda k: F.col("__places")[k] - 1
    return placed.select(*kept, *[F.when(at(k) >= 0, F.get("__fields", at(k))).alias(n) for k, n in enumerate(names)])


def _with_fields(lines: DataFrame, width: int, sep: str) -> DataFrame:
    """``lines`` with the first ``width`` fields of ``line`` in its place, as the array ``__fields``."""
    kept = [c for c in lines.columns if c != "line"]
    places = [f"__field_{k}" for k in range(width)]
    parsed = F.from_csv(F.col("line"), ", ".join(f"{p} string" for p in places), csv_options(sep))
    # Taken from the struct directly, each field would parse the whole line again.
    return lines.select(*kept, F.inline(F.array(parsed))).select(*kept, F.array(*places).alias("__fields"))


def parse_export_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Export rows from numbered file lines (file_name, line_no, line).

    Line 1 is the header that names the fields, and blank lines hold no booking; every
    other line becomes one row of ten text fields, never re-typed. The account id is the
    folder that holds the file.
    """
    account = F.nullif(F.regexp_extract(F.col("file_name"), ACCOUNT_IN_PATH, 1), F.lit(""))
    rows = fields_by_header(lines.where("line_no = 1 OR line <> ''"), sep=sep)
    return rows.select(
        "file_name", "line_no", account.cast("long").alias("account_id"), *schemas.EXPORT_FIELDS)


def load_versions(lines: DataFrame) -> DataFrame:
    """Rows of export files kept as text lines under a ``version_id``, by each file's own header.

    Lines repeated under one number count once, and an empty field is NULL, quoted or not.
    """
    rows = fields_by_header(unique_rows(lines.select("version_id", "line_no", "line"), ["version_id", "line_no"]), "version_id")
    empty = [F.nullif(F.col(c), F.lit("")).alias(c) for c in schemas.EXPORT_FIELDS]
    return with_normalized_amount(rows.select("version_id", "line_no", *empty))


def read_categorised_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    root: str,
    sep: str = ",",
    encoding: str = "UTF-8",
    packed: bool = False,
) -> DataFrame:
    """Read categorised export files into all-text rows with file name and line number.

    Every field stays text exactly as written: the schema is declared, never
    inferred, so ``1.200`` stays ``1.200``. A quoted field holding the delimiter
    or doubled quotes stays one field; an unquoted empty field is NULL and a
    quoted one (``""``) the empty string. One row per data line read, so a file
    present twice under ``paths`` yields its lines twice. With ``packed`` the files
    lie in packs (see ``sources.files``).
    """
    return parse_export_lines(numbered_lines(spark, paths, root, encoding, packed=packed), sep)


def unique_lines(lines: DataFrame) -> DataFrame:
    """Each (file_name, line_no) once: a file delivered twice holds the same lines twice.

    Copies are identical line for line, so a hash ``distinct`` keeps exactly one
    row per line.
    """
    return unique_rows(lines)


def with_normalized_amount(lines: DataFrame, thousands: str = ".", decimal: str = ",") -> DataFrame:
    """Add ``normalized_amount``: ``-1.234,56`` -> ``-1234.56`` (see ``normalize_amount``)."""
    return lines.withColumn("normalized_amount", normalize_amount("amount", thousands, decimal))


def load_categorised(lines: DataFrame, delivered: DataFrame | None = None) -> DataFrame:
    """The raw table of the categorised source.

    Keeps the lines of ``delivered`` files (one ``file_name`` column) when given,
    each (file_name, line_no) once, all thirteen columns as text, plus
    ``normalized_amount``.
    """
    if delivered is not None:
        lines = lines.join(delivered, "file_name", "left_semi")
    raw = with_normalized_amount(unique_lines(lines))
    return raw.select(*[f.name for f in schemas.RAW_TOMORROW.fields])
