"""Vectors as short codes: one codebook entry for each of a few consecutive parts.

Components become integers, so every sum and distance is exact and does not depend
on how the rows are dealt. The codebooks are fitted by rounds of assigning every part
to its nearest entry and moving each entry to the mean of its parts.

Nearest entries are found through a dictionary for each component: the squared
differences of every distinct integer to all entries are tabulated once per batch of
rows, so the distances of a part are rows of these tables, looked up and added.

A vector that is null, incomplete or not finite has no code, nor has one shorter than
the longest. Components beyond ``LARGEST`` count as that. A number of components that
the parts do not divide is filled up with zeros. Repeated rows are coded alike, and an
empty table gives no codes. Null labels form a group of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.frames import read_table, stored
from kassa.llm.vectors import usable_vectors

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 1 << 17   # keeps the squared distances of vectors within 64 bits
BLOCK = 512         # rows whose distances to all entries stay in a core's cache


def whole_components(rows: DataFrame, vector_col: str, parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """``rows`` with usable vectors, their components scaled and rounded down in ``components``."""
    usable, size = usable_vectors(rows, vector_col)
    limited = lambda x: F.greatest(F.least(x.cast("double"), F.lit(float(LARGEST))), F.lit(-float(LARGEST)))
    whole = F.transform(F.col(f"`{vector_col}`"), lambda x: F.floor(limited(x) * scale).cast("long"))
    filling = F.array_repeat(F.lit(0).cast("long"), -size % parts)
    return usable.withColumn("components", F.concat(whole, filling))


def first_codebooks(whole: DataFrame, id_col: str, parts: int = PARTS, entries: int = ENTRIES) -> np.ndarray:
    """The vectors of the ``entries`` least ids, as (part, entry, component); of rows that share an id the least."""
    rows = whole.groupBy(id_col).agg(F.min("components").alias("components")).orderBy(F.col(id_col).asc_nulls_last()).limit(entries)
    vectors = np.array([r.components for r in rows.collect()], dtype=np.int64)
    return vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2) if len(vectors) else np.zeros((parts, 0, 0), dtype=np.int64)


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of every part of every vector; the lower entry wins ties."""
    parts, entries, width = codebooks.shape
    reach = int(max(np.abs(vectors).max(), np.abs(codebooks).max())) * 2
    exact = np.int32 if reach * reach * width < 1 << 31 else np.int64
    codes = np.empty((len(vectors), parts), dtype=np.int64)
    errors = np.empty((len(vectors), parts), dtype=np.int64)
    for part in range(parts):
        tables, places = [], []
        for at in range(width):
            values, place = np.unique(vectors[:, part * width + at], return_inverse=True)
            tables.append(((values[:, None] - codebooks[part, :, at]) ** 2).astype(exact))
            places.append(place)
        for start in range(0, len(vectors), BLOCK):
            block = slice(start, start + BLOCK)
            distance = tables[0][places[0][block]]
            for table, place in zip(tables[1:], places[1:]):
                distance += table[place[block]]
            codes[block, part] = best = distance.argmin(axis=1)
            errors[block, part] = distance[np.arange(len(best)), best]
    return codes, errors


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def moved(whole: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: entries at the mean of their parts, rounded down."""
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(codebooks.shape, dtype=np.int64)
        count = np.zeros((parts, entries), dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column(0))
            codes, _ = nearest_entries(vectors, codebooks)
            for part in range(parts):
                count[part] += np.bincount(codes[:, part], minlength=entries)
                for at in range(width):
                    # Whole numbers below 2**53 stay exact as floating-point weights.
                    total[part, :, at] += np.bincount(codes[:, part], vectors[:, part * width + at], entries).astype(np.int64)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "n", "total"])

    found = (
        whole.select("components").mapInArrow(sums, "part long, entry long, n long, total array<long>")
        .groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[k]) for k in range(width)]).alias("total"))
    )
    after = codebooks.copy()
    for row in found.collect():  # one row for each entry in use
        after[row.part, row.entry] = np.array(row.total, dtype=np.int64) // row.n
    return after


def coded(whole: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``whole`` with each vector's ``code`` (two hex digits a part) and ``error`` instead of its components."""
    kept = [c for c in whole.columns if c not in ("components", "code", "error")]
    schema = whole.select(*(F.col(f"`{c}`") for c in kept)).schema.add("code", "string").add("error", "long")
    digits = np.array([f"{k:02x}" for k in range(codebooks.shape[1])])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, errors = nearest_entries(_matrix(batch.column(len(kept))), codebooks)
            texts = ["".join(row) for row in digits[codes]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(errors.sum(axis=1))], [*kept, "code", "error"])

    return whole.select(*(F.col(f"`{c}`") for c in kept), "components").mapInArrow(code, schema)


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, as decimals joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def compressed(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Every usable vector's code and error next to its row's other columns, and the codebooks."""
    if not 0 < entries <= 256:
        raise ValueError("a part's code has two hex digits, so codebooks have 1 to 256 entries")
    whole = stored(whole_components(rows, vector_col, parts).drop(vector_col), "vector-components")
    codebooks = first_codebooks(whole, id_col, parts, entries)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = moved(whole, codebooks)
    return coded(whole, codebooks), codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of all vectors of its label."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    codes, codebooks = compressed(rows)
    codes = stored(codes, "vector-codes")
    totals = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(totals, codes["label"].eqNullSafe(totals["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
