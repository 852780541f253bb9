"""Near-duplicate classes of texts by ProbMinHash, banding and verification.

Texts whose weighted five-word shingles have a probability Jaccard index of 0.8 or
more are linked, and linked texts form a class. Exact copies are put together first
and take part as one text. Texts that agree in a band of their signatures share a
bucket. All texts of a bucket are verified against its least one, which settles most of
them. Those that stay outside the bucket's largest class are then compared with all
others of the bucket, in blocks of bounded size, so no link within a bucket is lost.

Empty and null texts are copies of each other. A class is named by its least document
id. Rows without an id are in no class. Rows that share an id are one document and
so in one class; other columns are ignored. An empty table has no classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.components import components
from kassa.llm.frames import read_table, stored
from kassa.llm.prob_minhash import band_keys, shingles, similarity, similarity_bounds

LEAST_SIMILARITY = 0.8
BLOCK_CHARS = 2_000_000
BLOCK_TEXTS = 1_000


def _blocks(column: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts of about ``BLOCK_CHARS`` characters, with the place of the first."""
    block: list[str | None] = []
    size, start = 0, 0
    for at, value in enumerate(column):
        block.append(value.as_py())
        size += len(block[-1] or "")
        if size > BLOCK_CHARS:
            yield start, block
            block, size, start = [], 0, at + 1
    if block:
        yield start, block


def _with_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in _blocks(batch.column(3)):
            distinct = {t: k for k, t in enumerate(dict.fromkeys(texts))}
            keys, any_word = band_keys(list(distinct))
            own = [keys[distinct[t]] if any_word[distinct[t]] else keys[0, :0] for t in texts]
            rows = batch.slice(start, len(texts))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:3], pa.array(own, pa.list_(pa.int64()))], ["id", "digest", "check", "bands"])


def _verified(least: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _blocks(batch.column(3)):
                pivots = batch.column(2).slice(start, len(texts)).to_pylist()
                number = {t: k for k, t in enumerate(dict.fromkeys([*texts, *pivots]))}
                owner, hashes, count = shingles(list(number))
                edge = np.searchsorted(owner, np.arange(len(number) + 1))
                part = lambda t: (slice(edge[number[t]], edge[number[t] + 1]))
                alike = [
                    similarity(hashes[part(a)], count[part(a)], hashes[part(b)], count[part(b)]) >= least
                    for a, b in zip(pivots, texts)
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).slice(start, len(texts)).filter(pa.array(alike)) for k in (0, 1)], ["a", "b"])

    return verify


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_similarity: float = LEAST_SIMILARITY
) -> DataFrame:
    """(id, class_id) for every row of ``docs`` that has an id."""
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")).where("id IS NOT NULL")
    signed = stored(
        texts.select("id", F.xxhash64("text").alias("digest"), F.xxhash64(F.lit(1), "text").alias("check"), "text")
        .mapInArrow(_with_bands, "id long, digest long, check long, bands array<long>"),
        "signatures",
    )
    # The least id of equal texts stands for all of them from here on.
    nodes = signed.groupBy("digest", "check").agg(F.min("id").alias("node"))
    copies = signed.select("id", "digest", "check").join(nodes, ["digest", "check"]).select("id", "node").distinct()
    copies = stored(copies, "copies")
    members = signed.select("id", F.explode("bands").alias("bucket")).join(
        copies.where("id = node").select("id"), "id", "left_semi").select(F.col("id").alias("node"), "bucket").distinct()
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    buckets = stored(members.join(shared, "bucket"), "buckets")
    candidates = buckets.select(F.col("node").alias("id")).distinct()
    compared = stored(texts.join(candidates, "id", "left_semi").dropDuplicates(["id"])
                      .withColumn("chars", F.length("text")), "candidate-texts")

    links = stored(_links_to_least(buckets, compared, least_similarity), "near-links")
    further = stored(_links_of_outsiders(buckets, links, compared, least_similarity), "further-links")
    same_id = copies.select(F.col("id").alias("a"), F.col("node").alias("b"))
    classes = components(links.union(further).union(same_id))
    return copies.select("id").distinct().join(classes.withColumnRenamed("node", "id"), "id", "left").select(
        "id", F.coalesce("label", "id").alias("class_id"))


def _links_to_least(buckets: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Verified links (a, b) of each bucket's least text ``a``, which groups of copies mostly have in common."""
    pivots = buckets.groupBy("bucket").agg(F.min("node").alias("a"))
    pairs = buckets.join(pivots, "bucket").where("a <> node").select("a", F.col("node").alias("b")).distinct()
    return (
        pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_verified(least), "a long, b long")
    )


def _links_of_outsiders(buckets: DataFrame, links: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between texts outside a bucket's largest class and any others of the bucket.

    A bucket is dealt into blocks by a hash, and each two blocks meet in a group of their own.
    """
    labels = links.union(links.select("a", "a")).groupBy(F.col("b").alias("node")).agg(F.min("a").alias("label"))
    sized = buckets.join(texts.select(F.col("id").alias("node"), "chars"), "node").join(labels, "node", "left").select(
        "bucket", "node", "chars", F.coalesce("label", "node").alias("label"))
    unsettled = (
        sized.groupBy("bucket", "label").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"))
        .groupBy("bucket").agg(
            F.max(F.struct("n", "label")).alias("main"), F.count("*").alias("classes"),
            F.ceil(F.greatest(F.sum("n") / BLOCK_TEXTS, F.sum("chars") / BLOCK_CHARS)).cast("int").alias("blocks"))
        # The least text of a bucket has met all others, so two texts are settled.
        .where("classes > 1 AND (classes > 2 OR main.n > 1)").select("bucket", "main.label", "blocks")
        .withColumnRenamed("label", "largest")
    )
    dealt = sized.join(unsettled, "bucket").select(
        "bucket", "node", "label", (F.col("label") != F.col("largest")).alias("outside"),
        F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return (
        dealt.join(texts.select(F.col("id").alias("node"), "text"), "node")
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .groupBy("bucket", "low", "high").applyInArrow(_compared(least), "a long, b long")
        .distinct()
    )


def _compared(least: float):
    def compare(group: pa.Table) -> pa.Table:
        node, label, outside, block = (group[c].to_numpy() for c in ("node", "label", "outside", "block"))
        label = label.copy()
        owner, hashes, count = shingles(group["text"].to_pylist())
        edge = np.searchsorted(owner, np.arange(len(node) + 1))
        part = lambda k: slice(edge[k], edge[k + 1])
        asks = np.flatnonzero(outside)
        bound = similarity_bounds(owner, hashes, count, len(node), asks)
        possible = (bound >= least - 1e-4) & (label[asks, None] != label)
        if group["low"][0] != group["high"][0]:
            possible &= block[asks, None] != block
        found = []
        for at in np.flatnonzero(possible.any(axis=1)):
            a, others = asks[at], np.flatnonzero(possible[at])
            others = others[np.argsort(-bound[at, others])]
            # One link joins two classes, so further ones between them are not looked for.
            while len(others := others[label[others] != label[a]]):
                b, others = others[0], others[1:]
                if similarity(hashes[part(a)], count[part(a)], hashes[part(b)], count[part(b)]) >= least:
                    found.append((node[a], node[b]))
                    label[label == label[b]] = label[a]
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return compare


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class: the one with the least id.

    Rows without an id are kept; of rows that share an id one is.
    """
    later = near_duplicate_classes(docs, id_col, text_col).where("id <> class_id").select(F.col("id").alias("of"))
    rows = docs.join(later, docs[id_col] == later["of"], "left_anti")
    with_id = rows.where(F.col(f"`{id_col}`").isNotNull()).dropDuplicates([id_col])
    return with_id.unionByName(rows.where(F.col(f"`{id_col}`").isNull()))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every document, and whether it is the one that stays."""
    classes = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.select(F.col("id").alias("doc_id"), "class_id", (F.col("id") == F.col("class_id")).alias("kept"))
