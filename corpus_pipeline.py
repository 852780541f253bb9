"""Corpus pipeline: from raw documents to token files, in five stages.

Each stage is a function of (spark, docs, data_dir) and works on all rows that the
stage before it kept. ``run`` writes every result as Parquet on shared storage and
reads it again, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.decontamination import without_benchmark_passages
from kassa.llm.frames import read_table, stored, unused_name
from kassa.llm.mixing import repeated_documents
from kassa.llm.near_dedup import without_near_duplicates
from kassa.llm.token_files import write_and_read
from kassa.llm.toxicity import learn, scored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = learn(docs, read_table(spark, data_dir, "labels"))
    score = unused_name(docs, "toxicity")
    return scored(docs, model, name=score).where(F.col(score) < 0.5).select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out until every source has its share of words."""
    return repeated_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place, length and checksum of every document in the token files."""
    return write_and_read(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
