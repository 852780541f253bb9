"""Reading input tables and cutting lineage through shared storage."""

from __future__ import annotations

import gc
import posixpath
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from kassa.session import ensure_checkpoint_dir

T = TypeVar("T")

_held: dict[str, object] = {}


def only(name: str, make: Callable[[], T]) -> T:
    """What a Python worker remembers from task to task under ``name``.

    Workers live on from one stage to the next, so the memory of another kind of work is
    given up first: a worker never holds more than one.
    """
    if name not in _held:
        _held.clear()
        gc.collect()
        _held[name] = make()
    return _held[name]


#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_array(text: str) -> str:
    """SQL for the words of the non-null SQL expression ``text``, in order.

    Plain replacements and a split at one character are several times faster
    than matching a pattern.
    """
    for space in ("\\t", "\\n", "\\u000B", "\\u000C", "\\r"):
        text = f"replace({text}, '{space}', ' ')"
    return f"array_remove(split({text}, ' '), '')"


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as ``df`` has such a column."""
    while name in df.columns:
        name = f"_{name}"
    return name


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name on the storage that driver and executors share."""
    return posixpath.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet on shared storage and read back.

    Later steps read only the columns they need, and a lost executor costs a
    read instead of the work that led to the table.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
