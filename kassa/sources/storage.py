"""Stored tables as a series of complete versions.

A table is a folder with two kinds of content: ``data`` holds what each load wrote, and
``versions`` one small file per version that lists the loads it consists of. A version
exists once its file does, and files of data are never changed. So a load that stops
half-way changes nothing, and whoever opened a version keeps reading it while newer
ones appear. The catalog's ``namespace.table`` is a view of the newest version.

The last ``KEPT_VERSIONS`` versions that a process made stay; it removes its older ones
with the data that no version lists any more. Other processes' versions are left alone.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from kassa.session import ensure_checkpoint_dir, table_path

KEPT_VERSIONS = 10


@dataclass(frozen=True)
class Version:
    """One state of a table: the loads it consists of, and notes of whoever wrote it."""

    number: int
    parts: list[dict]
    notes: dict = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        return [part["folder"] for part in self.parts]


# Versions this process made, by table folder, oldest first.
_made: dict[str, list[int]] = {}


class _Files:
    """The few file operations a table's versions need, on any storage Spark can write."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self, folder: str) -> list[str]:
        where = self._path(folder)
        return [s.getPath().getName() for s in self._files.listStatus(where)] if self._files.exists(where) else []

    def read(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_new(self, path: str, text: str) -> None:
        """Write a file that appears complete or not at all."""
        draft = self._path(posixpath.join(posixpath.dirname(path), f"_{uuid.uuid4().hex}"))
        stream = self._files.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        if self._files.exists(self._path(path)) or not self._files.rename(draft, self._path(path)):
            raise OSError(f"{path} was written by another process meanwhile")

    def remove(self, path: str) -> None:
        self._files.delete(self._path(path), True)


def _version_file(path: str, number: int) -> str:
    return posixpath.join(path, "versions", f"{number:08d}.json")


def _numbers(files: _Files, path: str) -> list[int]:
    names = files.names(posixpath.join(path, "versions"))
    return sorted(int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit())


def _read_version(files: _Files, path: str, number: int) -> Version:
    return Version(number, **json.loads(files.read(_version_file(path, number))))


def newest_version(spark: SparkSession, path: str) -> Version | None:
    """The newest version of the table at ``path``; None before its first load."""
    files = _Files(spark, path)
    numbers = _numbers(files, path)
    return _read_version(files, path, numbers[-1]) if numbers else None


def write_part(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write rows into a data folder of their own; they belong to no version yet."""
    folder = posixpath.join(path, "data", uuid.uuid4().hex)
    df.write.partitionBy(*partition_by).parquet(folder)
    return folder


def publish(spark: SparkSession, path: str, parts: Sequence[dict], notes: dict | None = None) -> Version:
    """Make ``parts`` (each with its ``folder``) the newest version of the table at ``path``."""
    files = _Files(spark, path)
    version = Version((_numbers(files, path) or [0])[-1] + 1, list(parts), notes or {})
    files.write_new(_version_file(path, version.number), json.dumps({"parts": version.parts, "notes": version.notes}))
    own = _made.setdefault(path, [])
    own.append(version.number)
    if len(own) > KEPT_VERSIONS:
        _remove_version(files, path, own.pop(0))
    return version


def _remove_version(files: _Files, path: str, number: int) -> None:
    """Remove a version of this process, and the data that only it lists."""
    gone = _read_version(files, path, number)
    files.remove(_version_file(path, number))
    listed = {f for n in _numbers(files, path) for f in _read_version(files, path, n).folders}
    for folder in set(gone.folders) - listed:
        files.remove(folder)


@contextmanager
def set_aside(df: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """``df`` written once to the checkpoint folder, for work that reads it several times.

    It is read back by ``spark``, by default the session that ``df`` belongs to.
    """
    spark = spark or df.sparkSession
    folder = posixpath.join(ensure_checkpoint_dir(spark), f"rows-{uuid.uuid4().hex}")
    df.write.parquet(folder)
    try:
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        _Files(spark, folder).remove(folder)


def read_version(spark: SparkSession, version: Version) -> DataFrame:
    return spark.read.parquet(*version.folders)


def publish_in_catalog(spark: SparkSession, namespace: str, table: str, query: str) -> None:
    """Let ``namespace.table`` show the rows of ``query``.

    A table of that name is replaced only if the catalog merely refers to its files.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    if spark.catalog.tableExists(f"{namespace}.{table}"):
        kind = spark.catalog.getTable(f"{namespace}.{table}").tableType
        if kind not in ("VIEW", "EXTERNAL"):
            raise ValueError(f"{namespace}.{table} is a managed table; not replacing it")
        if kind == "EXTERNAL":
            spark.sql(f"DROP TABLE `{namespace}`.`{table}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{table}` AS {query}")


def _publish(spark: SparkSession, namespace: str, table: str, path: str, parts: list[dict], notes: dict | None, register: bool) -> Version:
    version = publish(spark, path, parts, notes)
    if register:
        names = ",".join(posixpath.basename(folder) for folder in version.folders)
        files = posixpath.join(path, "data", names if len(version.parts) == 1 else f"{{{names}}}")
        publish_in_catalog(spark, namespace, table, f"SELECT * FROM parquet.`{files}`")
    return version


def replace_table(
    df: DataFrame, namespace: str, table: str, root: str | None = None,
    partition_by: Sequence[str] = (), register: bool = True, notes: dict | None = None,
) -> DataFrame:
    """Make the rows of ``df`` the newest version of ``namespace.table`` and return them as stored."""
    spark = df.sparkSession
    path = table_path(spark, namespace, table, root)
    part = {"folder": write_part(df, path, partition_by)}
    return read_version(spark, _publish(spark, namespace, table, path, [part], notes, register))


def append_table(df: DataFrame, namespace: str, table: str, root: str | None = None, notes: dict | None = None) -> DataFrame:
    """Add the rows of ``df`` to the newest version of ``namespace.table``, which gives the next one."""
    spark = df.sparkSession
    path = table_path(spark, namespace, table, root)
    before = newest_version(spark, path)
    parts = [*(before.parts if before else []), {"folder": write_part(df, path)}]
    return read_version(spark, _publish(spark, namespace, table, path, parts, notes, True))


def read_stored(spark: SparkSession, namespace: str, table: str, root: str | None = None) -> DataFrame:
    """The newest version of a table, whether or not this session's catalog knows it."""
    version = newest_version(spark, table_path(spark, namespace, table, root))
    if version is None:
        raise ValueError(f"{namespace}.{table} has not been loaded yet")
    return read_version(spark, version)


def scan_table(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """Scan a stored table by its catalog name, ``namespace.table``."""
    return spark.table(f"`{namespace}`.`{table}`")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view that later steps and SQL can read by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
