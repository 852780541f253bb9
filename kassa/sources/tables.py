"""Reading the stored tables a job starts from, always with a declared schema."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kassa import schemas

# Declared schema of each input table by name.
TABLE_SCHEMAS: dict[str, StructType] = {
    "bank_export": schemas.EXPORT_LINES,
    "statement_lines": schemas.STATEMENT_LINES,
    "export_deliveries": schemas.DELIVERIES,
    "category_rules": schemas.CATEGORY_RULES,
    "category_groups": schemas.CATEGORY_GROUPS,
    "account_rules": schemas.ACCOUNT_RULES,
    "export_versions": schemas.EXPORT_VERSIONS,
    "version_lines": schemas.VERSION_LINES,
}


def table_file(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; known tables get their declared schema,
    so a stored export column is never re-typed on the way in."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_file(data_dir, name))


class Tables:
    """The input tables of one data directory, read lazily by attribute."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_file(self.data_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
