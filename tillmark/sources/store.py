"""A job's output folder, holding named Parquet tables, JSON documents and models."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmark.concurrency import map_concurrently
from tillmark.errors import MissingOutputError
from tillmark.sources import filesystem
from tillmark.sources.literals import literal_table
from tillmark.sources.schemas import quoted
from tillmark.sources.scratch import create_scratch_folder

_VALID_NAME_PATTERN = re.compile(r"[A-Za-z][\w=]*")
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES_PER_TASK = 50


class Store:
    """Reads and writes named outputs in a folder. A write overwrites only the named output.

    An output is visible only after Spark has committed it, so partial writes are never read.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else create_scratch_folder(spark, "output")
        )

    def path(self, name: str) -> str:
        if not _VALID_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"{name!r} cannot name an output: use letters, digits and underscores"
            )
        return f"{self.folder}/{name}"

    def within(self, name: str) -> Store:
        """Return a store rooted at the named subfolder."""
        return Store(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        return filesystem.is_committed(self.spark, self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        df.write.option("partitionOverwriteMode", "static").parquet(
            self.path(name), "overwrite", partition_by
        )
        return self.read(name, df.schema)

    def write_unsorted(self, name: str, df: DataFrame, partition_by: str) -> DataFrame:
        """Like ``write``, but use concurrent file writers to avoid a per-task sort, which could spill.

        An existing session setting for the number of concurrent writers takes precedence.
        """
        if self.spark.conf.get(OPEN_FILES_SETTING, None) is not None:
            return self.write(name, df, partition_by)
        self.spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES_PER_TASK)
        try:
            return self.write(name, df, partition_by)
        finally:
            self.spark.conf.unset(OPEN_FILES_SETTING)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        return dict(
            zip(
                tables,
                map_concurrently(
                    self.spark, lambda name: self.write(name, tables[name]), tables
                ),
            )
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        self._require(name)
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*map(quoted, schema.names))
        )

    def write_document(self, name: str, document: Mapping, schema: StructType) -> None:
        """Write one nested record as a JSON document."""
        df = literal_table(
            self.spark, [[document[field] for field in schema.names]], schema
        )
        df.coalesce(1).write.json(self.path(name), "overwrite", ignoreNullFields=False)

    def document_table(self, name: str, schema: StructType) -> DataFrame:
        """Return a document as a single-row DataFrame, or an empty DataFrame if it is missing."""
        if not self.has(name):
            return literal_table(self.spark, [], schema)
        return self.spark.read.json(self.path(name), schema, mode="FAILFAST")

    def read_document(self, name: str, schema: StructType) -> dict:
        self._require(name)
        return self.document_table(name, schema).first().asDict(recursive=True)

    def _require(self, name: str) -> None:
        if not self.has(name):
            raise MissingOutputError(
                f"no complete {name} is stored in {self.folder}; run the job that builds it first"
            )
