"""Intermediate tables stored in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillmark.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_tables: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_tables")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary one if it is unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = TemporaryFolder(
            spark, Path(tempfile.gettempdir()).as_uri(), "tillmark"
        ).path
    if sc.getCheckpointDir() is None:
        # Spark ML tree ensembles only truncate lineage if the SparkContext also has a checkpoint directory.
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the application exits, and return its path."""
    return TemporaryFolder(spark, checkpoint_dir(spark), label).path


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to temporary Parquet files and read it back, truncating its lineage.

    Unlike ``checkpoint()``, Parquet allows column pruning in later scans and gives the
    optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder = TemporaryFolder(spark, checkpoint_dir(spark), "table")
    _scoped_tables.get([]).append(folder)
    df.write.mode("append").parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits, rather than at application exit."""
    folders: list[TemporaryFolder] = []
    token = _scoped_tables.set(folders)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for folder in folders:
            folder.release()
