"""A Parquet table written in numbered batches, with compaction to keep reads efficient."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, rank, xxhash64
from pyspark.sql.types import StructType

from tillmark.errors import DataQualityError
from tillmark.sources import filesystem, schemas
from tillmark.sources.literals import literal_table
from tillmark.sources.store import Store

BATCH_COLUMN = "batch"
NO_BATCH = -1
MAX_FOLDERS = 8
_FOLDER_NAME_PATTERN = re.compile(rf"{BATCH_COLUMN}=(\d+)|merged_(\d+)_(\d+)")
_VERIFIED = "_VERIFIED"


class _BatchFolder(NamedTuple):
    """A folder holding batches ``first`` through ``last``. A merged folder stores the batch ID as a column."""

    first: int
    last: int

    @property
    def is_merged(self) -> bool:
        return self.first < self.last

    @property
    def name(self) -> str:
        return (
            f"merged_{self.first}_{self.last}"
            if self.is_merged
            else f"{BATCH_COLUMN}={self.last}"
        )


class BatchTable:
    """A table with idempotent batch writes: writing an existing batch ID overwrites that batch.

    Readers see only committed batches, so an interrupted job can retry a batch without losing or duplicating
    rows. If ``key`` is set, writes are upserts: a batch's rows supersede all earlier rows with the same key.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
        key: Sequence[str] = (),
    ):
        self._store = store.within(name)
        self._schema = schema
        self._partition_by = partition_by
        self._key = key

    def last(self) -> int:
        """Return the latest committed batch ID, or ``NO_BATCH`` if there is none."""
        return next((folder.last for folder in self._folders()), NO_BATCH)

    def is_started(self) -> bool:
        return self.last() != NO_BATCH

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        return self._write(
            _BatchFolder(batch_id, batch_id), df.select(self._schema.names)
        )

    def append(self, df: DataFrame) -> DataFrame:
        return self.write(self.last() + 1, df)

    def read(self, after: int = NO_BATCH, through: int | None = None) -> DataFrame:
        """Read all rows with a batch ID in ``(after, through]``. Defaults to every batch."""
        through = self.last() if through is None else through
        folders = [
            folder
            for folder in self._folders()
            if after < folder.last and folder.first <= through
        ]
        return (
            self._scan(folders)
            .filter(col(BATCH_COLUMN).between(after + 1, through))
            .drop(BATCH_COLUMN)
        )

    def newest(self) -> DataFrame:
        """Read only the latest batch."""
        return (
            self._scan(list(islice(self._folders(), 1)))
            .filter(col(BATCH_COLUMN) == self.last())
            .drop(BATCH_COLUMN)
        )

    def current(
        self, among: DataFrame | None = None, with_batch: bool = False
    ) -> DataFrame:
        """Return the rows that have not been superseded, optionally filtered to the keys present in ``among``."""
        folders = list(self._folders())
        df = self._scan(folders)
        if among is not None:
            keys_df = among.select(
                *[col(name).alias(f"wanted_{name}") for name in self._key]
            ).distinct()
            df = df.join(
                keys_df,
                [col(c).eqNullSafe(col(f"wanted_{c}")) for c in self._key],
                "left_semi",
            )
        if len(folders) > 1 and self._partition_by in self._key:
            in_updated_partition = self._in_partitions_of(folders[:-1])
            df = df.filter(~in_updated_partition).union(
                self._without_superseded(df.filter(in_updated_partition))
            )
        elif len(folders) > 1:
            df = self._without_superseded(df)
        return df if with_batch else df.drop(BATCH_COLUMN)

    def compact(self) -> None:
        """Compact all batches into one folder, unless the oldest is already merged and later ones have no files."""
        folders = list(self._folders())
        if folders and (
            not folders[-1].is_merged or self._scan(folders[:-1]).inputFiles()
        ):
            self._merge(folders)

    def compact_if_due(self, before: int | None = None) -> None:
        """Compact recent folders at ``MAX_FOLDERS``, excluding batches from ``before`` onward, which may be retried.

        To limit write amplification, an older folder is included only once the newer ones span as many batches,
        and the oldest is never included. Call this before planning a batch: it can delete files that existing
        query plans read.
        """
        folders = [
            folder
            for folder in self._folders()
            if before is None or folder.last < before
        ]
        if len(folders) >= MAX_FOLDERS:
            folders_to_merge = folders[:2]
            for candidate in folders[2:-1]:
                if (
                    candidate.last - candidate.first
                    > folders_to_merge[0].last - folders_to_merge[-1].first
                ):
                    break
                folders_to_merge.append(candidate)
            self._merge(folders_to_merge)

    def _merge(self, folders: list[_BatchFolder]) -> None:
        """Merge folders and commit the result only after verifying its checksum, so an interruption loses no data."""
        if len(folders) < 2:
            return
        target = _BatchFolder(folders[-1].first, folders[0].last)
        df = self._without_superseded(self._scan(folders))
        written_df = self._write(
            target, df.hint("rebalance", *filter(None, [self._partition_by]))
        )
        checksum_exprs = [count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38)"))]
        if written_df.agg(*checksum_exprs).first() != df.agg(*checksum_exprs).first():
            raise DataQualityError(
                f"{self._store.path(target.name)} differs from the batches that it should replace"
            )
        filesystem.touch(self._store.spark, self._seal(target))
        for folder in folders:
            filesystem.remove_if_owned(self._store.spark, self._store.path(folder.name))

    def _write(self, folder: _BatchFolder, df: DataFrame) -> DataFrame:
        filesystem.claim_if_new(self._store.spark, self._store.path(folder.name))
        return self._store.write(folder.name, df, self._partition_by)

    def _seal(self, folder: _BatchFolder) -> str:
        return f"{self._store.path(folder.name)}/{_VERIFIED}"

    def _folders(self) -> Iterator[_BatchFolder]:
        """Yield committed folders, newest first. Folders replaced by a merge are skipped without a filesystem check."""
        spark = self._store.spark
        matches = filter(
            None,
            map(
                _FOLDER_NAME_PATTERN.fullmatch,
                filesystem.list_child_names(spark, self._store.folder),
            ),
        )
        candidates = [
            _BatchFolder(int(match[1] or match[2]), int(match[1] or match[3]))
            for match in matches
        ]
        min_covered_batch_id = float("inf")
        for folder in sorted(
            candidates, key=lambda folder: (-folder.last, folder.first)
        ):
            if folder.last >= min_covered_batch_id:
                continue
            if (
                filesystem.exists(spark, self._seal(folder))
                if folder.is_merged
                else self._store.has(folder.name)
            ):
                min_covered_batch_id = folder.first
                yield folder

    def _scan(self, folders: list[_BatchFolder]) -> DataFrame:
        spark = self._store.spark
        schema = schemas.columns(self._schema, **{BATCH_COLUMN: schemas.BIGINT})
        df = literal_table(spark, [], schema)
        if unmerged_paths := [
            self._store.path(folder.name) for folder in folders if not folder.is_merged
        ]:
            reader = spark.read.schema(schema).option("basePath", self._store.folder)
            df = reader.parquet(*unmerged_paths).select(schema.names)
        for folder in folders:
            if folder.is_merged:
                df = df.union(self._store.read(folder.name, schema))
        return df

    def _in_partitions_of(self, folders: list[_BatchFolder]) -> Column:
        """Build a predicate matching rows whose partition value appears in ``folders`` or is null."""
        partition_column = col(self._partition_by)
        partition_values = [
            value
            for (value,) in self._scan(folders)
            .select(partition_column)
            .distinct()
            .collect()
        ]
        return coalesce(
            partition_column.isin(partition_values), partition_column.isNull()
        )

    def _without_superseded(self, df: DataFrame) -> DataFrame:
        if not self._key:
            return df
        latest_batch_window = Window.partitionBy(*self._key).orderBy(desc(BATCH_COLUMN))
        return (
            df.withColumn("age", rank().over(latest_batch_window))
            .filter("age = 1")
            .drop("age")
        )
