"""An output folder's cleaned transaction history, written once and shared by runs, reports, refreshes and streams."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tillmark.errors import MissingOutputError
from tillmark.functions.dates import month_start
from tillmark.operators import partitioning
from tillmark.operators.cleaning import (
    LINE_COLUMNS,
    CleaningRun,
    PriceFences,
    apply_cleaning_rules,
)
from tillmark.sources import filesystem, schemas
from tillmark.sources.store import OPEN_FILES_PER_TASK, Store

TRANSACTIONS = "transactions"
MONTH = "order_year_month"
# Merging files that average at least this many rows is not worth a shuffle.
MIN_LINES_PER_FILE = 25_000
_RECORD = "history_record"
_RECORD_SCHEMA = schemas.columns(
    build=schemas.STRING, source=schemas.STRING, q1=schemas.DOUBLE, q3=schemas.DOUBLE
)

# Cleaning modifies these columns, so their raw values are kept to deduplicate redelivered lines.
_CHANGED = ("category", "quantity", "unit_price", "region")
IDENTITY = [f"raw_{name}" if name in _CHANGED else name for name in LINE_COLUMNS]
STORED = schemas.columns(
    schemas.TRANSACTIONS,
    **{f"raw_{name}": schemas.RAW_LINES[name].dataType for name in _CHANGED},
)


def prepare_for_storage(lines: DataFrame, fences: PriceFences) -> DataFrame:
    """Clean deduplicated raw lines for storage. Rebalancing avoids small files and splits skewed months."""
    by_month = lines.withColumn("month_start", month_start("order_date")).hint(
        "rebalance", "month_start"
    )
    return _clean_with_raw_values(by_month.drop("month_start"), fences)


def _clean_with_raw_values(lines: DataFrame, fences: PriceFences) -> DataFrame:
    return apply_cleaning_rules(
        lines.withColumns({f"raw_{name}": col(name) for name in _CHANGED}), fences
    )


def _can_skip_rebalance(lines: DataFrame) -> bool:
    """Return whether the input is large and already partitioned to write well-sized files within the open-file limit."""
    file_stats = lines.groupBy(
        spark_partition_id().alias("task"), month_start("order_date")
    ).count()
    task_stats = file_stats.groupBy("task").agg(
        F.sum("count").alias("lines"), count("*").alias("files")
    )
    row_count, file_count, max_task_files = task_stats.agg(
        F.sum("lines"), F.sum("files"), F.max("files")
    ).first()
    is_large = (row_count or 0) > partitioning.ROWS_PER_TASK
    return (
        is_large
        and max_task_files < OPEN_FILES_PER_TASK
        and row_count >= file_count * MIN_LINES_PER_FILE
    )


@dataclass(frozen=True)
class History:
    """A stored history. ``build`` is its unique build ID and ``source`` is the fingerprint of its raw input files."""

    store: Store
    build: str
    source: str
    fences: PriceFences

    @classmethod
    def save(cls, cleaning: CleaningRun, raw_df: DataFrame, store: Store) -> History:
        """Overwrite the history. Its metadata is cleared first and written last, so a partial write is never loaded."""
        if store.has(_RECORD):
            store.write_document(
                _RECORD, dict.fromkeys(_RECORD_SCHEMA.names), _RECORD_SCHEMA
            )
        lines, fences = cleaning.lines, cleaning.fences
        if _can_skip_rebalance(raw_df):
            store.write_unsorted(
                TRANSACTIONS,
                _clean_with_raw_values(lines, fences).select(STORED.names),
                MONTH,
            )
        else:
            store.write(
                TRANSACTIONS,
                prepare_for_storage(lines, fences).select(STORED.names),
                MONTH,
            )
        metadata = {
            "build": uuid4().hex[:12],
            "source": filesystem.fingerprint_files(store.spark, raw_df.inputFiles()),
        }
        store.write_document(
            _RECORD, metadata | asdict(cleaning.fences), _RECORD_SCHEMA
        )
        return cls(store, fences=cleaning.fences, **metadata)

    @classmethod
    def find(cls, store: Store, made_from: DataFrame | None = None) -> History | None:
        """Return the stored history, or None. If ``made_from`` is given, its input files must match the fingerprint."""
        if not (store.has(_RECORD) and store.has(TRANSACTIONS)):
            return None
        build, source, q1, q3 = store.read_document(_RECORD, _RECORD_SCHEMA).values()
        is_match = made_from is None or source == filesystem.fingerprint_files(
            store.spark, made_from.inputFiles()
        )
        return (
            cls(store, build, source, PriceFences(q1, q3))
            if build and is_match
            else None
        )

    @classmethod
    def load(cls, store: Store) -> History:
        if history := cls.find(store):
            return history
        raise MissingOutputError(
            f"no complete {TRANSACTIONS} is stored in {store.folder}; run clean_transactions first"
        )

    @property
    def live(self) -> Store:
        """The store for deliveries and their derived tables. It starts empty after each history rebuild."""
        return self.store.within(f"live_{self.build}")

    def transactions(self) -> DataFrame:
        return self.store.read(TRANSACTIONS, schemas.TRANSACTIONS)

    def with_raw_values(self) -> DataFrame:
        return self.store.read(TRANSACTIONS, STORED)
