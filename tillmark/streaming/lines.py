"""Incremental table of cleaned transactions: each line is ingested exactly once, including late arrivals."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct
from pyspark.sql.types import StructType

from tillmark.functions.dates import month_label
from tillmark.operators.cleaning import LINE_COLUMNS, PriceFences
from tillmark.operators.joins import prefilter_with_bloom
from tillmark.sources import schemas
from tillmark.sources.batches import NO_BATCH, BatchTable
from tillmark.sources.history import (
    IDENTITY,
    MONTH,
    STORED,
    History,
    prepare_for_storage,
)
from tillmark.sources.store import Store

HISTORY_BATCH = 0
SCHEMA = schemas.columns(schemas.TRANSACTIONS, first_received_at=schemas.TIMESTAMP)
# A non-null `corrects` marks a correction, not a new line: it holds the stored arrival time that an earlier one replaces.
_DELIVERED_LINES_SCHEMA = schemas.columns(
    STORED, first_received_at=schemas.TIMESTAMP, corrects=schemas.TIMESTAMP
)


class CleanLinesTable:
    """Cleaned transaction lines, stored as one batch per delivery. The history, if any, is the first batch.

    The price fences come from the history and are fixed, so stored rows never change.
    """

    def __init__(
        self, store: Store, fences: PriceFences, history: History | None = None
    ):
        self.store = store
        self.fences = fences
        self.history = history
        self.table = BatchTable(
            store, "transactions", _DELIVERED_LINES_SCHEMA, partition_by=MONTH
        )

    @classmethod
    def following(cls, history: History) -> CleanLinesTable:
        return cls(history.live, history.fences, history)

    def last(self) -> int:
        return max(self.table.last(), HISTORY_BATCH if self.history else NO_BATCH)

    def merge(self, incoming_df: DataFrame) -> None:
        """Append new, deduplicated lines and record corrections for stored lines with an earlier arrival time.

        Only the month partitions present in the incoming data are read.
        """
        month_counts = dict(
            incoming_df.groupBy(month_label("order_date")).count().collect()
        )
        if not month_counts:
            return
        self.table.compact_if_due()
        stored_df = prefilter_with_bloom(
            self._rows().filter(col(MONTH).isin(*month_counts)),
            incoming_df,
            ["order_id"],
            sum(month_counts.values()),
        )
        known_df = stored_df.select(*IDENTITY, "first_received_at", lit(True)).toDF(
            *LINE_COLUMNS, "corrects", "is_known"
        )
        # Nearly every line is unique, so partial aggregation before the shuffle would only waste memory.
        changes_df = (
            incoming_df.select(
                *LINE_COLUMNS, col("received_at").alias("first_received_at")
            )
            .unionByName(known_df, allowMissingColumns=True)
            .repartition("order_id", "customer_id", "order_date")
            .groupBy(LINE_COLUMNS)
            .agg(
                *[
                    F.min(name).alias(name)
                    for name in ("first_received_at", "corrects", "is_known")
                ]
            )
            .filter("is_known IS NULL OR first_received_at < corrects")
        )
        self.table.write(self.last() + 1, prepare_for_storage(changes_df, self.fences))

    def transactions(self) -> DataFrame:
        return (
            self._rows().filter("corrects IS NULL").select(schemas.TRANSACTIONS.names)
        )

    def read(self) -> DataFrame:
        """Return the transactions with their earliest arrival time, which is null for historical rows."""
        lines_df = self._rows().filter("corrects IS NULL")
        corrections_df = self.table.read().filter("corrects IS NOT NULL")
        if not corrections_df.isEmpty():
            join_key = struct(*IDENTITY)
            earliest_df = corrections_df.groupBy(join_key.alias("line")).agg(
                F.min("first_received_at").alias("earliest")
            )
            lines_df = lines_df.join(earliest_df, join_key == col("line"), "left")
            lines_df = lines_df.withColumn(
                "first_received_at", least("first_received_at", "earliest")
            )
        return lines_df.select(SCHEMA.names)

    def increment(self, last_processed: int, through: int) -> LineIncrement:
        new_df = self._rows(last_processed, through)
        existing_df = self._rows(through=last_processed)
        line_dfs = [
            df.filter("corrects IS NULL").select(SCHEMA.names)
            for df in (new_df, existing_df)
        ]
        return LineIncrement(
            last_processed,
            through,
            *line_dfs,
            new_df.filter("corrects IS NOT NULL").select(*SCHEMA.names, "corrects"),
        )

    def _rows(self, after: int = NO_BATCH, through: int | None = None) -> DataFrame:
        delivered_df = self.table.read(after, through)
        if self.history and after == NO_BATCH and through != NO_BATCH:
            return delivered_df.unionByName(
                self._history_rows, allowMissingColumns=True
            )
        return delivered_df

    @cached_property
    def _history_rows(self) -> DataFrame:
        return self.history.with_raw_values()


@dataclass(frozen=True)
class LineIncrement:
    """The ``added`` lines and ``corrections`` in the batch range ``(seen, through]``, plus all ``earlier`` lines."""

    seen: int
    through: int
    added: DataFrame
    earlier: DataFrame
    corrections: DataFrame

    def arrivals(self) -> DataFrame:
        """Return a changelog of lines with ``sign`` 1 for a new arrival time and -1 for a retracted one."""
        retractions_df = self.corrections.withColumn(
            "first_received_at", col("corrects")
        )
        signed_dfs = [(self.added, 1), (self.corrections, 1), (retractions_df, -1)]
        return reduce(
            DataFrame.union,
            [
                df.select(*SCHEMA.names, lit(sign).alias("sign"))
                for df, sign in signed_dfs
            ],
        )

    @property
    def is_first(self) -> bool:
        return self.seen == NO_BATCH

    @property
    def rows(self) -> int:
        return sum(month.rows for month in self._by_month)

    @property
    def months(self) -> list[str]:
        """The distinct order months of the added lines."""
        return [month.order_year_month for month in self._by_month]

    def same_orders(self) -> DataFrame:
        """Return all earlier lines for the orders in ``added``, possibly with Bloom filter false positives.

        When order IDs increase over time, the ID range filter lets Parquet skip all but the recent files.
        """
        min_order_id = min(month.low for month in self._by_month)
        max_order_id = max(month.high for month in self._by_month)
        return prefilter_with_bloom(
            self.earlier.filter(col("order_id").between(min_order_id, max_order_id)),
            self.added,
            ["order_id"],
            self.rows,
        )

    def same_customers(self) -> DataFrame:
        """Return all earlier lines for the customers in ``added``, possibly with Bloom filter false positives."""
        return prefilter_with_bloom(
            self.earlier, self.added, ["customer_id"], self.rows
        )

    @cached_property
    def _by_month(self) -> list[Row]:
        agg_exprs = [
            count("*").alias("rows"),
            F.min("order_id").alias("low"),
            F.max("order_id").alias("high"),
        ]
        return self.added.groupBy("order_year_month").agg(*agg_exprs).collect()


class IncrementalLineView(ABC):
    """A materialized view maintained incrementally from the cleaned lines.

    Each batch is numbered after the latest source batch it includes, so after any interruption the view
    resumes with exactly the unprocessed lines.
    """

    name: str
    schema: StructType
    partition_by: str | None = None
    key: tuple[str, ...] = ()
    follows_arrivals = False

    def __init__(self, lines: CleanLinesTable):
        self.lines = lines
        self.table = BatchTable(
            lines.store, self.name, self.schema, self.partition_by, self.key
        )

    def catch_up(self, through: int | None = None) -> None:
        """Process pending batches. The history is always processed separately, as the baseline for reported changes."""
        through = self.lines.last() if through is None else through
        if (
            self.lines.history
            and through > HISTORY_BATCH
            and not self.table.is_started()
        ):
            self.catch_up(HISTORY_BATCH)
        if (last_processed := self.table.last()) >= through:
            return
        for source in self.sources():
            source.catch_up(through)
        increment = self.lines.increment(last_processed, through)
        if increment.rows or (
            self.follows_arrivals and not increment.corrections.isEmpty()
        ):
            self.table.compact_if_due()
            self.table.write(through, self.changes(increment))

    def sources(self) -> list[IncrementalLineView]:
        """Return the upstream views that this view depends on."""
        return []

    @abstractmethod
    def changes(self, increment: LineIncrement) -> DataFrame:
        """Return the rows to write for the given increment."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current state of the view."""
