"""Load a job's upstream tables from storage, falling back to deriving them from the raw inputs.

A job's input directory may be the output directory of earlier jobs. In that case the job reads the current
state of those tables, including incremental loads, and skips cleaning.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import MissingOutputError
from tillmark.operators import features, panel
from tillmark.operators.cleaning import (
    NO_FENCES,
    CleaningRun,
    apply_cleaning_rules,
    clean,
    date_range,
)
from tillmark.sources import schemas
from tillmark.sources.history import History
from tillmark.sources.inputs import Inputs, is_parquet_backed
from tillmark.sources.scratch import materialize
from tillmark.sources.store import Store
from tillmark.streaming.customer_list import CustomerList
from tillmark.streaming.customer_views import ChurnPanel
from tillmark.streaming.lines import CleanLinesTable

CUSTOMERS = "customers"
FEATURES = "customer_features"
PANEL = "churn_panel"
SEGMENTS = "customer_segments"


@dataclass(frozen=True)
class StoredTables:
    """Reads the latest version of each table in an output directory. A missing table raises an error naming it."""

    history: History

    @classmethod
    def find(cls, spark: SparkSession, data_dir: str) -> StoredTables | None:
        """Return the tables if ``data_dir`` has a stored history and no raw transactions, otherwise ``None``."""
        stored_history = (
            None
            if Inputs(spark, data_dir).has_transactions()
            else History.find(Store(spark, data_dir))
        )
        return stored_history and cls(stored_history)

    def transactions(self) -> DataFrame:
        return CleanLinesTable.following(self.history).transactions()

    def customers(self) -> DataFrame:
        updated_customers = CustomerList(self.history.store)
        if updated_customers.table.is_started():
            return updated_customers.read().select(schemas.CUSTOMERS.names)
        return self.history.store.read(CUSTOMERS, schemas.CUSTOMERS)

    def features(self) -> DataFrame:
        return self.latest_store(FEATURES).read(FEATURES, schemas.SCORED_FEATURES)

    def panel(self) -> DataFrame:
        updated_panel = ChurnPanel(CleanLinesTable.following(self.history))
        if updated_panel.table.is_started():
            return updated_panel.read().select(schemas.PANEL.names)
        return self.history.store.read(PANEL, schemas.PANEL)

    def latest_store(self, table_name: str) -> Store:
        return (
            self.history.live
            if self.history.live.has(table_name)
            else self.history.store
        )


def history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return cleaned transactions, reusing those in ``out_dir`` if they were built from the same raw files."""
    if tables := StoredTables.find(spark, data_dir):
        return tables.transactions()
    raw_df = Inputs(spark, data_dir).transactions()
    stored_history = out_dir and History.find(Store(spark, out_dir), made_from=raw_df)
    return stored_history.transactions() if stored_history else clean(raw_df)


def load_dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load line items for analyses that only need each customer's purchase dates.

    Duplicates and prices do not affect those dates, so the expensive deduplication and outlier steps are skipped.
    """
    tables = StoredTables.find(spark, data_dir)
    return (
        tables.transactions()
        if tables
        else apply_cleaning_rules(Inputs(spark, data_dir).transactions(), NO_FENCES)
    )


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return (StoredTables.find(spark, data_dir) or Inputs(spark, data_dir)).customers()


def current_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return customer features as of the latest transaction date, without RFM scores."""
    if (tables := StoredTables.find(spark, data_dir)) and tables.latest_store(
        FEATURES
    ).has(FEATURES):
        return tables.features().select(schemas.FEATURES.names)
    if not (tables or out_dir) and is_parquet_backed(
        raw_df := Inputs(spark, data_dir).transactions()
    ):
        # Cleaning does not change dates, so the as-of date only needs a scan of the raw date column.
        transactions_df, (_, as_of_date) = CleaningRun.of(
            raw_df, in_place=True
        ).transactions(), date_range(raw_df)
        return features.as_of(
            transactions_df, load_customers(spark, data_dir), as_of_date
        )
    return build_latest_features_and_date(
        history(spark, data_dir, out_dir), load_customers(spark, data_dir)
    )[0]


def build_latest_features_and_date(
    transactions_df: DataFrame, customers_df: DataFrame
) -> tuple[DataFrame, date | None]:
    _, as_of_date = date_range(transactions_df)
    return features.as_of(transactions_df, customers_df, as_of_date), as_of_date


def churn_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored churn panel, or build one and materialize it, since model fitting scans it repeatedly."""
    if tables := StoredTables.find(spark, data_dir):
        with suppress(MissingOutputError):
            return tables.panel()
    return materialize(
        panel.build_from_history(
            history(spark, data_dir), load_customers(spark, data_dir)
        )
    )
