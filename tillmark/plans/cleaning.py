"""Jobs that validate and clean the raw line items."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import check_count
from tillmark.operators import sketches, validation
from tillmark.operators.cleaning import CleaningRun, PriceDistribution
from tillmark.sources.history import History
from tillmark.sources.inputs import Inputs, is_parquet_backed
from tillmark.sources.scratch import scratch_scope
from tillmark.sources.store import Store

logger = logging.getLogger(__name__)

AUDIT_REPORT = "cleaning_audit_report"


def clean_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate, flag returns, normalize text and cap prices, then save the clean table and its audit report."""
    return save_cleaning(
        Inputs(spark, data_dir).transactions(), Store(spark, out_dir)
    ).transactions()


def cleaning_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row report counting the changes made by cleaning."""
    return PriceDistribution.of(Inputs(spark, data_dir).transactions()).audit_report()


def cleaning_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw line items changed by cleaning, so that each audit count can be traced to its rows."""
    return _build_cleaning_run(spark, data_dir).change_log()


def price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles and the IQR fences beyond which a price is treated as a data entry error."""
    return PriceDistribution.of(Inputs(spark, data_dir).transactions()).fence_report()


def approx_price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price quartiles and IQR fences in a single pass."""
    return sketches.price_fences(Inputs(spark, data_dir).transactions())


def capped_prices_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue removed by price capping per product, and whether its list price exceeds the upper fence."""
    return _build_cleaning_run(spark, data_dir).capped_by_product(
        Inputs(spark, data_dir).products()
    )


def validate_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, invalid values and unmatched keys in the raw tables before a run."""
    inputs = Inputs(spark, data_dir)
    return validation.run_input_checks(
        inputs.transactions(), inputs.customers(), inputs.products()
    )


@scratch_scope()
def save_cleaning(raw: DataFrame, store: Store) -> History:
    # The history already copies the line items, so skip materializing Parquet input, which is cheap to re-read.
    cleaning_run = CleaningRun.of(raw, in_place=is_parquet_backed(raw))
    history = History.save(cleaning_run, raw, store)
    save_audit(cleaning_run, history.transactions(), store, AUDIT_REPORT)
    return history


def load_or_build_history(inputs: Inputs, store: Store) -> History:
    """Return the stored history, reading the raw line items to build it only if it does not exist yet."""
    return History.find(store) or save_cleaning(inputs.transactions(), store)


def save_audit(
    cleaning_run: CleaningRun,
    stored_transactions: DataFrame,
    store: Store,
    table_name: str,
) -> None:
    """Save a cleaning run's audit report and reconcile the stored row count against it."""
    audit = store.write(table_name, cleaning_run.audit_report()).first()
    check_count(
        "clean rows stored",
        stored_transactions.count(),
        audit.rows_in - audit.duplicates_removed,
    )
    logger.info("cleaning: %s", audit.asDict())


def _build_cleaning_run(spark: SparkSession, data_dir: str) -> CleaningRun:
    return CleaningRun.of(Inputs(spark, data_dir).transactions())
