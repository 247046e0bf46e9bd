"""Jobs that ingest CSV exports from retail outlets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmark.concurrency import map_concurrently
from tillmark.errors import check_count
from tillmark.operators import exports
from tillmark.operators.cleaning import CleaningRun
from tillmark.operators.joins import salted_left_join
from tillmark.plans.cleaning import save_audit
from tillmark.sources import schemas
from tillmark.sources.csv_files import write_csv
from tillmark.sources.inputs import Inputs
from tillmark.sources.scratch import materialize, scratch_scope
from tillmark.sources.store import Store

LOADED = "loaded_lines"
QUARANTINE = "rejected_lines"
CLEAN_CSV = "clean_export"
CLEAN_CSV_AUDIT = "clean_export_audit"


@scratch_scope()
def ingest_transaction_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid CSV lines into a typed table, quarantine malformed lines and reconcile the row counts."""
    lines = Inputs(spark, data_dir).export_lines()
    classified_lines = materialize(exports.classify_lines(lines))
    tables = {
        LOADED: exports.valid_lines(classified_lines),
        QUARANTINE: exports.rejected_lines(classified_lines),
    }
    stored_tables = Store(spark, out_dir).write_all(tables)
    outputs = [*stored_tables.values(), exports.skipped_lines(classified_lines)]
    input_count, *output_counts = map_concurrently(
        spark, lambda df: df.count(), [lines, *outputs]
    )
    check_count("lines loaded, rejected or skipped", sum(output_counts), input_count)
    return stored_tables[LOADED]


def rejected_csv_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed CSV lines with their file name, line number and rejection reason."""
    classified_lines = exports.classify_lines(Inputs(spark, data_dir).export_lines())
    return Store(spark, out_dir).write(
        QUARANTINE, exports.rejected_lines(classified_lines)
    )


def load_csv_by_header(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save typed line items and customers from CSV files in any column order, and return their full outer join.

    Line items with no matching customer have a null tier and signup date. A customer with no line items gets
    one row with null line item columns.
    """
    inputs = Inputs(spark, data_dir, multi_line=True)
    tables = {
        "typed_transactions": inputs.transactions(),
        "typed_customers": inputs.customers(),
    }
    transactions, customers = Store(spark, out_dir).write_all(tables).values()
    customers = customers.withColumnRenamed("region", "home_region")
    unmatched_customers = customers.join(
        transactions.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    enriched_transactions = salted_left_join(
        transactions, customers, "customer_id", spread_by="order_id"
    )
    return enriched_transactions.unionByName(
        unmatched_customers, allowMissingColumns=True
    ).select(*schemas.RAW_LINES.names, *customers.columns[1:])


@scratch_scope()
def clean_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw exports, write them to a CSV directory and return the data read back from it."""
    store = Store(spark, out_dir)
    classified_lines = materialize(
        exports.classify_lines(Inputs(spark, data_dir).export_lines())
    )
    store.write(QUARANTINE, exports.rejected_lines(classified_lines))
    cleaning_run = CleaningRun.of(exports.valid_lines(classified_lines))
    stored_transactions = write_csv(cleaning_run.transactions(), store.path(CLEAN_CSV))
    save_audit(cleaning_run, stored_transactions, store, CLEAN_CSV_AUDIT)
    return stored_transactions
