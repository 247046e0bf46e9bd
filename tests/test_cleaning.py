import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from tests.support import collect_by_key, line, table, write_inputs
from tillmark.errors import DataQualityError, SchemaMismatchError
from tillmark.operators.cleaning import CleaningRun, clean
from tillmark.plans import cleaning as jobs
from tillmark.sources import schemas
from tillmark.sources.store import Store

LINES = [
    line(1),
    line(1),
    line(1, category="BOOKS"),
    line(2, category=" garden CARE\t", quantity=-2, price=12.0, region=None),
    line(3, price=11.0),
    line(4, price=1000.0, quantity=2),
    line(5, price=math.nan),
    line(5, price=None),
]


def test_each_rule_is_applied_and_counted(spark):
    cleaning_run = CleaningRun.of(table(spark, LINES, schemas.RAW_LINES))
    rows = collect_by_key(cleaning_run.transactions(), "order_id")
    assert (cleaning_run.fences.lower, cleaning_run.fences.upper) == (4.0, 18.0)
    assert rows[2][4:] == ("Garden Care", 2, 12.0, "Unknown", True, -24.0, "2023-01")
    assert (rows[4].unit_price, rows[4].line_revenue) == (18.0, 36.0)
    assert (rows[5].unit_price, rows[5].line_revenue) == (None, None)
    assert tuple(cleaning_run.audit_report().first()) == (8, 7, 1, 1, 1, 1, 12.5)


def test_change_log_totals_match_audit_report(spark, odd_data):
    audit = jobs.cleaning_audit_report(spark, odd_data).first()
    totals_df = jobs.cleaning_change_log(spark, odd_data).agg(
        F.sum("copies_removed"),
        count_if("is_return"),
        count_if("region_filled"),
        count_if("price_capped"),
    )
    assert tuple(totals_df.first()) == audit[2:6]


def test_int_min_quantity_does_not_raise_overflow_error(spark):
    row = clean(
        table(spark, [line(quantity=-(2**31), price=1.0)], schemas.RAW_LINES)
    ).first()
    assert (row.quantity, row.is_return, row.line_revenue) == (None, True, -(2.0**31))


def test_schema_error_lists_all_mismatches(spark):
    raw_df = (
        table(spark, LINES, schemas.RAW_LINES)
        .drop("region")
        .withColumn("quantity", lit("two"))
    )
    with pytest.raises(
        SchemaMismatchError,
        match=r"quantity is string, not int; column region \(string\) is missing",
    ):
        clean(raw_df)


def test_rerun_replaces_whole_table_despite_dynamic_partition_overwrite(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    out_dir = str(tmp_path / "out")
    jobs.clean_transactions(
        spark, write_inputs(tmp_path / "old", transactions_raw=LINES), out_dir
    )
    stored_df = jobs.clean_transactions(
        spark,
        write_inputs(tmp_path / "new", transactions_raw=[line(9, on=40)]),
        out_dir,
    )
    assert [row.order_id for row in stored_df.collect()] == [9]
    assert Store(spark, out_dir).read(jobs.AUDIT_REPORT).first().rows_in == 1


def test_missing_rows_fail_reconciliation(spark):
    cleaning_run = CleaningRun.of(table(spark, LINES, schemas.RAW_LINES))
    with pytest.raises(DataQualityError, match="found 3, expected 7"):
        jobs.save_audit(
            cleaning_run, cleaning_run.transactions().limit(3), Store(spark), "audit"
        )
