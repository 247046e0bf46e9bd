"""Classify the lines of CSV exports as valid, skipped or rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from tillmark.functions import csv_fields
from tillmark.functions.numbers import sum_or_zero
from tillmark.sources import schemas

HEADER = ",".join(schemas.RAW_LINES.names)
OPTIONAL_FIELDS = ("category", "unit_price", "region")
VALID = "valid"
SKIPPED = "skipped"
REJECTED = "rejected"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Assign each line a ``status``, with typed fields for valid lines and the raw text and reason for rejected ones.

    Lines are parsed independently, so a malformed line never affects adjacent lines.
    """
    names = schemas.RAW_LINES.names
    record, fields = col("record"), col("fields")
    text_columns = {
        f"{name}_text": csv_fields.unquote_field(get(fields, index))
        for index, name in enumerate(names)
    }
    typed_columns = {
        f.name: csv_fields.strict_cast(col(f"{f.name}_text"), f.dataType)
        for f in schemas.RAW_LINES
    }
    status = (
        when(record.isin("", HEADER), SKIPPED)
        .when(isnull("reason"), VALID)
        .otherwise(REJECTED)
    )
    rejected_text = when(isnotnull("reason"), col("line_text"))
    return (
        lines.withColumn("record", csv_fields.strip_bom_and_cr(col("line_text")))
        .withColumn("fields", csv_fields.split_fields(record))
        .withColumns(text_columns)
        .withColumns(typed_columns)
        .withColumn("reason", _rejection_reason(fields))
        # The explode blocks predicate pushdown, which would inline the whole parse expression once per field.
        .withColumn("status", explode(array(status)))
        .select(
            "file_name",
            "line_no",
            "status",
            *names,
            rejected_text.alias("line_text"),
            "reason",
        )
    )


def valid_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(col("status") == VALID).select(schemas.LOADED_LINES.names)


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(col("status") == REJECTED).select(
        schemas.REJECTED_LINES.names
    )


def skipped_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(col("status") == SKIPPED).select("file_name", "line_no")


def load_log(classified: DataFrame) -> DataFrame:
    """Return each file's line counts by status, with control totals for the valid lines."""
    is_valid = col("status") == VALID
    return classified.groupBy("file_name").agg(
        count("*").alias("lines"),
        *[
            count_if(col("status") == status).alias(f"{status}_lines")
            for status in (VALID, SKIPPED, REJECTED)
        ],
        sum_or_zero(when(is_valid, col("quantity"))).alias("net_quantity"),
        F.min(when(is_valid, col("order_date"))).alias("first_date"),
        F.max(when(is_valid, col("order_date"))).alias("last_date"),
    )


def _rejection_reason(fields: Column) -> Column:
    """Return the rejection reason: bad quoting, wrong field count or the first invalid field. Null if valid."""
    reason = when(fields.isNull(), "quoting").when(
        size(fields) != len(schemas.RAW_LINES), "field_count"
    )
    for name in schemas.RAW_LINES.names:
        requires_value = (
            isnotnull(f"{name}_text") if name in OPTIONAL_FIELDS else lit(True)
        )
        reason = reason.when(requires_value & isnull(name), name)
    return reason
