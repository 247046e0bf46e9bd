"""Schemas for the input tables and the tables shared between jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillmark.errors import SchemaMismatchError

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING, BOOLEAN = StringType(), BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def columns(*bases: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by one field per keyword argument."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


RAW_LINES = columns(
    order_id=BIGINT,
    customer_id=STRING,
    order_date=DATE,
    product_id=STRING,
    category=STRING,
    quantity=INT,
    unit_price=DOUBLE,
    region=STRING,
)
FEED = columns(RAW_LINES, received_at=TIMESTAMP)
CUSTOMERS = columns(
    customer_id=STRING, value_tier=STRING, signup_date=DATE, region=STRING
)
CUSTOMER_UPDATES = columns(columns(update_id=BIGINT), CUSTOMERS, updated_at=TIMESTAMP)
PRODUCTS = columns(product_id=STRING, category=STRING, unit_price=DOUBLE)
EXPORT_LINES = columns(file_name=STRING, line_no=BIGINT, line_text=STRING)
SCORE_LOG = columns(
    log_id=BIGINT, model=STRING, customer_id=STRING, scored_on=DATE, score=DOUBLE
)

LOADED_LINES = columns(columns(file_name=STRING, line_no=BIGINT), RAW_LINES)
REJECTED_LINES = columns(EXPORT_LINES, reason=STRING)
TRANSACTIONS = columns(
    RAW_LINES, is_return=BOOLEAN, line_revenue=DOUBLE, order_year_month=STRING
)
FEATURES = columns(
    CUSTOMERS,
    last_purchase=DATE,
    first_purchase=DATE,
    frequency=BIGINT,
    monetary=DOUBLE,
    avg_basket_value=DOUBLE,
    n_categories=BIGINT,
    n_line_items=BIGINT,
    recency_days=INT,
    tenure_days=INT,
    purchase_span_days=INT,
    purchase_rate=DOUBLE,
    n_returns=BIGINT,
    return_rate=DOUBLE,
    spend_last_30d=DOUBLE,
    spend_trend_ratio=DOUBLE,
)
SCORED_FEATURES = columns(
    FEATURES, is_churned=INT, r_score=INT, f_score=INT, m_score=INT, rfm_score=INT
)
SEGMENTS = columns(SCORED_FEATURES, k=INT, cluster=INT, segment=STRING)
PANEL = columns(columns(t0=DATE), FEATURES, future_churn=INT)


def conform_to_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Select the schema's columns, or raise ``SchemaMismatchError`` listing all missing columns and type mismatches."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} ({expected_type}) is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatchError(f"{name}: " + "; ".join(errors))
    return df.select(schema.names)
