"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.sources import schemas
from tillmark.sources.literals import literal_table

TABLE_SCHEMAS = {
    "transactions_raw": schemas.RAW_LINES,
    "customers_raw": schemas.CUSTOMERS,
    "products": schemas.PRODUCTS,
    "export_lines": schemas.EXPORT_LINES,
    "transaction_feed": schemas.FEED,
    "customer_updates": schemas.CUSTOMER_UPDATES,
    "score_log": schemas.SCORE_LOG,
}
START_DATE = date(2023, 1, 1)


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(day_offset: int) -> date:
    return START_DATE + timedelta(day_offset)


def timestamp_at(day_offset: int, hour: int = 12) -> datetime:
    return datetime.combine(day(day_offset), datetime.min.time()) + timedelta(
        hours=hour
    )


def line(
    order_id=1,
    customer_id="A",
    on=0,
    product_id="P1",
    category="Books",
    quantity=1,
    price=10.0,
    region="North",
):
    """Build a raw line item; ``on`` is the order date as a day offset from ``START_DATE``."""
    return (
        order_id,
        customer_id,
        day(on),
        product_id,
        category,
        quantity,
        price,
        region,
    )


def write_parquet(path: Path, rows: Iterable[Sequence], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_inputs(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the input tables as Parquet and return their directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.pop(name, []), schema)
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point summation error."""
    found, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (found, expected)
    )
    assert _get_column_types(found) == _get_column_types(expected)
    assert found.num_rows == expected.num_rows
    for found_row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"found {found_row}, expected {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list<{f.type.value_type}>" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_keys])
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected


def table(spark, rows: Iterable[Sequence], schema: StructType | str) -> DataFrame:
    return literal_table(spark, rows, schema)


def collect_by_key(df: DataFrame, key: str) -> dict:
    return {row[key]: row for row in df.collect()}


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute ROC-AUC by comparing every positive example with every negative example."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )
