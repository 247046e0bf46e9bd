"""Readers for a shop's raw input tables, located by name in a single folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmark.sources import csv_files, filesystem, schemas


@dataclass(frozen=True)
class Inputs:
    """Reads each table from ``<name>.parquet``, falling back to ``<name>.csv``. Either may be a file or a folder.

    Columns are matched by name. ``multi_line`` allows line breaks within CSV fields, but makes files unsplittable.
    """

    spark: SparkSession
    folder: str
    multi_line: bool = False

    def has_transactions(self) -> bool:
        return self._find("transactions_raw") is not None

    def transactions(self) -> DataFrame:
        """Read the raw line items, including duplicates and data entry errors."""
        return self._table("transactions_raw", schemas.RAW_LINES)

    def customers(self) -> DataFrame:
        """Read the customer list, one row per customer."""
        return self._table("customers_raw", schemas.CUSTOMERS)

    def products(self) -> DataFrame:
        """Read the price list, one row per product."""
        return self._table("products", schemas.PRODUCTS)

    def feed(self) -> DataFrame:
        """Read the line items received after the history export. Delivery is at-least-once."""
        return self._table("transaction_feed", schemas.FEED)

    def customer_updates(self) -> DataFrame:
        """Read new and changed customer records."""
        return self._table("customer_updates", schemas.CUSTOMER_UPDATES)

    def score_log(self) -> DataFrame:
        """Read historical churn scores."""
        return self._table("score_log", schemas.SCORE_LOG)

    def export_lines(self) -> DataFrame:
        """Read unparsed outlet export lines from a table of numbered lines or directly from the text files."""
        path = self._locate("export_lines")
        if path.endswith(".csv"):
            return csv_files.with_line_numbers(
                csv_files.read_text_blocks(self.spark.read, path)
            )
        return self._table("export_lines", schemas.EXPORT_LINES)

    def _table(self, name: str, schema: StructType) -> DataFrame:
        path = self._locate(name)
        if path.endswith(".csv"):
            return csv_files.read_by_header(self.spark, path, schema, self.multi_line)
        return schemas.conform_to_schema(self.spark.read.parquet(path), schema, name)

    def _locate(self, name: str) -> str:
        if path := self._find(name):
            return path
        raise FileNotFoundError(
            f"{self.folder} holds neither {name}.parquet nor {name}.csv"
        )

    def _find(self, name: str) -> str | None:
        paths = [
            f"{self.folder}/{name}.{extension}" for extension in ("parquet", "csv")
        ]
        return next(
            (path for path in paths if filesystem.exists(self.spark, path)), None
        )


def is_parquet_backed(df: DataFrame) -> bool:
    """Return whether all input files are Parquet, in which case a few rescans are cheaper than materializing."""
    return all(path.endswith(".parquet") for path in df.inputFiles())
