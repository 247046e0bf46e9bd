"""The customer list, maintained from updates that may be duplicated or arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, struct, when

from tillmark.sources import schemas
from tillmark.sources.batches import BatchTable
from tillmark.sources.store import Store

_STORED_SCHEMA = schemas.columns(schemas.CUSTOMER_UPDATES, origin=schemas.STRING)


class CustomerList:
    """A versioned customer table. The first batch is the initial load; later batches hold upserted records."""

    def __init__(self, store: Store):
        self.table = BatchTable(
            store, "customer_versions", _STORED_SCHEMA, key=["customer_id"]
        )

    def start(self, customers: DataFrame) -> None:
        """Write the initial customer list, unless the table is already initialized."""
        if not self.table.is_started():
            null_version_exprs = [
                "bigint(NULL) AS update_id",
                "cast(NULL AS timestamp_ntz) AS updated_at",
            ]
            self.table.append(
                customers.selectExpr("*", *null_version_exprs, "'kept' AS origin")
            )

    def upsert(self, updates: DataFrame) -> None:
        """Upsert each customer's latest update, by timestamp and then ID, if it is newer than the stored record."""
        self.table.compact_if_due()
        version = struct("updated_at", "update_id")
        record = struct(*schemas.CUSTOMER_UPDATES.names)
        latest = (
            updates.groupBy("customer_id")
            .agg(max_by(record, version).alias("record"))
            .select("record.*")
        )
        stored = (
            self.table.read()
            .join(updates.select("customer_id").distinct(), "customer_id", "left_semi")
            .groupBy("customer_id")
            .agg(
                F.max(version).alias("stored_version"),
                F.max(col("origin") != "inserted").alias("was_listed"),
            )
        )
        # Nulls sort first within a struct, so any update is newer than a record from the initial load.
        is_newer = isnull("stored_version") | (version > col("stored_version"))
        origin = when(col("was_listed"), "updated").otherwise("inserted")
        self.table.append(
            latest.join(stored, "customer_id", "left")
            .filter(is_newer)
            .withColumn("origin", origin)
        )

    def read(self) -> DataFrame:
        """Return the current records with their last update time and origin (kept, updated or inserted)."""
        return self.table.current().drop("update_id")
