"""Activity spells maintained incrementally from raw lines that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from tillmark.operators.cleaning import latest_date, filter_purchases
from tillmark.operators.joins import prefilter_with_bloom
from tillmark.operators.rfm import CHURN_DAYS
from tillmark.operators.spells import (
    build_activity_spells,
    order_steps,
    aggregate_steps,
)
from tillmark.sources.batches import BatchTable
from tillmark.sources.schemas import BIGINT, BOOLEAN, DATE, STRING, columns
from tillmark.sources.store import Store

_VISITS_SCHEMA = columns(
    customer_id=STRING, order_id=BIGINT, order_date=DATE, is_return=BOOLEAN
)
_DAILY_ACTIVITY_SCHEMA = columns(
    customer_id=STRING, day=DATE, order_seen_on=DATE, orders=BIGINT
)
_SPELLS_SCHEMA = columns(
    customer_id=STRING,
    spell_start=DATE,
    spell_end=DATE,
    purchase_days=BIGINT,
    orders=BIGINT,
    is_comeback=BOOLEAN,
)


class SpellTable:
    """Activity spells per customer. A batch recomputes all its customers' spells, as a late purchase can merge two."""

    def __init__(self, store: Store):
        self._visits = BatchTable(store, "order_days", _VISITS_SCHEMA)
        self._steps = BatchTable(store, "order_steps", _DAILY_ACTIVITY_SCHEMA)
        self._spells = BatchTable(store, "spells", _SPELLS_SCHEMA, key=["customer_id"])

    def absorb(self, raw_df: DataFrame, batch_id: int) -> None:
        """Ingest one batch of raw lines. Replaying a batch is idempotent."""
        for table in (self._visits, self._steps, self._spells):
            table.compact_if_due(before=batch_id)
        visits_df = (
            raw_df.withColumn("is_return", col("quantity") < 0)
            .select(_VISITS_SCHEMA.names)
            .distinct()
        )
        new_df = self._visits.write(batch_id, visits_df)
        changes_df = self._steps.write(
            batch_id,
            self._changed_steps(new_df, self._visits.read(through=batch_id - 1)),
        )
        affected_customers_df = changes_df.select("customer_id").distinct()
        candidate_steps_df = prefilter_with_bloom(
            self._steps.read(through=batch_id),
            changes_df,
            ["customer_id"],
            changes_df.count(),
        )
        steps_df = candidate_steps_df.join(
            affected_customers_df, "customer_id", "left_semi"
        )
        self._spells.write(batch_id, build_activity_spells(aggregate_steps(steps_df)))

    def read(self) -> DataFrame:
        """Return the current spells, computing ``has_lapsed`` on read because it depends on the latest date seen."""
        inactive_days = datediff(latest_date(self._visits.read()), "spell_end")
        return self._spells.current().withColumn(
            "has_lapsed", inactive_days > CHURN_DAYS
        )

    @staticmethod
    def _changed_steps(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return step deltas for the orders in ``new_df``: their current steps minus their previous steps."""
        row_count, min_order_id, max_order_id = new_df.agg(
            count("*"), F.min("order_id"), F.max("order_id")
        ).first()
        previous_df = filter_purchases(
            prefilter_with_bloom(
                existing_df.filter(col("order_id").between(min_order_id, max_order_id)),
                new_df,
                ["order_id"],
                row_count,
            )
        )
        retractions_df = order_steps(previous_df).withColumn("orders", -col("orders"))
        return aggregate_steps(
            order_steps(previous_df.union(filter_purchases(new_df))).union(
                retractions_df
            )
        )
