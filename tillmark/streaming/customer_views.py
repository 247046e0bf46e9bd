"""Incremental customer views over the cleaned lines, computed from aggregated activity rather than individual lines."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from math import dist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    datediff,
    expr,
    flatten,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tillmark.functions.dates import date_literal
from tillmark.models.churn import ChurnModel
from tillmark.models.segmentation import (
    CLUSTER_FEATURES,
    CustomerFeatureSpace,
    SegmentModel,
)
from tillmark.operators import activity, features, panel
from tillmark.operators.cleaning import date_range
from tillmark.operators.joins import prefilter_with_bloom
from tillmark.operators.panel import PREDICTION_DAYS, Snapshots
from tillmark.sources import schemas
from tillmark.sources.batches import BATCH_COLUMN, NO_BATCH
from tillmark.sources.literals import literal_table
from tillmark.sources.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, INT, STRING, columns
from tillmark.streaming.lines import CleanLinesTable, LineIncrement, IncrementalLineView


class FirstCategoryPurchases(IncrementalLineView):
    """The first purchase date per customer and category, stored to avoid rescanning the lines in every batch."""

    name = "first_categories"
    schema = columns(customer_id=STRING, category=STRING, day=DATE)
    pair = ("customer_id", "category")

    def changes(self, increment: LineIncrement) -> DataFrame:
        return activity.get_first_purchases(increment.added, "category")

    def read(self) -> DataFrame:
        return self._earliest(self.table.read())

    def fresh_and_known(self, increment: LineIncrement) -> tuple[DataFrame, DataFrame]:
        """Return the increment's first purchases and the previously stored ones that may share their keys."""
        existing = prefilter_with_bloom(
            self.table.read(through=increment.seen),
            increment.added,
            self.pair,
            increment.rows,
        )
        return self._earliest(
            self.table.read(increment.seen, increment.through)
        ), self._earliest(existing)

    def _earliest(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.pair).agg(F.min("day").alias("day"))


class DailyActivity(IncrementalLineView):
    """An append-only view of activity aggregated by customer and day.

    The first batch, which may span years, sets ``is_past`` on days permanently outside the customer's recent window.
    """

    name = "customer_activity"
    schema = columns(activity.SCHEMA, is_past=BOOLEAN)

    def __init__(self, lines: CleanLinesTable):
        super().__init__(lines)
        self._categories = FirstCategoryPurchases(lines)

    def sources(self) -> list[IncrementalLineView]:
        return [self._categories]

    def changes(self, increment: LineIncrement) -> DataFrame:
        if increment.is_first:
            is_past = (
                datediff(F.max("day").over(Window.partitionBy("customer_id")), "day")
                >= activity.RECENT_DAYS
            )
            return activity.summarise_days(
                increment.added,
                lambda daily_df: daily_df.withColumn("is_past", is_past),
            )
        orders = [
            activity.get_first_purchases(df, "order_id")
            for df in (increment.added, increment.same_orders())
        ]
        return activity.aggregate_by_day(
            activity.build_line_entries(increment.added)
            .union(activity.build_first_purchase_adjustments(*orders, "new_orders"))
            .union(
                activity.build_first_purchase_adjustments(
                    *self._categories.fresh_and_known(increment), "new_categories"
                )
            )
        ).withColumn("is_past", lit(False))

    def read(self) -> DataFrame:
        return self.table.read().drop("is_past")

    def date_range(
        self, after: int = NO_BATCH, through: int | None = None
    ) -> tuple[date | None, date | None]:
        """Return the earliest and latest activity dates in a range of batches."""
        return tuple(
            self.table.read(after, through).agg(F.min("day"), F.max("day")).first()
        )


class CustomerTotals(IncrementalLineView):
    """The state needed to compute features: each customer's running totals and daily spend for their last 30 days.

    A batch reads and writes rows only for the customers it affects. ``read`` returns RFM metrics for buyers.
    """

    name = "customer_totals"
    schema = columns(
        customer_id=STRING,
        first_purchase=DATE,
        last_purchase=DATE,
        frequency=BIGINT,
        monetary=DOUBLE,
        n_categories=BIGINT,
        n_line_items=BIGINT,
        n_returns=BIGINT,
        last_active=DATE,
        recent=ArrayType(columns(day=DATE, spend=DOUBLE)),
    )
    key = ("customer_id",)

    def __init__(self, lines: CleanLinesTable):
        super().__init__(lines)
        self._activity = DailyActivity(lines)

    def sources(self) -> list[IncrementalLineView]:
        return [self._activity]

    def changes(self, increment: LineIncrement) -> DataFrame:
        daily_df = self._activity.table.read(increment.seen, increment.through)
        recent_spend = collect_list(
            when(expr("is_past IS NOT TRUE"), struct("day", "spend"))
        )
        deltas = activity.totals(
            daily_df, F.max("day").alias("last_active"), recent_spend.alias("recent")
        )
        totals = activity.merge_partial_totals(
            deltas.unionByName(self.table.current(among=daily_df)),
            F.max("last_active").alias("last_active"),
            flatten(collect_list("recent")).alias("recent"),
        )
        recent_days = f"filter(array_distinct(recent.day), day -> datediff(last_active, day) < {activity.RECENT_DAYS})"
        spend = "aggregate(recent, 0D, (total, entry) -> total + if(entry.day = day, entry.spend, 0))"
        spend_by_day = f"transform(sort_array({recent_days}), day -> named_struct('day', day, 'spend', {spend}))"
        return totals.withColumn("recent", expr(spend_by_day))

    def read(self) -> DataFrame:
        """Return RFM metrics for buyers. Recency changes daily for every customer, so it is computed on read."""
        recency = datediff(date_literal(self._today()), "last_purchase").alias(
            "recency_days"
        )
        buyers = self.table.current().filter("frequency > 0")
        return buyers.select(
            "customer_id",
            "first_purchase",
            "last_purchase",
            recency,
            "frequency",
            "monetary",
            "n_returns",
        )

    def current_features(self, customers: DataFrame) -> tuple[DataFrame, date | None]:
        """Return every customer's features as of the latest activity date, along with that date."""
        as_of_date = self._today()
        totals = customers.join(self.table.current(), "customer_id", "left")
        return (
            features.from_running_totals(totals, date_literal(as_of_date)),
            as_of_date,
        )

    def _today(self) -> date | None:
        return self.table.read().agg(F.max("last_active")).first()[0]


class ChurnScores(IncrementalLineView):
    """The churn probability of each buyer with delivered lines, as of that buyer's last activity date."""

    name = "churn_scores"
    schema = columns(
        customer_id=STRING,
        as_of=DATE,
        frequency=BIGINT,
        monetary=DOUBLE,
        probability=DOUBLE,
    )
    key = ("customer_id",)

    def __init__(self, lines: CleanLinesTable, customers: DataFrame, model: ChurnModel):
        super().__init__(lines)
        self._totals = CustomerTotals(lines)
        self._customers = customers
        self._model = model

    def sources(self) -> list[IncrementalLineView]:
        return [self._totals]

    def changes(self, increment: LineIncrement) -> DataFrame:
        totals = self._totals.table.current(
            among=increment.added.filter("first_received_at IS NOT NULL")
        )
        matched_buyers = totals.filter("frequency > 0").join(
            self._customers, "customer_id"
        )
        return self._model.score(
            features.from_running_totals(matched_buyers, col("last_active"), "as_of")
        )

    def read(self) -> DataFrame:
        return self.table.current()


class ChurnPanel(IncrementalLineView):
    """The churn panel. Each batch writes new snapshots in full, plus the rows it may affect in existing snapshots.

    ``customers`` is only required to refresh the view.
    """

    name = "churn_panel"
    schema = columns(schemas.PANEL, previous_future_churn=INT)
    partition_by = "t0"
    key = ("t0", "customer_id")

    def __init__(self, lines: CleanLinesTable, customers: DataFrame | None = None):
        super().__init__(lines)
        self._activity = DailyActivity(lines)
        self._customers = customers

    def sources(self) -> list[IncrementalLineView]:
        return [self._activity]

    def changes(self, increment: LineIncrement) -> DataFrame:
        daily_df = self._activity.table.read(through=increment.through)
        snapshots = self._snapshots(increment.through)
        if increment.is_first:
            panel_df = panel.build_from_activity(daily_df, self._customers, snapshots)
            return panel_df.withColumn("previous_future_churn", col("future_churn"))

        stored = self._snapshots(increment.seen)
        # A line that predates the history shifts every snapshot date, so all snapshots are treated as new.
        stored = replace(
            snapshots, count=stored.count if stored.first == snapshots.first else 0
        )
        min_date, _ = self._activity.date_range(increment.seen, increment.through)
        affected = stored.since(min_date - timedelta(PREDICTION_DAYS))
        new = snapshots.without_first(stored.count)
        panel_df = literal_table(daily_df.sparkSession, [], schemas.PANEL)
        if affected.count:
            affected_activity = prefilter_with_bloom(
                daily_df, increment.added, ["customer_id"], increment.rows
            )
            panel_df = panel_df.union(
                panel.build_from_activity(affected_activity, self._customers, affected)
            )
        if new.count:
            panel_df = panel_df.union(
                panel.build_from_activity(daily_df, self._customers, new)
            )
        previous_df = self.table.current().filter(
            col("t0").isin(affected.dates() + new.dates())
        )
        previous_labels = previous_df.selectExpr(
            "t0", "customer_id", "future_churn AS previous_future_churn"
        )
        return panel_df.join(previous_labels, list(self.key), "left").hint(
            "rebalance", "t0"
        )

    def read(self) -> DataFrame:
        """Return the panel. ``previous_future_churn`` is the label before the latest batch, usually unchanged."""
        batch_id = self.table.last()
        panel_df = self.table.current(with_batch=True).filter(
            col("t0").isin(self._snapshots(batch_id).dates())
        )
        previous = when(
            col(BATCH_COLUMN) == batch_id, col("previous_future_churn")
        ).otherwise(col("future_churn"))
        return panel_df.withColumn("previous_future_churn", previous).drop(BATCH_COLUMN)

    def _snapshots(self, through: int) -> Snapshots:
        return Snapshots.spanning(*self._activity.date_range(through=through))


class SegmentCentroids(IncrementalLineView):
    """Segment centroids, updated with one k-means iteration per batch.

    Each iteration includes all customers, because the features of inactive customers drift too. Cluster IDs
    and names are stable, and the stored batches record each centroid's history.
    """

    name = "segment_centres"
    schema = columns(
        cluster=INT,
        segment=STRING,
        as_of=DATE,
        customers=BIGINT,
        **dict.fromkeys(CLUSTER_FEATURES, DOUBLE),
        drift=DOUBLE,
        centre=ArrayType(DOUBLE),
    )

    def __init__(
        self, lines: CleanLinesTable, customers: DataFrame, model: SegmentModel
    ):
        super().__init__(lines)
        self._totals = CustomerTotals(lines)
        self._customers = customers
        self._model = model

    def sources(self) -> list[IncrementalLineView]:
        return [self._totals]

    def model(self) -> SegmentModel:
        """Return the saved model with the latest centroids."""
        centroids = sorted(self.table.newest().select("cluster", "centre").collect())
        return replace(
            self._model, means=[row.centre for row in centroids] or self._model.means
        )

    def changes(self, increment: LineIncrement) -> DataFrame:
        model = self.model()
        if increment.is_first and self._totals.table.last() > increment.through:
            # The totals are shared with other views and already include batches after the initial history.
            _, as_of_date = date_range(increment.added)
            features_df = features.as_of(increment.added, self._customers, as_of_date)
        else:
            features_df, as_of_date = self._totals.current_features(self._customers)
        points = CustomerFeatureSpace.of(features_df, model.scaling).points
        mean = array(*[avg(axis) for axis in points.axes])
        cluster_stats = points.table.groupBy(points.nearest(model.means)).agg(
            count("*"), mean
        )
        updated_clusters = {
            cluster: (size, centroid)
            for cluster, size, centroid in cluster_stats.collect()
        }
        rows = []
        for cluster, (name, initial) in enumerate(zip(model.names, self._model.means)):
            size, centroid = updated_clusters.get(cluster, (0, model.means[cluster]))
            rows.append(
                (
                    cluster,
                    name,
                    as_of_date,
                    size,
                    *model.scaling.unscale(centroid),
                    dist(initial, centroid),
                    centroid,
                )
            )
        return literal_table(features_df.sparkSession, rows, self.schema)

    def read(self) -> DataFrame:
        """Return the unscaled centroids, with ``drift`` from their initial positions in standard deviations."""
        return self.table.newest().drop("centre").orderBy("cluster")
