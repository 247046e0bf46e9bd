"""The churn panel: active customers at regular snapshot dates, labelled by whether they subsequently churned."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    isnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillmark.errors import DataQualityError, InsufficientDataError
from tillmark.functions.dates import date_literal
from tillmark.operators import activity, features
from tillmark.operators.cleaning import date_range
from tillmark.operators.rfm import CHURN_DAYS, is_active_buyer
from tillmark.sources import schemas
from tillmark.sources.literals import literal_table

# Minimum history before the first snapshot, interval between snapshots, and label window length, in days.
MIN_HISTORY_DAYS = 180
STRIDE_DAYS = 45
PREDICTION_DAYS = 90


@dataclass(frozen=True)
class Snapshots:
    """A schedule of ``count`` snapshot dates, ``stride`` days apart and indexed from 0."""

    first: date
    count: int
    stride: int

    @classmethod
    def spanning(
        cls, earliest: date | None, latest: date | None, stride: int = STRIDE_DAYS
    ) -> Snapshots:
        """Return all snapshots in the date range that have enough history and a complete label window."""
        required_days = MIN_HISTORY_DAYS + PREDICTION_DAYS
        span_days = (latest - earliest).days if earliest else 0
        if span_days < required_days:
            raise InsufficientDataError(
                f"the history spans {span_days} days, but one churn snapshot needs {required_days}: "
                f"{MIN_HISTORY_DAYS} before it and {PREDICTION_DAYS} after it"
            )
        return cls(
            earliest + timedelta(MIN_HISTORY_DAYS),
            (span_days - required_days) // stride + 1,
            stride,
        )

    def dates(self) -> list[date]:
        return [
            self.first + timedelta(index * self.stride) for index in range(self.count)
        ]

    def since(self, day: date) -> Snapshots:
        """Return the snapshots on or after ``day``."""
        return self.without_first(sum(t0 < day for t0 in self.dates()))

    def without_first(self, offset: int) -> Snapshots:
        return Snapshots(
            self.first + timedelta(offset * self.stride),
            self.count - offset,
            self.stride,
        )

    def date_of(self, index: Column) -> Column:
        return date_add(date_literal(self.first), index * self.stride)

    def next_number(self, day: Column) -> Column:
        """Return the index of the first snapshot on or after ``day``; at least ``count`` if there is none."""
        return greatest(ceil(self._strides_to(day)), lit(0)).cast("int")

    def numbers_between(self, start: Column, end: Column | None = None) -> Column:
        """Return an array of snapshot indices from ``start`` through ``end`` or the last snapshot; null if none."""
        first_index = self.next_number(start)
        last_index = lit(self.count - 1)
        if end is not None:
            last_index = least(last_index, floor(self._strides_to(end)).cast("int"))
        return when(first_index <= last_index, sequence(first_index, last_index))

    def _strides_to(self, day: Column) -> Column:
        return datediff(day, date_literal(self.first)) / self.stride


def build_from_history(
    transactions: DataFrame, customers: DataFrame, stride: int = STRIDE_DAYS
) -> DataFrame:
    """Build the panel for every snapshot that fits within the transaction history."""
    return build(
        transactions, customers, Snapshots.spanning(*date_range(transactions), stride)
    )


def build(
    transactions: DataFrame, customers: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Build one row per snapshot ``t0`` and active buyer, with features as of ``t0`` and the churn label."""
    # Lines after the last label window cannot affect the panel, so filter them out before the shuffle.
    window_end = snapshots.first + timedelta(
        (snapshots.count - 1) * snapshots.stride + PREDICTION_DAYS
    )
    history = transactions.filter(
        (col("order_date") <= date_literal(window_end)) | isnull("order_date")
    )
    return activity.summarise_days(
        history, lambda days: _build_from_daily_activity(days, customers, snapshots)
    )


def build_from_activity(
    entries: DataFrame, customers: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Like ``build``, but from activity pre-aggregated to a few entries per customer and day."""
    return _build_from_daily_activity(
        activity.aggregate_by_day(entries.repartition("customer_id")),
        customers,
        snapshots,
    )


def _build_from_daily_activity(
    daily_activity: DataFrame, customers: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Build panel rows from daily customer activity.

    A customer's totals are valid from one active day until the next, so each day emits the snapshots in that
    interval. The history is scanned once regardless of the number of snapshots, and only eligible rows are generated.
    """
    window = activity.customer_date_window()
    states = activity.with_running_totals(
        daily_activity,
        next_day=lead("day").over(window),
        next_purchase=F.min(activity.purchase_day()).over(
            window.rangeBetween(1, CHURN_DAYS + PREDICTION_DAYS)
        ),
        recent=collect_list(struct("day", "spend")).over(
            window.rangeBetween(1 - activity.RECENT_DAYS, 0)
        ),
    )
    totals = _expand_to_snapshots(states, customers, snapshots).withColumn(
        "spend_last_30d", activity.recent_spend()
    )
    return features.from_totals(totals, "as_of AS t0", "future_churn").select(
        schemas.PANEL.names
    )


def labels(
    purchases: DataFrame, customers: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Compute the panel's ``t0``, ``customer_id`` and ``future_churn`` from purchase dates, without the features."""
    next_day = lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    days = purchases.select("customer_id", col("order_date").alias("day")).distinct()
    states = days.withColumns(
        {"last_purchase": col("day"), "next_day": next_day, "next_purchase": next_day}
    )
    return _expand_to_snapshots(states, customers, snapshots).selectExpr(
        "as_of AS t0", "customer_id", "future_churn"
    )


def overview(panel: DataFrame) -> DataFrame:
    """Return the panel's size and overall churn rate as a single row."""
    return panel.agg(
        F.count("*").alias("panel_rows"),
        count_distinct("t0").alias("snapshots"),
        count_distinct("customer_id").alias("customers"),
        avg("future_churn").alias("churn_rate"),
    )


def summarize_by_snapshot(panel: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Return the row count, churn rate and new customer count per snapshot, including empty snapshots."""
    is_new = col("t0") == F.min("t0").over(Window.partitionBy("customer_id"))
    counts = (
        panel.withColumn("is_new", is_new)
        .groupBy("t0")
        .agg(
            F.count("*").alias("panel_rows"),
            F.sum("future_churn").alias("churners"),
            avg("future_churn").alias("churn_rate"),
            count_if("is_new").alias("new_customers"),
        )
    )
    calendar = literal_table(
        panel.sparkSession,
        [
            (t0, number, t0 + timedelta(PREDICTION_DAYS))
            for number, t0 in enumerate(snapshots.dates(), 1)
        ],
        "t0 date, snapshot_no int, window_end date",
    )
    return (
        calendar.join(counts, "t0", "left")
        .fillna(0, ["panel_rows", "churners", "new_customers"])
        .orderBy("t0")
    )


def validate_rows(panel: DataFrame) -> None:
    """Raise ``DataQualityError`` if any row leaks future data, is ineligible or has an invalid label."""
    is_valid = (
        (col("last_purchase") <= col("t0"))
        & is_active_buyer()
        & col("future_churn").isin(0, 1)
    )
    invalid_count = panel.filter(~is_valid.eqNullSafe(True)).count()
    if invalid_count:
        raise DataQualityError(
            f"{invalid_count:,} panel rows have a purchase after t0, recency above {CHURN_DAYS} days, "
            "no order, or a label other than 0 or 1"
        )


def _expand_to_snapshots(
    states: DataFrame, customers: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Explode each daily state into one row per snapshot ``as_of`` at which it is valid and the customer is active."""
    valid_until = least(date_sub("next_day", 1), date_add("last_purchase", CHURN_DAYS))
    has_repurchased = datediff("next_purchase", "as_of") <= PREDICTION_DAYS
    return (
        states.filter("last_purchase IS NOT NULL")
        .join(customers, "customer_id")
        .withColumn(
            "snapshot", explode(snapshots.numbers_between(col("day"), valid_until))
        )
        .withColumn("as_of", snapshots.date_of(col("snapshot")))
        .filter("signup_date <= as_of")
        .withColumn("future_churn", when(has_repurchased, 0).otherwise(1))
    )
