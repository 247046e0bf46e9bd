"""Temporal train/validation/test split of a churn panel, so evaluation dates always follow training dates."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillmark.errors import InsufficientDataError
from tillmark.functions.dates import date_literal
from tillmark.sources.literals import literal_table

# Percentages of snapshot dates used for training and validation; the remainder is the test set.
TRAIN_PERCENT = 60
VAL_PERCENT = 20


@dataclass(frozen=True)
class Period:
    """Consecutive panel snapshots, each with its date ``t0`` and counts of ``rows`` and ``churners``."""

    snapshots: tuple[Row, ...]

    def __add__(self, later: Period) -> Period:
        return Period(self.snapshots + later.snapshots)

    @property
    def dates(self) -> list[date]:
        return [snapshot.t0 for snapshot in self.snapshots]

    @property
    def first(self) -> date | None:
        return min(self.dates, default=None)

    @property
    def last(self) -> date | None:
        return max(self.dates, default=None)

    @property
    def rows(self) -> int:
        return sum(snapshot.rows for snapshot in self.snapshots)

    @property
    def churners(self) -> int:
        return sum(snapshot.churners for snapshot in self.snapshots)

    @property
    def churn_rate(self) -> float | None:
        return self.churners / self.rows if self.rows else None

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.churners < self.rows

    def require_both_classes(self, name: str) -> None:
        if not self.has_both_classes:
            raise InsufficientDataError(
                f"the {name} rows must hold both customers who churn and customers who stay, "
                f"but {self.churners:,} of {self.rows:,} churn"
            )

    def where(self, predicate: Callable[[date], bool]) -> Period:
        return Period(
            tuple(snapshot for snapshot in self.snapshots if predicate(snapshot.t0))
        )

    def holds_row(self) -> Column:
        return col("t0").between(date_literal(self.first), date_literal(self.last))

    def of(self, panel: DataFrame) -> DataFrame:
        """Filter the panel to this period. Partition pruning applies when the panel is read from storage."""
        return panel.filter(self.holds_row())


@dataclass(frozen=True)
class TemporalSplit:
    train: Period
    val: Period
    test: Period

    @classmethod
    def of(cls, panel: DataFrame) -> TemporalSplit:
        """Split the panel's dates chronologically. Training and validation each get at least one, if available."""
        counts = panel.groupBy("t0").agg(
            count("*").alias("rows"), F.sum("future_churn").alias("churners")
        )
        snapshots = tuple(sorted(counts.collect()))
        val_start = max(1, len(snapshots) * TRAIN_PERCENT // 100)
        test_start = val_start + max(1, len(snapshots) * VAL_PERCENT // 100)
        train = snapshots[:val_start]
        val = snapshots[val_start:test_start]
        test = snapshots[test_start:]
        return cls(Period(train), Period(val), Period(test))

    @property
    def before_test(self) -> Period:
        return self.train + self.val

    @property
    def whole(self) -> Period:
        return self.before_test + self.test

    def label(self) -> Column:
        """Return the name of the split that each panel row belongs to."""
        return (
            when(self.train.holds_row(), "train")
            .when(self.val.holds_row(), "val")
            .otherwise("test")
        )

    def periods(self) -> dict[str, Period]:
        return {"train": self.train, "val": self.val, "test": self.test}

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the date range, size and churn rate of each period."""
        rows = [
            (name, len(p.snapshots), p.first, p.last, p.rows, p.churn_rate)
            for name, p in self.periods().items()
        ]
        schema = "split string, snapshots bigint, first_t0 date, last_t0 date, panel_rows bigint, churn_rate double"
        return literal_table(spark, rows, schema)

    def __str__(self) -> str:
        return "; ".join(
            f"{name} {p.first} to {p.last}, {p.rows:,} rows"
            for name, p in self.periods().items()
        )
