"""Clean raw line items into transactions, with an audit trail of every change."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    nanvl,
    when,
    xxhash64,
)

from tillmark.functions.dates import month_label
from tillmark.functions.numbers import (
    double_literal,
    ratio_or_zero,
    round_money,
    sum_or_zero,
)
from tillmark.functions.text import normalise_label
from tillmark.operators import joins, partitioning
from tillmark.operators.quantiles import column_quantiles, series_quantiles
from tillmark.sources import schemas
from tillmark.sources.scratch import materialize

LINE_COLUMNS = schemas.RAW_LINES.names
UNKNOWN_REGION = "Unknown"
QUARTILES = (0.25, 0.75)
# IQR multiplier for the outlier fences: wide enough to allow expensive products but still catch misplaced decimals.
FENCE_WIDTH = 3


@dataclass(frozen=True)
class PriceFences:
    """Tukey fences for price outliers. If the quartiles are missing, no price is capped."""

    q1: float | None
    q3: float | None

    @property
    def lower(self) -> float | None:
        return (
            None
            if self.q1 is None
            else max(self.q1 - FENCE_WIDTH * (self.q3 - self.q1), 0.0)
        )

    @property
    def upper(self) -> float | None:
        return None if self.q1 is None else self.q3 + FENCE_WIDTH * (self.q3 - self.q1)

    def clamp(self, price: Column) -> Column:
        return clamp_price(
            price, double_literal(self.lower), double_literal(self.upper)
        )

    def exclude(self, price: Column) -> Column:
        """Return whether the price is strictly outside the fences; false for a null price."""
        in_range = price.between(double_literal(self.lower), double_literal(self.upper))
        return coalesce(~in_range, lit(False))


NO_FENCES = PriceFences(None, None)


def clamp_price(price: Column, lower: Column, upper: Column) -> Column:
    """Clamp the price to the bounds. Null bounds are ignored, and a null price stays null."""
    return when(price.isNotNull(), greatest(least(price, upper), lower))


def raw_price() -> Column:
    """Return the raw unit price, with NaN converted to null."""
    return nanvl("unit_price", double_literal(None))


def filled_region() -> Column:
    return coalesce("region", lit(UNKNOWN_REGION))


def distinct_lines(raw: DataFrame) -> DataFrame:
    """Deduplicate raw lines, recording the number of occurrences in ``copies``."""
    lines = schemas.conform_to_schema(raw, schemas.RAW_LINES, "raw line items")
    # Map-side aggregation would buffer every scanned line. An order's lines compress well when colocated.
    return _count_copies(lines.repartition("order_id", "customer_id", "order_date"))


def materialize_distinct_lines(raw: DataFrame, in_place: bool = False) -> DataFrame:
    """Deduplicate like ``distinct_lines`` and materialize the result for reuse.

    For large tables, line hashes are shuffled instead of lines, and only lines with a repeated hash are compared in
    full. If there are too many repeated hashes to broadcast, a Bloom filter is used, which adds a few false positives.
    ``in_place`` materializes only the compared lines and rereads the rest from ``raw``; use it for only a few passes.
    """
    lines = schemas.conform_to_schema(raw, schemas.RAW_LINES, "raw line items")
    row_count = lines.count()
    row_hash = xxhash64(*LINE_COLUMNS)
    if row_count <= partitioning.ROWS_PER_TASK:
        return materialize(_count_copies(lines))
    hashes = partitioning.repartition_by_key(
        lines.select(row_hash.alias("digest")), "digest", row_count
    )
    duplicate_hashes = materialize(
        hashes.groupBy("digest").count().filter("count > 1").select("digest")
    )
    if (duplicate_hash_count := duplicate_hashes.count()) > joins.MAX_BROADCAST_KEYS:
        bloom_filter, might_contain = joins.build_bloom_filter(
            duplicate_hashes, col("digest"), duplicate_hash_count
        )
        joined = lines.withColumn("digest", row_hash).join(
            bloom_filter, might_contain, "left"
        )
        flagged = joined.select(*LINE_COLUMNS, col("sieve_word").alias("digest"))
    else:
        flagged = lines.join(
            broadcast(duplicate_hashes), row_hash == col("digest"), "left"
        )
    if not in_place:
        flagged = materialize(flagged)
    # Adding zero normalises a price of -0.0 to 0.0, matching groupBy.
    normalised_columns = {
        "unit_price": col("unit_price") + 0.0,
        "copies": lit(1).cast("bigint"),
    }
    unique_lines = (
        flagged.filter("digest IS NULL").drop("digest").withColumns(normalised_columns)
    )
    return unique_lines.unionByName(
        materialize(distinct_lines(flagged.filter("digest IS NOT NULL")))
    )


def apply_cleaning_rules(lines: DataFrame, fences: PriceFences) -> DataFrame:
    """Apply the row-level cleaning rules. Columns outside the raw schema are passed through."""
    price = fences.clamp(raw_price())
    return lines.withColumns(
        {
            "category": normalise_label(col("category")),
            # The absolute value of the minimum int overflows; return null rather than fail the job.
            "quantity": F.abs(col("quantity").cast("bigint")).try_cast("int"),
            "unit_price": price,
            "region": filled_region(),
            "is_return": col("quantity") < 0,
            "line_revenue": col("quantity") * price,
            "order_year_month": month_label("order_date"),
        }
    )


def filter_purchases(transactions: DataFrame) -> DataFrame:
    """Filter out returns from cleaned transactions."""
    return transactions.filter(~col("is_return"))


def filter_raw_purchases(raw: DataFrame) -> DataFrame:
    """Filter out returns from raw lines."""
    return raw.filter(col("quantity") >= 0)


def date_range(lines: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest order dates."""
    return tuple(lines.agg(F.min("order_date"), F.max("order_date")).first())


def latest_date(lines: DataFrame) -> Column:
    """Return the latest order date as a scalar subquery."""
    return lines.agg(F.max("order_date")).scalar()


def clean(raw: DataFrame) -> DataFrame:
    """Return the cleaned transactions, for callers that do not need the audit trail."""
    return CleaningRun.of(raw).transactions()


@dataclass(frozen=True)
class PriceDistribution:
    """Distinct line counts by price, used to compute the fences and audit report without materializing the lines."""

    counts: DataFrame
    fences: PriceFences

    @classmethod
    def of(cls, raw: DataFrame) -> PriceDistribution:
        counts = materialize(_count_by_price(distinct_lines(raw)))
        weighted_prices = counts.selectExpr(
            "0 AS series", "unit_price AS value", "lines AS weight"
        )
        (quartiles,) = series_quantiles(weighted_prices, 1, QUARTILES)
        return cls(counts, PriceFences(*quartiles.values))

    def audit_report(self) -> DataFrame:
        """Return a single row with counts of each kind of cleaning change."""
        rows_in = sum_or_zero("copies")
        rows_out = sum_or_zero("lines")
        return self.counts.agg(
            rows_in.alias("rows_in"),
            rows_out.alias("rows_out"),
            (rows_in - rows_out).alias("duplicates_removed"),
            sum_or_zero("returns").alias("negative_quantity_rows_fixed"),
            sum_or_zero("without_region").alias("region_nulls_filled"),
            _count_lines_where(self.fences.exclude(raw_price())).alias(
                "outliers_capped"
            ),
            ratio_or_zero(100 * (rows_in - rows_out), rows_in).alias("pct_removed"),
        )

    def fence_report(self) -> DataFrame:
        """Return the quartiles, the fences and the number of outliers beyond each fence."""
        lower = double_literal(self.fences.lower)
        upper = double_literal(self.fences.upper)
        return self.counts.agg(
            _count_lines_where(raw_price().isNotNull()).alias("prices"),
            double_literal(self.fences.q1).alias("q1"),
            double_literal(self.fences.q3).alias("q3"),
            lower.alias("lower_fence"),
            upper.alias("upper_fence"),
            _count_lines_where(raw_price() < lower).alias("prices_below"),
            _count_lines_where(raw_price() > upper).alias("prices_above"),
        )


@dataclass(frozen=True)
class CleaningRun:
    """A cleaning run over a raw table. All outputs share one materialized copy of the deduplicated lines."""

    lines: DataFrame
    fences: PriceFences

    @classmethod
    def of(cls, raw: DataFrame, in_place: bool = False) -> CleaningRun:
        lines = materialize_distinct_lines(raw, in_place)
        (quartiles,) = column_quantiles(lines, [col("unit_price")], QUARTILES)
        return cls(lines, PriceFences(*quartiles.values))

    def transactions(self) -> DataFrame:
        """Return one cleaned row per distinct raw line."""
        return apply_cleaning_rules(self.lines, self.fences).select(
            schemas.TRANSACTIONS.names
        )

    def audit_report(self) -> DataFrame:
        """Return a single row with counts of each kind of cleaning change."""
        return PriceDistribution(
            _count_by_price(self.lines), self.fences
        ).audit_report()

    def change_log(self) -> DataFrame:
        """Return the distinct raw lines affected by cleaning, with the changes applied to each."""
        category = normalise_label(col("category"))
        return self.lines.select(
            *LINE_COLUMNS,
            (col("copies") - 1).alias("copies_removed"),
            (col("quantity") < 0).alias("is_return"),
            isnull("region").alias("region_filled"),
            (~category.eqNullSafe(col("category"))).alias("category_changed"),
            self.fences.exclude(raw_price()).alias("price_capped"),
            category.alias("clean_category"),
            self.fences.clamp(raw_price()).alias("clean_unit_price"),
        ).filter(
            "copies_removed > 0 OR is_return OR region_filled OR price_capped OR category_changed"
        )

    def capped_by_product(self, products: DataFrame) -> DataFrame:
        """Return the purchase revenue removed by price capping for each product, along with its list price."""
        is_capped = self.fences.exclude(raw_price())
        revenue_removed = col("quantity") * (
            raw_price() - self.fences.clamp(raw_price())
        )
        return (
            filter_raw_purchases(self.lines)
            .groupBy("product_id")
            .agg(
                count("*").alias("lines"),
                count_if(is_capped).alias("capped_lines"),
                round_money(F.sum(when(is_capped, revenue_removed))).alias(
                    "revenue_removed"
                ),
            )
            .filter("capped_lines > 0")
            .join(
                products.select("product_id", col("unit_price").alias("list_price")),
                "product_id",
                "left",
            )
            .withColumn(
                "list_price_above_fence",
                col("list_price") > double_literal(self.fences.upper),
            )
        )


def _count_copies(lines: DataFrame) -> DataFrame:
    return lines.groupBy(LINE_COLUMNS).agg(count("*").alias("copies"))


def _count_by_price(lines: DataFrame) -> DataFrame:
    return lines.groupBy("unit_price").agg(
        count("*").alias("lines"),
        F.sum("copies").alias("copies"),
        count_if(col("quantity") < 0).alias("returns"),
        count_if(isnull("region")).alias("without_region"),
    )


def _count_lines_where(price_condition: Column) -> Column:
    return sum_or_zero(when(price_condition, col("lines")))
