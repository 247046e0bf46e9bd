"""Tests for the large-table and skewed-customer code paths, with thresholds lowered so a few rows trigger them."""

import math

import pytest

from tests.support import assert_same_table, day, line, table
from tillmark.operators import cleaning, features, joins, partitioning
from tillmark.sources import schemas

pytestmark = pytest.mark.usefixtures("as_if_large")

LINES = [
    *[line(1)] * 3,
    *[line(2, price=math.nan), line(2, price=None)] * 2,
    line(3, price=0.0),
    line(3, price=-0.0),
    line(4, price=-0.0),
    # Hashing skips nulls, so these two distinct lines produce a hash collision.
    line(5, category="North", quantity=None, price=None, region=None),
    line(5, category=None, quantity=None, price=None, region="North"),
    line(6, "B", on=3, category="Toys"),
    line(6, "B", on=4, quantity=-1),
]


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_hash_deduplication_matches_group_by_all_columns(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    raw_df = table(spark, LINES, schemas.RAW_LINES)
    expected_df = (
        raw_df.groupBy(raw_df.columns).count().withColumnRenamed("count", "copies")
    )
    actual_df = cleaning.materialize_distinct_lines(raw_df)
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_lines_are_shuffled_once_without_map_side_aggregation(
    spark, as_on_a_cluster, capsys
):
    raw_df = table(spark, LINES, schemas.RAW_LINES)
    cleaning.distinct_lines(raw_df).explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    customers_df = table(spark, [("A", "regular", day(0), "North")], schemas.CUSTOMERS)
    features.as_of(
        cleaning.apply_cleaning_rules(raw_df, cleaning.NO_FENCES), customers_df, day(9)
    ).explain()
    plan = capsys.readouterr().out
    assert "Expand" not in plan and plan.count("Exchange") == 2


def test_skewed_customer_uses_distributed_aggregation_with_same_features(
    spark, monkeypatch
):
    lines_df = cleaning.apply_cleaning_rules(
        table(spark, LINES, schemas.RAW_LINES), cleaning.NO_FENCES
    )
    customers_df = table(
        spark,
        [(customer_id, "regular", day(0), "North") for customer_id in "ABC"],
        schemas.CUSTOMERS,
    )
    expected_df = features.as_of(lines_df, customers_df, day(9))
    monkeypatch.setattr(partitioning, "BUSY_LINES", 5)
    non_skewed_df = partitioning.aggregate_per_customer(
        lines_df, gathered=lambda df: df, spread=lambda df: df.limit(0)
    )
    assert [row.customer_id for row in non_skewed_df.collect()] == ["B", "B"]
    assert_same_table(features.as_of(lines_df, customers_df, day(9)), expected_df)
