"""Tests for batches too large to broadcast, with the threshold lowered so a few rows exceed it."""

import pytest
from pyspark.sql.functions import col, lit

from tillmark.operators import joins
from tillmark.streaming.lines import LineIncrement


@pytest.fixture(autouse=True)
def too_large_to_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)


def test_large_batch_prefilters_existing_orders_with_few_false_positives(spark):
    existing_df = spark.range(20_000).select(
        col("id").alias("order_id"), lit("2024-01").alias("order_year_month")
    )
    added_df = existing_df.filter("order_id % 40 = 0")
    matched_ids = [
        row.order_id
        for row in LineIncrement(0, 1, added_df, existing_df, added_df.limit(0))
        .same_orders()
        .collect()
    ]
    assert (
        set(matched_ids) >= set(range(0, 20_000, 40))
        and len(matched_ids) == len(set(matched_ids)) < 2000
    )


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "MAX_SIEVE_WORDS", words)
    df = spark.range(3000).selectExpr(
        "id", "nullif(id % 1000, 0) AS number", "string(NULL) AS label"
    )
    filtered_df = joins.prefilter_with_bloom(
        df, df.filter("id < 100"), ["number", "label"], 100
    )
    assert (
        filtered_df.columns == df.columns
        and filtered_df.filter("id % 1000 < 100").count() == 300
    )
