"""Deduplication tests for too many duplicates to broadcast, with thresholds lowered so a few rows exceed them."""

import pytest

from tests.support import line, table
from tillmark.operators import cleaning, joins, partitioning
from tillmark.sources import schemas


@pytest.mark.parametrize("in_place", [False, True])
def test_deduplication_skips_full_comparison_for_most_unique_lines(
    spark, monkeypatch, in_place
):
    original_distinct_lines = cleaning.distinct_lines
    compared_counts = []
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(
        cleaning,
        "distinct_lines",
        lambda df: compared_counts.append(df.count()) or original_distinct_lines(df),
    )
    raw_df = table(
        spark,
        [line(order_id) for order_id in [*range(2000), *range(100)]],
        schemas.RAW_LINES,
    )
    actual = (
        cleaning.materialize_distinct_lines(raw_df, in_place)
        .select("order_id", "copies")
        .collect()
    )
    assert sorted(actual) == [
        (order_id, 1 + (order_id < 100)) for order_id in range(2000)
    ]
    assert 200 <= sum(compared_counts) < 400
