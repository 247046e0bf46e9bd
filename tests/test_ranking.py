import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, ntile, rank, row_number

from tests.support import assert_same_table, table
from tillmark.operators import joins, ranking

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def tied_rows(spark):
    """Return skewed rows: a third share one value and a fifth are null, so both groups span several partitions."""
    rng = random.Random(4)
    values = (
        [7.0] * 700 + [None] * 400 + [float(rng.randrange(300)) for _ in range(1003)]
    )
    rng.shuffle(values)
    return table(spark, enumerate(values), "id int, value double")


def test_row_number_rank_and_ntile_match_global_window(tied_rows):
    sort_cols = [desc("value"), asc("id")]
    ranked_df = ranking.with_rank(tied_rows, "value", sort_cols)
    expected_df = tied_rows.withColumns(
        {
            "position": row_number().over(Window.orderBy(sort_cols)).cast("bigint"),
            "total_rows": lit(2103).cast("bigint"),
            "rank": rank().over(Window.orderBy(sort_cols[0])).cast("bigint"),
            "tile": ntile(10).over(Window.orderBy(sort_cols)),
        }
    )
    assert_same_table(
        ranked_df.withColumn(
            "tile", ranking.tile(col("position"), col("total_rows"), 10)
        ),
        expected_df,
    )


def test_tile_matches_ntile_for_small_row_counts(spark):
    df = table(
        spark,
        [(n, p) for n in range(1, 45) for p in range(1, n + 1)],
        "total long, position long",
    )
    expected = ntile(10).over(Window.partitionBy("total").orderBy("position"))
    comparison_df = df.select(
        ranking.tile(col("position"), col("total"), 10) == expected
    )
    assert {is_equal for (is_equal,) in comparison_df.collect()} == {True}


def test_running_sums_reset_per_group(tied_rows):
    df = tied_rows.selectExpr(
        "string(coalesce(value, -1) < 8) AS kind", "id", "bigint(id % 5) AS amount"
    )
    window = Window.partitionBy("kind")
    running_sum = F.sum("amount").over(window.orderBy(desc("id")))
    group_total = F.sum("amount").over(window)
    expected_df = df.withColumns(
        {"running_amount": running_sum, "total_amount": group_total}
    )
    assert_same_table(
        ranking.with_running_sums(df, "kind", desc("id"), ["amount"]), expected_df
    )


def test_salted_left_join_matches_plain_left_join(spark, tied_rows):
    lookup_df = table(
        spark,
        [(7.0, "hot"), (1.0, "cold"), (2.0, None), (999.0, "unused")],
        "value double, name string",
    )
    assert_same_table(
        joins.salted_left_join(tied_rows, lookup_df, "value", "id"),
        tied_rows.join(lookup_df, "value", "left"),
    )


def test_prefilter_by_keys_applies_only_within_broadcast_threshold(spark, tied_rows):
    batch_df = table(spark, [(3,), (3,), (5000,)], "id int")
    assert [
        row.id
        for row in joins.prefilter_by_keys(tied_rows, batch_df, ["id"], 3).collect()
    ] == [3]
    assert (
        joins.prefilter_by_keys(
            tied_rows, batch_df, ["id"], joins.MAX_BROADCAST_KEYS + 1
        )
        is tied_rows
    )
