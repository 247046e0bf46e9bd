from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_table, collect_by_key, day, line, table
from tillmark.errors import DataQualityError, InsufficientDataError
from tillmark.operators import features, panel, rfm
from tillmark.operators.cleaning import NO_FENCES, apply_cleaning_rules
from tillmark.operators.panel import Snapshots
from tillmark.operators.splitting import TemporalSplit
from tillmark.plans.upstream import churn_panel, history
from tillmark.sources import schemas
from tillmark.sources.inputs import Inputs


def create_input_dfs(spark, lines, customer_ids):
    transactions_df = apply_cleaning_rules(
        table(spark, lines, schemas.RAW_LINES), NO_FENCES
    )
    return transactions_df, table(
        spark,
        [(customer_id, "regular", day(-31), "North") for customer_id in customer_ids],
        schemas.CUSTOMERS,
    )


@pytest.fixture(scope="module")
def odd_panel(spark, odd_data):
    return churn_panel(spark, odd_data)


def test_features_and_rfm_scores_match_hand_computed_values(spark):
    lines = [
        line(1, "A", 0),
        line(2, "A", 60, category="Toys", quantity=2, price=5.0),
        line(2, "A", 60, quantity=-1),
        line(3, "B", 14, price=20.0),
        line(4, "C", 20, quantity=-1),
        line(5, "B", 61, price=999.0),
    ]
    rows = collect_by_key(
        rfm.build_customer_state(*create_input_dfs(spark, lines, "ABC"), day(60)),
        "customer_id",
    )
    assert rows["A"][4:] == (
        day(60),
        day(0),
        2,
        20.0,
        10.0,
        2,
        2,
        0,
        60,
        60,
        1.0,
        1,
        0.5,
        10.0,
        1.0,
        0,
        5,
        5,
        3,
        13,
    )
    assert rows["B"][4:] == (
        day(14),
        day(14),
        1,
        20.0,
        20.0,
        1,
        1,
        46,
        0,
        46,
        30 / 46,
        0,
        0,
        0,
        0,
        0,
        3,
        3,
        5,
        11,
    )
    assert rows["C"][4:] == (
        None,
        None,
        0,
        0,
        0,
        0,
        0,
        91,
        0,
        None,
        0,
        0,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        3,
    )


def test_single_customer_is_in_first_quintile(spark):
    row = rfm.build_customer_state(
        *create_input_dfs(spark, [line()], "A"), day(90)
    ).first()
    assert (row.is_churned, row.r_score, row.f_score, row.m_score) == (0, 5, 1, 1)


def test_panel_features_are_point_in_time_correct(spark, odd_data, odd_panel):
    t0 = day(270)
    history_df = history(spark, odd_data).filter(col("order_date") <= t0)
    expected_df = features.as_of(
        history_df, Inputs(spark, odd_data).customers(), t0
    ).filter(rfm.is_active_buyer())
    assert_same_table(
        odd_panel.filter(col("t0") == t0).select(expected_df.columns), expected_df
    )


def test_snapshot_window_boundaries(odd_panel):
    rows = collect_by_key(odd_panel.filter(col("t0") == day(180)), "customer_id")
    assert (
        rows["INSIDE"].frequency,
        rows["INSIDE"].spend_last_30d,
        rows["INSIDE"].future_churn,
    ) == (2, 20.0, 0)
    assert (
        rows["OUTSIDE"].frequency,
        rows["OUTSIDE"].spend_last_30d,
        rows["OUTSIDE"].future_churn,
    ) == (1, 0.0, 1)
    assert {"JUST_ACTIVE", "FREE", "UNPRICED"} <= rows.keys()
    assert not {"JUST_LAPSED", "RETURNS_ONLY", "GUEST", "UNLISTED"} & rows.keys()


def test_snapshot_requires_full_history_and_label_windows():
    assert Snapshots.spanning(day(0), day(270)).dates() == [day(180)]
    assert Snapshots.spanning(day(0), day(359)).dates() == [day(180), day(225)]
    with pytest.raises(InsufficientDataError, match="spans 269 days"):
        Snapshots.spanning(day(0), day(269))


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("last_purchase", date(2099, 1, 1)),
        ("recency_days", 91),
        ("frequency", 0),
        ("future_churn", None),
    ],
)
def test_validation_rejects_invalid_panel_rows(odd_panel, column, value):
    with pytest.raises(DataQualityError):
        panel.validate_rows(odd_panel.withColumn(column, lit(value)))


@pytest.mark.parametrize(
    ("dates", "sizes"),
    [(1, [1, 0, 0]), (2, [1, 1, 0]), (3, [1, 1, 1]), (10, [6, 2, 2]), (19, [11, 3, 5])],
)
def test_temporal_split_assigns_dates_chronologically(spark, dates, sizes):
    rows = [(day(30 * n), i % 2) for n in reversed(range(dates)) for i in range(n + 1)]
    split = TemporalSplit.of(table(spark, rows, "t0 date, future_churn int"))
    assert [len(period.dates) for period in split.periods().values()] == sizes
    assert split.whole.dates == [day(30 * n) for n in range(dates)]
