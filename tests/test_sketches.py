"""Tests that approximate aggregates stay within their documented error bounds."""

import math

import numpy as np
import pytest

from tests.support import day, line, pairwise_auc, run_sql, table, write_inputs
from tillmark.operators import rfm, sketches
from tillmark.plans import (
    cleaning,
    cleaning_sql,
    customers,
    revenue,
    revenue_sql,
    scorers,
    scorers_sql,
)


@pytest.fixture(params=["medium_shop", "odd_data", "no_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(arrow_table, key_length):
    return {
        tuple(row.values())[:key_length]: tuple(row.values())[key_length:]
        for row in arrow_table.to_pylist()
    }


def assert_close_counts(estimates, exact):
    assert estimates.keys() == exact.keys()
    for key, counts in exact.items():
        for estimate, count in zip(estimates[key], counts, strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count) and (
                estimate == 0
            ) == (count == 0)


def assert_near_exact_quintiles(scored_df):
    pdf = scored_df.toPandas()
    n = len(pdf)
    tolerance = math.ceil(0.01 * len(pdf)) + 1
    exact = [max(1, math.ceil(5 * index / max(n - 1, 1))) for index in range(n)]
    measures = [pdf.recency_days, pdf.frequency, pdf.monetary.round(4)]
    for values, quintiles in zip(measures, [6 - pdf.r_score, pdf.f_score, pdf.m_score]):
        pairs = sorted(set(zip(values, quintiles)))
        assert len(pairs) == values.nunique() and [q for _, q in pairs] == sorted(
            q for _, q in pairs
        )
        for value, quintile in pairs:
            assert (
                quintile
                in exact[
                    max((values < value).sum() - tolerance, 0) : (values <= value).sum()
                    + tolerance
                ]
            )
    assert (pdf.rfm_score == pdf.r_score + pdf.f_score + pdf.m_score).all()


def test_price_fences(spark, data_dir):
    actual = cleaning.approx_price_fences(spark, data_dir).first()
    price_table = run_sql(
        data_dir, f"SELECT {cleaning_sql.PRICE} FROM ({cleaning_sql.DISTINCT_LINES})"
    )
    prices = sorted(price_table.column(0).drop_null().to_pylist())
    if not prices:
        assert tuple(actual) == (0, None, None, None, None)
        return
    n = len(prices)
    margin = 3 * (actual.q3 - actual.q1)
    for quantile, estimate in ((0.25, actual.q1), (0.75, actual.q3)):
        assert (
            prices[math.floor((quantile - 0.001) * n) - 1]
            <= estimate
            <= prices[math.ceil((quantile + 0.001) * n)]
        )
    assert (actual.prices, actual.lower_fence, actual.upper_fence) == (
        n,
        max(actual.q1 - margin, 0),
        actual.q3 + margin,
    )


def test_monthly_actives(spark, data_dir):
    estimates = revenue.approx_monthly_actives(spark, data_dir).toArrow()
    assert_close_counts(
        index_by_key(estimates, 2),
        index_by_key(run_sql(data_dir, revenue_sql.EXACT_MONTHLY_ACTIVES), 2),
    )


def test_daily_active_base(spark, data_dir):
    estimates = revenue.approx_daily_active_base(spark, data_dir).toArrow()
    assert_close_counts(
        index_by_key(estimates, 1),
        index_by_key(run_sql(data_dir, revenue_sql.EXACT_DAILY_ACTIVE_BASE), 1),
    )


def test_active_base_is_zero_outside_90_day_window(spark):
    rows = [("A", day(0), -1), ("", day(2), 0), ("A", day(95), -1)]
    active_base_df = sketches.daily_active_base(
        table(spark, rows, "customer_id string, order_date date, quantity int")
    )
    assert [row[1:] for row in sorted(active_base_df.collect())] == [(0, 0)] * 2 + [
        (1, 1)
    ] * 91 + [(0, 1)] * 3


def test_rfm_scores(spark, data_dir):
    assert_near_exact_quintiles(customers.approx_rfm_scores(spark, data_dir))


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_rfm_scores_with_few_customers(spark, size):
    rows = [(f"C{n}", n, n // 2, 0.1 * n) for n in range(size)]
    customers_df = table(
        spark,
        rows,
        "customer_id string, recency_days int, frequency long, monetary double",
    )
    assert_near_exact_quintiles(rfm.with_approximate_scores(customers_df))


def test_monthly_roc_auc(spark, data_dir):
    estimates = index_by_key(
        scorers.approx_monthly_roc_auc(spark, data_dir).toArrow(), 2
    )
    exact = index_by_key(run_sql(data_dir, scorers_sql.EXACT_MONTHLY_ROC_AUC), 2)
    assert estimates.keys() == exact.keys()
    for key, (*metrics, auc) in exact.items():
        assert estimates[key] == (
            *map(pytest.approx, metrics),
            pytest.approx(auc, abs=0.005),
        )


def test_roc_auc_with_narrow_score_range(spark):
    rng = np.random.default_rng(6)
    labels = (rng.random(6000) < 0.1).astype(int)
    scores = 0.4 + 1e-9 * (rng.normal(size=6000) + labels)
    rows = [("m", day(0), *pair) for pair in zip(scores, labels)]
    auc_df = sketches.monthly_roc_auc(
        table(
            spark, rows, "model string, scored_on date, score double, future_churn int"
        )
    )
    assert auc_df.first().roc_auc == pytest.approx(
        pairwise_auc(scores, labels), abs=0.005
    )


def test_daily_active_base_is_exact_for_small_input(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        transactions_raw=[line(1), line(2, "B", on=1), line(3, "C", on=2, quantity=-1)],
    )
    actual = revenue.approx_daily_active_base(spark, input_dir).collect()
    assert sorted(actual) == [(day(0), 1, 1), (day(1), 2, 2), (day(2), 2, 2)]


def test_monthly_actives_are_exact_for_small_input(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        transactions_raw=[line(1), line(2, region=None), line(3, "B", quantity=-1)],
    )
    actual = revenue.approx_monthly_actives(spark, input_dir).collect()
    assert set(actual) == {
        ("2023-01", "North", 1, 1),
        ("2023-01", "Unknown", 1, 1),
        ("2023-01", None, 2, 1),
    }
