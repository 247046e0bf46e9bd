"""Tests for writing a large transaction history, with thresholds lowered so a few rows trigger that code path."""

import math

import pytest

from tests.support import assert_same_table, line, write_inputs
from tillmark.operators import cleaning
from tillmark.plans.cleaning import save_cleaning
from tillmark.sources import history
from tillmark.sources.inputs import Inputs
from tillmark.sources.scratch import materialize
from tillmark.sources.store import OPEN_FILES_SETTING, Store

pytestmark = pytest.mark.usefixtures("as_if_large")

LINES = [
    *[
        line(order_id, on=10 * order_id, category=" toys", price=1.0 + order_id)
        for order_id in range(9)
    ],
    *[line(10)] * 3,
    line(11, price=math.nan),
    line(11, price=None, region=None),
    line(12, quantity=-1, price=900.0),
]


@pytest.fixture
def raw(spark, tmp_path):
    return Inputs(spark, write_inputs(tmp_path, transactions_raw=LINES)).transactions()


@pytest.mark.parametrize(
    ("file_lines", "open_files", "is_shuffled"),
    [(2, 9, False), (9, 9, True), (2, 2, True)],
)
def test_write_shuffles_only_to_avoid_small_files_or_too_many_open_files(
    spark, raw, monkeypatch, capsys, file_lines, open_files, is_shuffled
):
    original_write = Store.write

    def write_with_explain(store, name, df, partition_by=None):
        if name == history.TRANSACTIONS:
            df.explain()
        return original_write(store, name, df, partition_by)

    monkeypatch.setattr(Store, "write", write_with_explain)
    monkeypatch.setattr(history, "MIN_LINES_PER_FILE", file_lines)
    monkeypatch.setattr(history, "OPEN_FILES_PER_TASK", open_files)
    stored_history = save_cleaning(raw, Store(spark))
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == is_shuffled
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None
    assert stored_history.fences == cleaning.PriceDistribution.of(raw).fences
    expected_df = history.prepare_for_storage(
        raw.distinct(), stored_history.fences
    ).select(history.STORED.names)
    assert_same_table(stored_history.with_raw_values(), expected_df)


def test_only_duplicate_lines_are_materialized(spark, raw, monkeypatch):
    materialized_counts = []

    def materialize_spy(df):
        materialized_counts.append(df.count())
        return materialize(df)

    monkeypatch.setattr(cleaning, "materialize", materialize_spy)
    assert save_cleaning(raw, Store(spark)).transactions().count() == len(LINES) - 2
    assert materialized_counts == [1, 1]
