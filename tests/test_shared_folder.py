"""Jobs that share an output folder reuse the stored transaction history and give the same results in any order."""

from pathlib import Path

import pytest

from tests.support import line, write_inputs
from tillmark.errors import MissingOutputError
from tillmark.plans import (
    cleaning,
    customers,
)
from tillmark.plans.upstream import history


def test_stored_history_is_not_reused_when_raw_files_change(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "raw tables", transactions_raw=[line(1)])
    out_dir = str(tmp_path / "out")
    cleaning.clean_transactions(spark, data_dir, out_dir)
    assert all(
        "/out/transactions/" in path
        for path in history(spark, data_dir, out_dir).inputFiles()
    )
    write_inputs(tmp_path / "raw tables", transactions_raw=[line(1), line(2)])
    assert history(spark, data_dir, out_dir).count() == 2
    with pytest.raises(MissingOutputError, match="no complete customers"):
        customers.customer_features_as_of(spark, out_dir)
