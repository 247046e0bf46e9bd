"""Incremental refreshes and streams match a full recomputation regardless of batching, reruns or interruptions."""

import os
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pytest
from tests.support import line, write_parquet
from tillmark.models.segmentation import CLUSTER_FEATURES
from tillmark.operators.cleaning import NO_FENCES
from tillmark.sources import schemas
from tillmark.sources.store import Store
from tillmark.streaming.arrivals import LandingZone


@contextmanager
def stopping_within(folder: str):
    """Simulate a job failure while committing `folder`, leaving data files but no _SUCCESS marker."""
    original_write = Store.write

    def failing_write(store, name, *args):
        result = original_write(store, name, *args)
        if store.path(name).endswith(folder):
            Path(store.path(name), "_SUCCESS").unlink()
            raise RuntimeError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        monkeypatch.setattr(Store, "write", failing_write)
        yield


def scale_features(features, model):
    return (
        features[list(CLUSTER_FEATURES)].to_numpy(float) - model.scaling.means
    ) / model.scaling.deviations


def nearest(points, centroids):
    return np.square(points[:, None] - np.array(centroids)).sum(2).argmin(1)


def test_polling_stream_ingests_files_added_while_running(spark, tmp_path):
    processed = []

    def write_order_file(order_id):
        write_parquet(
            tmp_path / "landing" / f"{order_id}.parquet",
            [line(order_id)],
            schemas.RAW_LINES,
        )

    def sink(batch_df, batch_id):
        processed.extend((batch_id, row.order_id) for row in batch_df.collect())
        if batch_id:
            raise RuntimeError("stopped by the test")
        write_order_file(2)

    write_order_file(1)
    landing_zone = LandingZone(
        str(tmp_path / "landing"), poll_interval="100 milliseconds"
    )
    with pytest.raises(Exception, match="stopped by the test"):
        landing_zone.stream_parquet(
            schemas.RAW_LINES, Store(spark, str(tmp_path)), sink
        )
    assert processed == [(0, 1), (1, 2)] and not spark.streams.active
