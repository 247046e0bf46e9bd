"""Streaming sources: a landing zone for incoming files, or a table replayed as a series of deliveries.

Both are Structured Streaming file sources with a checkpoint in the job's store. Late data must never be
dropped, so there is no watermark to bound a state store; the sinks keep their state in tables instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructType

from tillmark.sources import csv_files, filesystem, schemas
from tillmark.sources.scratch import scratch_scope
from tillmark.sources.store import Store

Sink = Callable[[DataFrame, int], None]
DELIVERY_COUNT = 2
_BOUNDARIES_SCHEMA = schemas.columns(borders=ArrayType(schemas.STRING))


@dataclass(frozen=True)
class LandingZone:
    """A folder of incoming files, read as a stream.

    Without ``poll_interval`` (such as ``"1 minute"``), a run processes the files added since the last run and stops.
    """

    folder: str
    poll_interval: str | None = None
    files_per_batch: int | None = None

    def stream_parquet(self, schema: StructType, store: Store, sink: Sink) -> None:
        self._run(self._reader(store).schema(schema).parquet(self.folder), store, sink)

    def stream_text_lines(self, store: Store, sink: Sink) -> None:
        """Stream incoming text files to the sink as numbered lines."""
        blocks = csv_files.read_text_blocks(self._reader(store), self.folder)
        self._run(
            blocks,
            store,
            lambda batch_df, batch_id: sink(
                csv_files.with_line_numbers(batch_df), batch_id
            ),
        )

    def _reader(self, store: Store) -> DataStreamReader:
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        # The default maxFileAge would skip files more than a week older than the newest file.
        return store.spark.readStream.options(maxFileAge="36500d", **rate_limit)

    def _run(self, stream: DataFrame, store: Store, sink: Sink) -> None:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                sink(batch_df, batch_id)

        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", store.path("checkpoint")
        )
        query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def split_into_deliveries(
    df: DataFrame, arrival: Column, count: int = DELIVERY_COUNT
) -> list[DataFrame]:
    """Split a DataFrame into roughly equal parts ordered by ``arrival``, a non-null numeric or timestamp column."""
    return _split_at_boundaries(df, arrival, _compute_boundaries(df, arrival, count))


def replay(
    df: DataFrame,
    arrival: Column,
    store: Store,
    sink: Sink,
    delivery_count: int = DELIVERY_COUNT,
) -> None:
    """Backfill from a DataFrame by writing and streaming one delivery at a time.

    Rerunning with the same store resumes where the previous run stopped.
    """
    if not store.has("delivery_borders"):
        store.write_document(
            "delivery_borders",
            {"borders": _compute_boundaries(df, arrival, delivery_count)},
            _BOUNDARIES_SCHEMA,
        )
    deliveries = _split_at_boundaries(
        df,
        arrival,
        store.read_document("delivery_borders", _BOUNDARIES_SCHEMA)["borders"],
    )
    landing_store = store.within("landing")
    for index, delivery_df in enumerate(deliveries):
        if filesystem.exists(store.spark, landing_store.path(f"delivery_{index + 1}")):
            continue
        if not landing_store.has(f"delivery_{index}"):
            landing_store.write(f"delivery_{index}", delivery_df)
        LandingZone(f"{landing_store.folder}/*").stream_parquet(df.schema, store, sink)


def _compute_boundaries(df: DataFrame, arrival: Column, count: int) -> list[str]:
    """Return the inclusive upper bound of every delivery but the last, as strings to avoid time zone conversion."""
    if count < 2:
        return []
    quantiles = [index / count for index in range(1, count)]
    return (
        df.agg(
            percentile_approx(arrival, quantiles, 100).cast("array<string>")
        ).first()[0]
        or []
    )


def _split_at_boundaries(
    df: DataFrame, arrival: Column, boundaries: list[str]
) -> list[DataFrame]:
    data_type = df.select(arrival).schema[0].dataType
    deliveries = []
    for boundary in boundaries:
        deliveries.append(df.filter(arrival <= lit(boundary).cast(data_type)))
        df = df.filter(arrival > lit(boundary).cast(data_type))
    return [*deliveries, df]
