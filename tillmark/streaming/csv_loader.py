"""Continuous loading of CSV exports into a typed table, a quarantine table and a load log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.concurrency import map_concurrently
from tillmark.operators import exports
from tillmark.sources import schemas
from tillmark.sources.batches import BatchTable
from tillmark.sources.schemas import BIGINT, DATE, STRING, columns
from tillmark.sources.store import Store

_COUNT_COLUMNS = (
    "lines",
    "valid_lines",
    "skipped_lines",
    "rejected_lines",
    "net_quantity",
)
_LOAD_LOG_SCHEMA = columns(
    file_name=STRING,
    **dict.fromkeys(_COUNT_COLUMNS, BIGINT),
    first_date=DATE,
    last_date=DATE,
)


class CsvLoader:
    def __init__(self, store: Store):
        self.loaded = BatchTable(store, "loaded_lines", schemas.LOADED_LINES)
        self.quarantine = BatchTable(store, "rejected_lines", schemas.REJECTED_LINES)
        self._log = BatchTable(store, "load_log", _LOAD_LOG_SCHEMA)

    def absorb(self, lines: DataFrame, batch_id: int) -> None:
        """Load one batch of lines idempotently. The load log is written last."""
        for table in (self.loaded, self.quarantine, self._log):
            table.compact_if_due(before=batch_id)
        classified = exports.classify_lines(lines).persist()
        outputs = {
            self.loaded: exports.valid_lines(classified),
            self.quarantine: exports.rejected_lines(classified),
        }
        try:
            map_concurrently(
                lines.sparkSession,
                lambda table: table.write(batch_id, outputs[table]),
                outputs,
            )
            self._log.write(batch_id, exports.load_log(classified))
        finally:
            classified.unpersist()

    def load_log(self) -> DataFrame:
        """Return load statistics with one row per file, aggregated across batches."""
        count_aggs = [F.sum(column).alias(column) for column in _COUNT_COLUMNS]
        date_aggs = [
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        ]
        return self._log.read().groupBy("file_name").agg(*count_aggs, *date_aggs)
