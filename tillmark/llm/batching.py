"""Arrow batch size configuration for text sent to Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 8 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's defaults suit short rows. Every running task holds several off-heap copies of a batch of documents,
    and the operators process texts in small chunks anyway. A row that exceeds the limit is still sent
    without being split.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, TEXT_BATCH_BYTES)
