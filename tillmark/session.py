"""SparkSession configuration tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run or micro-batch has more distinct stages than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Line items expand to about ten times their Parquet size as rows, so this gives partitions of roughly 300 MB.
INPUT_BYTES_PER_PARTITION = 32 * 2**20
MAX_PARTITIONS = 200_000


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in local mode with ``local_cores`` cores, or on the master set by ``spark-submit``."""
    conf = (
        SETTINGS
        | (_local_mode_settings(local_cores) if local_cores else {})
        | dict(settings or {})
    )
    return SparkSession.builder.appName("tillmark").config(map=conf).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the initial shuffle partition count to fit the input size, unless it is already configured.

    Adaptive query execution coalesces small partitions, but cannot split the partitions of an aggregation.
    """
    num_partitions = min(input_bytes // INPUT_BYTES_PER_PARTITION, MAX_PARTITIONS)
    if spark.conf.get(INITIAL_PARTITIONS, None) is None and num_partitions > int(
        spark.conf.get(SHUFFLE_PARTITIONS)
    ):
        spark.conf.set(INITIAL_PARTITIONS, num_partitions)


def _local_mode_settings(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": f"{cores + 2}g",
        SHUFFLE_PARTITIONS: str(cores),
        # Opening and listing files is cheap on a local disk, so split small files and list paths on the driver.
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    }
