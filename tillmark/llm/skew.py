"""Join and sampling helpers that keep task sizes bounded under key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Salt only the largest groups to bound the broadcast size. Every other group holds under 1/10,000 of the rows.
MAX_SALTED_GROUPS = 10_000
ROWS_PER_SALT = 128
MAX_SALTS = 10_000


def salted_join(
    df: DataFrame, groups: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``groups`` on ``key``, salting hot keys with a hash of ``spread_by``.

    ``groups`` must have one row per key, with its row count in ``size``. It is read twice, so materialize it first.
    """
    hot_keys = (
        groups.filter(col("size") > ROWS_PER_SALT)
        .orderBy(desc("size"), key)
        .limit(MAX_SALTED_GROUPS)
    )
    target_salts = least(ceil(col("size") / ROWS_PER_SALT), lit(MAX_SALTS))
    salt_counts = broadcast(hot_keys.select(key, target_salts.alias("salts")))
    num_salts = coalesce("salts", lit(1))
    salted_rows = df.join(salt_counts, key, "left").withColumn(
        "salt", pmod(xxhash64(spread_by), num_salts)
    )
    replicated_groups = groups.join(salt_counts, key, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_rows.drop("salts")
        .join(replicated_groups.drop("salts"), [key, "salt"], how)
        .drop("salt")
    )


def bounded_sample(
    df: DataFrame, key: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample the ``sample_size`` rows with the lowest hashes of the unique ``key``, regardless of partitioning."""
    hash_fraction = xxhash64(key) / 2.0**64 + 0.5
    candidates = df.filter(
        hash_fraction <= (2 * sample_size + 100) / max(total_rows, 1)
    )
    return candidates.orderBy(hash_fraction, key).limit(sample_size)
