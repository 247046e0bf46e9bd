"""Skew-resistant joins and join prefilters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

SALTS = 4096
# Maximum batch size, in rows, whose 8-byte key hashes are small enough to broadcast.
MAX_BROADCAST_KEYS = 5_000_000
# Larger batches use a Bloom filter of 64-bit words, setting three bits per key, with a few percent false positives.
KEYS_PER_WORD = 8
MAX_SIEVE_WORDS = 2_000_000


def salted_left_join(
    facts: DataFrame, dimension: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a dimension with unique keys, salting the facts on ``spread_by`` to distribute hot keys.

    Dimension rows are replicated only for the salts that occur with their key, so cold keys add no overhead.
    """
    salted_facts = facts.withColumn("_salt", pmod(xxhash64(spread_by), lit(SALTS)))
    salted_dimension = salted_facts.select(key, "_salt").distinct().join(dimension, key)
    return salted_facts.join(salted_dimension, [key, "_salt"], "left").drop("_salt")


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, key: Sequence[str], batch_size: int
) -> DataFrame:
    """Drop rows whose key cannot be in the batch before an exact join, using a broadcast semi-join to avoid a shuffle.

    If the batch is too large to broadcast, return the table unchanged and leave the filtering to the exact join.
    """
    if batch_size > MAX_BROADCAST_KEYS:
        return table
    hashes = batch.select(xxhash64(*key).alias("batch_key"))
    return table.join(
        broadcast(hashes), xxhash64(*key) == col("batch_key"), "left_semi"
    )


def prefilter_with_bloom(
    table: DataFrame, batch: DataFrame, key: Sequence[str], batch_size: int
) -> DataFrame:
    """Like ``prefilter_by_keys``, but fall back to a bounded-size Bloom filter if the batch is too large to broadcast.

    There are no false negatives. As the filter saturates, more false positives reach the exact join.
    """
    if batch_size <= MAX_BROADCAST_KEYS:
        return prefilter_by_keys(table, batch, key, batch_size)
    bloom_filter, might_contain = build_bloom_filter(batch, xxhash64(*key), batch_size)
    return table.join(bloom_filter, might_contain, "left_semi")


def build_bloom_filter(
    batch: DataFrame, key_hash: Column, batch_size: int
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter of the batch's hashes and a membership join condition matching at most one word per row."""
    num_words = min(batch_size // KEYS_PER_WORD + 1, MAX_SIEVE_WORDS)
    word_index = shiftrightunsigned(key_hash, 18) % num_words
    bit_positions = [
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12)
    ]
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = batch.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bitmask).alias("sieve_bits")
    )
    might_contain = (word_index == col("sieve_word")) & (
        bitmask.bitwiseAND(col("sieve_bits")) == bitmask
    )
    return broadcast(bloom_filter), might_contain
