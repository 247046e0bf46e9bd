"""Temperature-based data mixing: upsample small sources within a token budget.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1 preserves the corpus
proportions, and 0 gives uniform weights. Each source is then sampled block by block, with the blocks reshuffled
every epoch, until its token quota is reached.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from tillmark.llm.columns import fingerprint, text_or_empty, unpack_row, pack_row
from tillmark.llm.skew import salted_join
from tillmark.operators.ranking import with_running_sums
from tillmark.sources.scratch import materialize

BISECTION_STEPS = 60
DEFAULT_SMOOTHING = 0.75


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the data mixture.

    ``entropy_bits`` is the target entropy of the source weights. It defaults to three quarters of the way from the
    corpus's own entropy to that of uniform weights. ``max_epochs`` caps the passes over any source and takes
    precedence over the entropy target. ``budget_tokens`` defaults to the corpus size and is capped at
    ``max_epochs`` times that size.
    """

    entropy_bits: float | None = None
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_documents: int = 64
    seed: int = 0

    def budget(self, corpus_tokens: float) -> float:
        requested_tokens = (
            corpus_tokens if self.budget_tokens is None else self.budget_tokens
        )
        return min(requested_tokens, self.max_epochs * corpus_tokens)


def mix(
    documents: DataFrame, config: MixConfig = MixConfig(), tokens: Column | None = None
) -> DataFrame:
    """Sample documents according to ``config``. The input needs ``doc_id``, ``source`` and ``text`` columns.

    ``tokens`` is a document's token count and defaults to its word count. Returns one row per sample: ``doc_id``,
    ``source``, ``tokens``, the source's ``weight``, ``epoch`` (zero-based), ``block``, ``offset`` (tokens already
    sampled from the source), ``progress`` and the document's ``key``. Sorting by progress, source and offset gives
    a stream of whole blocks with the sources evenly interleaved. Documents are never split: a document is sampled
    if its midpoint falls within the quota, so each source misses its quota by at most half a document.

    A null source is treated as a separate source. Documents with no tokens, such as null and empty texts, are never
    sampled. Rows are deduplicated on id, source and text, and ids may be null. Sources of equal size get equal
    weights. Other columns are ignored, and empty input returns no rows.
    """
    token_count = (
        regexp_count(text_or_empty(col("text")), lit(r"(?U)\S+"))
        if tokens is None
        else tokens
    )
    token_counts = documents.select(
        _key(), "doc_id", "source", token_count.cast("long").alias("tokens")
    )
    unique_docs = materialize(
        token_counts.groupBy("key", "doc_id", "source")
        .agg(F.max("tokens").alias("tokens"))
        .filter(col("tokens") > 0)
        .withColumn("source_key", fingerprint(col("source")))
    )
    source_quotas = _compute_source_quotas(unique_docs, config)
    doc_hash = xxhash64("key", lit(config.seed))
    block_window = Window.partitionBy("source_key", "block").orderBy(doc_hash, "key")
    block_docs = materialize(
        salted_join(unique_docs, source_quotas, "source_key", spread_by="key")
        .withColumn("block", pmod(doc_hash, ceil(col("size") / config.block_documents)))
        .withColumn("before", F.sum("tokens").over(block_window) - col("tokens"))
    )
    return (
        block_docs.join(_visits(block_docs, config.seed), ["source_key", "block"])
        .withColumn("offset", col("start") + col("before"))
        .filter(col("offset") + col("tokens") / 2 <= col("quota"))
        .withColumn("progress", col("start") / col("quota"))
        .select(
            "doc_id",
            "source",
            "tokens",
            "weight",
            "epoch",
            "block",
            "offset",
            "progress",
            "key",
        )
    )


def join_sampled_documents(documents: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the full document rows, repeated once for each time ``mix`` sampled them."""
    packed_docs = documents.select(pack_row(), _key()).dropDuplicates(["key"])
    return unpack_row(packed_docs.join(samples.select("key"), "key"), {})


def choose_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, config: MixConfig
) -> float:
    """Choose the sampling exponent for a corpus with ``source_counts[i]`` sources of ``sizes[i]`` tokens.

    Entropy and the smallest source's epoch count both decrease monotonically with the exponent, so each target has
    a single crossing point.
    """
    budget = config.budget(source_counts @ sizes)

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (source_counts @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return -source_counts @ (weights(exponent) * np.log2(weights(exponent)))

    target_entropy = config.entropy_bits
    if target_entropy is None:
        target_entropy = entropy(1) + DEFAULT_SMOOTHING * (
            math.log2(source_counts.sum()) - entropy(1)
        )
    return max(
        _find_min_exponent(lambda exponent: entropy(exponent) <= target_entropy),
        _find_min_exponent(
            lambda exponent: (budget * weights(exponent) / sizes).max()
            <= config.max_epochs
        ),
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _key() -> Column:
    return fingerprint(col("doc_id"), col("source"), col("text")).alias("key")


def _compute_source_quotas(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's document count, weight, token quota and number of epochs (rounded up)."""
    sources = materialize(
        docs.groupBy("source_key").agg(
            count("*").alias("size"), F.sum("tokens").alias("supply")
        )
    )
    # Safe to collect: with T tokens in total, there are fewer than sqrt(2T) distinct source sizes.
    histogram = sources.groupBy("supply").count().toArrow().sort_by("supply")
    sizes, counts = (
        histogram[name].to_numpy().astype(np.float64) for name in ("supply", "count")
    )
    exponent = choose_exponent(sizes, counts, config) if len(sizes) else 1.0
    return (
        sources.withColumn(
            "weight", F.pow("supply", exponent) / float(counts @ sizes**exponent)
        )
        .withColumn(
            "quota",
            F.round(col("weight") * config.budget(float(counts @ sizes))).cast("long"),
        )
        .withColumn("passes", ceil(col("quota") / col("supply")).cast("int"))
        .filter(col("quota") > 0)
    )


def _visits(block_docs: DataFrame, seed: int) -> DataFrame:
    """Return one row per block and epoch, reshuffled each epoch, with its per-source token offset as ``start``."""
    blocks = block_docs.groupBy("source_key", "block", "passes").agg(
        F.sum("tokens").alias("tokens")
    )
    epoch_blocks = blocks.withColumn(
        "epoch", explode(sequence(lit(0), col("passes") - 1))
    )
    sort_key = struct(
        "epoch", xxhash64("source_key", "block", "epoch", lit(seed)), "block"
    )
    start_offset = col("running_tokens") - col("tokens")
    running_totals = with_running_sums(epoch_blocks, "source_key", sort_key, ["tokens"])
    return running_totals.select(
        "source_key", "block", "epoch", start_offset.alias("start")
    )
