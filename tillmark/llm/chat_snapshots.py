"""Convert chat logs to training text, dropping snapshots that are a prefix of a longer conversation.

A service that logs the full history with every request stores a conversation once per turn. A rolling hash is
computed after every turn; a conversation is a snapshot if its final hash matches an earlier hash of another one.

Only built-in functions are used. Turns are grouped into segments by turn number, so that no task has to hold a whole
conversation, and hashes are deduplicated before the join, so that a common prefix does not become a hot key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    floor,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillmark.llm.columns import fingerprint, text_or_empty
from tillmark.sources.scratch import materialize

UNKNOWN_ROLE = "unknown"
SEGMENT_KEYS = ["conv_id", "segment"]
# Two independent 64-bit halves of the rolling hash.
HASH_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``opening``, its role, ``separator``, its text and ``closing``. The default is ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"

    def render(self, role: Column, text: Column) -> Column:
        return concat(
            lit(self.opening), role, lit(self.separator), text, lit(self.closing)
        )


def render_maximal(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 4096
) -> DataFrame:
    """Render the conversations that are not a prefix of a longer one.

    Takes rows of ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, ``part``, ``n_turns`` (for the
    whole conversation), ``n_copies`` and ``text``. Identical conversations are deduplicated to the smallest id and
    counted in ``n_copies``. All branches of a conversation are kept. A conversation of up to ``part_turns`` turns
    produces a single row with part 0; a longer one is split into parts of roughly that size.

    Turn numbers are used only for ordering. Nulls sort last, and ties are broken by role and a hash of the text.
    Duplicate rows count once. A null role becomes "unknown" and a null text becomes empty. Text is never truncated
    or escaped. Rows with a null ``conv_id`` are dropped. Other columns are ignored, and empty input returns no rows.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        floor(turn_number / part_turns).alias("segment"),
        turn_number.alias("turn"),
        coalesce(col("role").cast("string"), lit(UNKNOWN_ROLE)).alias("role"),
        text_or_empty(col("text")).alias("text"),
    )
    maximal_segments = materialize(
        _maximal_segments(materialize(_prefix_hashes(turns)))
    )
    return _render_segments(
        turns.join(maximal_segments, SEGMENT_KEYS), template, part_turns
    )


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return one row per turn with its rolling hash: the previous hash XOR the hash of its position and content."""
    digests = turns.select(
        *SEGMENT_KEYS, "turn", "role", fingerprint(col("text")).alias("digest")
    ).distinct()
    conversation_window = Window.partitionBy("conv_id")
    preceding_window = conversation_window.orderBy("segment").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(*SEGMENT_KEYS)
        .orderBy("turn", "role", "digest")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    segment_sizes = digests.groupBy(*SEGMENT_KEYS).count()
    segment_offsets = segment_sizes.select(
        *SEGMENT_KEYS,
        coalesce(F.sum("count").over(preceding_window), lit(0)).alias("turns_before"),
        F.sum("count").over(conversation_window).alias("n_turns"),
    )
    turn_hashes = (
        digests.join(segment_offsets, SEGMENT_KEYS)
        .withColumn("position", col("turns_before") + row_number().over(running_window))
        .withColumns(
            {c: xxhash64(lit(c), "position", "role", "digest") for c in HASH_COLUMNS}
        )
    )
    segment_hashes = turn_hashes.groupBy(*SEGMENT_KEYS).agg(
        *[bit_xor(c).alias(c) for c in HASH_COLUMNS]
    )
    preceding_hashes = segment_hashes.select(
        *SEGMENT_KEYS,
        *[
            coalesce(bit_xor(c).over(preceding_window), lit(0)).alias(f"{c}_before")
            for c in HASH_COLUMNS
        ],
    )
    rolling_hashes = [
        bit_xor(c).over(running_window).bitwiseXOR(col(f"{c}_before")).alias(c)
        for c in HASH_COLUMNS
    ]
    return turn_hashes.join(preceding_hashes, SEGMENT_KEYS).select(
        *SEGMENT_KEYS, "turns_before", "n_turns", "position", *rolling_hashes
    )


def _maximal_segments(prefixes: DataFrame) -> DataFrame:
    """Return the segments of the deduplicated conversations that are not a prefix of a longer one."""
    is_last_turn = col("position") == col("n_turns")
    by_final_hash = prefixes.filter(is_last_turn).groupBy(*HASH_COLUMNS)
    deduplicated = by_final_hash.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.filter(~is_last_turn).select(*HASH_COLUMNS).distinct()
    maximal = deduplicated.join(proper_prefixes, HASH_COLUMNS, "left_anti").drop(
        *HASH_COLUMNS
    )
    segments = prefixes.filter(col("position") == col("turns_before") + 1)
    return segments.select(*SEGMENT_KEYS, "turns_before", "n_turns").join(
        maximal, "conv_id"
    )


def _render_segments(
    turns: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    sorted_turns = sort_array(
        collect_set(struct("turn", "role", fingerprint(col("text")), "text"))
    )
    grouped = turns.groupBy(*SEGMENT_KEYS, "turns_before", "n_turns", "n_copies").agg(
        sorted_turns.alias("turns")
    )
    segment_text = array_join(
        transform("turns", lambda turn: template.render(turn["role"], turn["text"])), ""
    )
    segments = grouped.withColumns(
        {"part": floor(col("turns_before") / part_turns), "text": segment_text}
    )

    # Nearly all conversations fit in one segment; handle them separately to avoid shuffling their text again.
    part_keys = ["conv_id", "part", "n_turns", "n_copies"]
    is_single_segment = size("turns") == col("n_turns")
    part_text = array_join(
        sort_array(collect_list(struct("segment", "text")))["text"], ""
    )
    parts = (
        segments.filter(~is_single_segment)
        .groupBy(*part_keys)
        .agg(part_text.alias("text"))
    )
    return (
        segments.filter(is_single_segment).select(*part_keys, "text").unionByName(parts)
    )
