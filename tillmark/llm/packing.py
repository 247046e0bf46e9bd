"""Pack documents into as few training sequences as possible, chunking only those that exceed the sequence length.

Only the histogram of chunk lengths is collected to the driver. A linear program turns it into a packing plan, and
each chunk is assigned a slot in the plan based on its rank by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillmark.llm import arrays, configuration_lp
from tillmark.llm.batching import limit_arrow_batch_size
from tillmark.llm.columns import named, text_or_empty, unpack_row, pack_row
from tillmark.llm.tokenising import Encoder
from tillmark.operators.ranking import with_position
from tillmark.sources.scratch import materialize

ID_BYTES = 4
TOKENS_PER_BATCH = 2**20


def tokenise_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eos_token_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise full documents, append ``eos_token_id``, and split them into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``, and
    ``ids`` as little-endian unsigned 32-bit integers. Only a document's first chunk can be shorter than ``capacity``.

    A null or empty text produces just the EOS token. Each row is treated as a document, so duplicate rows produce
    duplicate chunks, and null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batch_size(documents.sparkSession)
    tokenizer_config = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = documents.select(
        named(id_column).alias("doc_id"),
        text_or_empty(named(text_column)).alias("text"),
    )

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        eos = np.array([eos_token_id], "<u4")
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_config)
            chunks = []
            for row_idx, ids in enumerate(encoder.encode(batch["text"])):
                ids = np.concatenate([ids, eos], dtype="<u4")
                for chunk_idx, stop in enumerate(
                    range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                ):
                    start = max(stop - capacity, 0)
                    chunks.append(
                        (
                            row_idx,
                            chunk_idx,
                            start,
                            stop - start,
                            ids[start:stop].tobytes(),
                        )
                    )
                if (
                    len(chunks) * capacity >= TOKENS_PER_BATCH
                    or row_idx == len(batch) - 1
                ):
                    row_indices, chunk_indices, *rest = map(pa.array, zip(*chunks))
                    columns = [
                        batch["doc_id"].take(row_indices),
                        chunk_indices.cast(pa.int32()),
                        *rest,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "piece", "start", "length", "ids"]
                    )
                    chunks = []

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        chunk_documents,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    The input needs ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Every row, including
    duplicates, is assigned exactly once, and chunks of equal length are ordered by a hash of ``doc_id`` and
    ``piece``. Other columns are preserved, but an existing ``sequence_id`` or ``offset`` is overwritten. Empty input
    returns no rows.
    """
    df = materialize(
        chunks.select(
            pack_row(),
            "length",
            xxhash64("doc_id", "piece").alias("draw"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        df.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    ):
        if length is None:
            raise ValueError(f"{count:,} pieces have no length from 1 to {capacity}")
        histogram[length] = count
    slot = _assign_slot(configuration_lp.plan_sequences(histogram), col("position") - 1)
    assigned_df = with_position(
        df, [col("length"), col("draw"), col("serial")]
    ).withColumn("place", slot)
    return unpack_row(
        assigned_df,
        {"sequence_id": col("place.sequence_id"), "offset": col("place.offset")},
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: token ``ids``, ``length`` in tokens, and the start ``offsets`` of its chunks."""
    chunks = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    sequences = chunks.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )
    return sequences.withColumn("length", floor(F.length("ids") / ID_BYTES))


def _assign_slot(plan: configuration_lp.PackingPlan, position: Column) -> Column:
    """Map a chunk's sorted position to its ``sequence_id`` and ``offset``.

    Each slot of a configuration covers a contiguous range of positions, one per sequence using that configuration.
    """
    slots, first_sequence_id = [], 0
    for configuration, count in plan.sequences.items():
        offsets = arrays.lengths_to_offsets(configuration)
        slots += [
            (length, first_sequence_id, offset, count)
            for length, offset in zip(configuration, offsets)
        ]
        first_sequence_id += count
    _, first_sequence_ids, offsets, counts = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    slot_starts = arrays.lengths_to_offsets(counts)

    @arrow_udf("sequence_id long, offset long")
    def lookup_slot(positions: pa.Array) -> pa.Array:
        positions = positions.to_numpy()
        slot = np.searchsorted(slot_starts, positions, side="right") - 1
        assignments = {
            "sequence_id": first_sequence_ids[slot] + positions - slot_starts[slot],
            "offset": offsets[slot],
        }
        return pa.record_batch(assignments).to_struct_array()

    return lookup_slot(position)
