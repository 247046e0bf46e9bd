"""Shared framework for vector search: run many queries against an indexed table, one block at a time.

An index partitions its vectors into at most ``MAX_CELLS`` cells and splits each cell into blocks of bounded size,
so it tolerates heavy skew, such as one vector making up a third of the table. A search runs in two passes. The first
probes one promising block per query and uses its k-th best cost as a pruning threshold. The second routes the query
only to cells that could beat that threshold. Queries are shuffled in bounded batches; neither side is broadcast or
collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from tillmark.llm.columns import named
from tillmark.sources.scratch import materialize

MAX_CELLS = 1024
BLOCK_ROWS = 16_384
# Batch sizes within a task: queries and vectors per bound check, and vector components per exact cost computation.
QUERY_BATCH_SIZE = 256
VECTOR_BATCH_SIZE = 1024
COMPONENTS_PER_BATCH = 2**18


class BlockScan(Protocol):
    """A scan of one block for a batch of queries. Lower costs mean better matches."""

    def contenders(
        self, rows: slice, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) pairs in the slice whose lower bound does not exceed the query's threshold."""

    def costs(self, query_indices: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Compute the exact cost of each (query, block row) pair."""


class SearchStrategy(Protocol):
    """The algorithm-specific steps of a search. A cell's ``reach`` is the maximum ``extent`` of its vectors."""

    cost_type: str
    code_columns: str

    def encode(self, vectors: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
        """Encode the vectors into ``code_columns``, which must include ``cell`` and ``extent``."""

    def promise(
        self, queries: np.ndarray, max_extents: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe priority (lowest first) and the cost lower bound for each query and cell."""

    def load(self, block: pa.Table) -> dict[str, np.ndarray]:
        """Load the block's columns, including ``vec_id``, with rows in scan order."""

    def scan(self, block: dict[str, np.ndarray], queries: np.ndarray) -> BlockScan:
        """Prepare a scan of a loaded block for a batch of queries."""


@dataclass(frozen=True)
class VectorIndex:
    """Materialized vectors and their codes, with each cell's block count and maximum extent (``reach``)."""

    rows: DataFrame
    method: SearchStrategy
    dimension: int
    block_rows: int
    blocks: np.ndarray
    reach: np.ndarray


def select_finite_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``vec_id`` and ``vector`` from rows with a non-null id and a non-empty vector of finite values."""
    vectors = df.select(
        named(id_column).cast("long").alias("vec_id"),
        named(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return vectors.filter(col("vec_id").isNotNull() & (size("vector") > 0) & is_finite)


def most_common_dimension(vectors: DataFrame) -> int:
    mode_row = (
        vectors.groupBy(size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), desc("size"))
        .first()
    )
    return mode_row["size"] if mode_row else 1


def deduplicate_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    """Filter to the given dimension and deduplicate by id, keeping the vector that sorts first."""
    return (
        vectors.filter(size("vector") == dimension)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def build_index(
    vectors: DataFrame,
    strategy: SearchStrategy,
    dimension: int,
    num_cells: int,
    block_rows: int,
) -> VectorIndex:
    """Encode and materialize the vectors, and collect per-cell statistics."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = strategy.encode(as_matrix(batch["vector"]))
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "vector": batch["vector"], **codes}
            )

    vector_type = vectors.schema["vector"].dataType.simpleString()
    encoded = materialize(
        vectors.mapInArrow(
            encode_batches,
            f"vec_id long, vector {vector_type}, {strategy.code_columns}",
        )
    )
    block_counts = np.zeros(num_cells, np.int64)
    max_extents = np.zeros(num_cells)
    for cell, row_count, max_extent in (
        encoded.groupBy("cell").agg(count("*"), F.max("extent")).collect()
    ):
        block_counts[cell], max_extents[cell] = (
            math.ceil(row_count / block_rows),
            max_extent,
        )
    return VectorIndex(
        encoded, strategy, dimension, block_rows, block_counts, max_extents
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int, exclude_self: bool
) -> DataFrame:
    """Return each query's k lowest-cost matches as ``query_id``, ``rank``, ``vec_id`` and ``cost``.

    Ties are broken by the smaller id.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = deduplicate_vectors(queries, index.dimension).withColumnRenamed(
        "vec_id", "query_id"
    )
    initial_routes = _route_queries(
        index, queries.withColumn("limit", lit(math.inf)), home_only=True
    )
    first_pass = materialize(
        _probe_blocks(
            index,
            initial_routes,
            np.minimum(index.blocks, 1),
            lit(True),
            k,
            exclude_self,
        )
    )

    thresholds = first_pass.groupBy("query_id").agg(
        when(count("*") == k, F.max("cost").cast("double")).alias("limit")
    )
    bounded = queries.join(thresholds, "query_id", "left").withColumn(
        "limit", coalesce("limit", lit(math.inf))
    )
    is_unprobed = (col("cell") != col("home")) | (col("block") > 0)
    second_pass = _probe_blocks(
        index,
        _route_queries(index, bounded, home_only=False),
        index.blocks,
        is_unprobed,
        k,
        exclude_self,
    )

    rank = row_number().over(Window.partitionBy("query_id").orderBy("cost", "vec_id"))
    return (
        first_pass.union(second_pass)
        .select("query_id", rank.alias("rank"), "vec_id", "cost")
        .filter(col("rank") <= k)
    )


def _route_queries(
    index: VectorIndex, queries: DataFrame, home_only: bool
) -> DataFrame:
    """Add each query's top-priority cell (``home``) and the list of ``cells`` to probe."""
    strategy = index.method
    max_extents = index.reach
    is_nonempty = index.blocks > 0

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, len(input_batch), QUERY_BATCH_SIZE):
                batch = input_batch.slice(start, QUERY_BATCH_SIZE)
                priorities, lower_bounds = strategy.promise(
                    as_matrix(batch["vector"]), max_extents
                )
                home_cells = np.where(is_nonempty, priorities, np.inf).argmin(axis=1)
                probe_mask = is_nonempty & (
                    lower_bounds <= batch["limit"].to_numpy()[:, None]
                )
                if home_only:
                    probe_mask &= np.arange(len(is_nonempty)) == home_cells[:, None]
                cells = pa.ListArray.from_arrays(
                    np.r_[0, probe_mask.sum(axis=1).cumsum()], np.nonzero(probe_mask)[1]
                )
                yield batch.append_column("home", pa.array(home_cells)).append_column(
                    "cells", cells
                )

    return materialize(
        queries.mapInArrow(
            route_batches, f"{queries.schema.toDDL()}, home long, cells array<long>"
        )
    )


def _probe_blocks(
    index: VectorIndex,
    routes: DataFrame,
    block_counts: np.ndarray,
    predicate: Column,
    k: int,
    exclude_self: bool,
) -> DataFrame:
    """Return each query's top k matches per probed block.

    In each routed cell, only the first ``block_counts[cell]`` blocks are considered, filtered by ``predicate``.
    """
    query_cells = routes.withColumn("cell", explode("cells")).drop("cells")
    batch_counts = np.zeros_like(block_counts)
    for cell, query_count in query_cells.groupBy("cell").count().collect():
        batch_counts[cell] = math.ceil(query_count / index.block_rows)
    probes = (
        query_cells.withColumn(
            "block", explode(sequence(lit(0), _lookup_by_cell(block_counts) - 1))
        )
        .filter(predicate)
        .withColumn("batch", pmod(xxhash64("query_id"), _lookup_by_cell(batch_counts)))
    )
    index_rows = (
        index.rows.withColumn(
            "block", pmod(xxhash64("vec_id"), _lookup_by_cell(index.blocks))
        )
        .filter(
            (_lookup_by_cell(batch_counts) > 0)
            & (col("block") < _lookup_by_cell(block_counts))
        )
        .withColumn(
            "batch", explode(sequence(lit(0), _lookup_by_cell(batch_counts) - 1))
        )
    )
    strategy = index.method
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "cost": pa.from_numpy_dtype(strategy.cost_type),
        }
    )

    def search_block(block: pa.Table, queries: pa.Table) -> pa.Table:
        results = [schema.empty_table()]
        if len(block) and len(queries):
            loaded_block = strategy.load(block)
            for start in range(0, len(queries), QUERY_BATCH_SIZE):
                top_k = _top_k_in_block(
                    strategy,
                    loaded_block,
                    queries.slice(start, QUERY_BATCH_SIZE),
                    k,
                    exclude_self,
                )
                results.append(pa.table(top_k, schema=schema))
        return pa.concat_tables(results)

    group_keys = ["cell", "block", "batch"]
    cogrouped = index_rows.groupBy(*group_keys).cogroup(probes.groupBy(*group_keys))
    return cogrouped.applyInArrow(
        search_block, f"query_id long, vec_id long, cost {strategy.cost_type}"
    )


def _lookup_by_cell(values: np.ndarray) -> Column:
    return lit(values)[col("cell").cast("int")]


def _top_k_in_block(
    strategy: SearchStrategy, block: dict, queries: pa.Table, k: int, exclude_self: bool
) -> list[np.ndarray]:
    """Scan the block in growing batches, tightening each query's threshold to its k-th best cost so far."""
    query_ids = queries["query_id"].to_numpy()
    thresholds = queries["limit"].to_numpy().copy()
    vec_ids = block["vec_id"]
    query_vectors = as_matrix(queries["vector"])
    scan = strategy.scan(block, query_vectors)
    query_indices, row_indices, costs = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, strategy.cost_type),
    )
    start = 0
    while start < len(vec_ids):
        stop = start + min(max(start, 2 * k), VECTOR_BATCH_SIZE)
        candidate_queries, candidate_rows = scan.contenders(
            slice(start, stop), thresholds
        )
        pairs = np.stack([candidate_queries, candidate_rows + start])
        if exclude_self:
            pairs = pairs[:, query_ids[pairs[0]] != vec_ids[pairs[1]]]
        chunks = np.array_split(
            pairs,
            1 + pairs.shape[1] * query_vectors.shape[1] // COMPONENTS_PER_BATCH,
            axis=1,
        )
        costs = np.concatenate([costs, *(scan.costs(*chunk) for chunk in chunks)])
        query_indices, row_indices = (
            np.r_[query_indices, pairs[0]],
            np.r_[row_indices, pairs[1]],
        )

        eligible = np.flatnonzero(costs <= thresholds[query_indices])
        order = eligible[
            np.lexsort(
                (
                    vec_ids[row_indices[eligible]],
                    costs[eligible],
                    query_indices[eligible],
                )
            )
        ]
        rank = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        thresholds[query_indices[order[rank == k - 1]]] = costs[order[rank == k - 1]]
        query_indices, row_indices, costs = (
            values[order[rank < k]] for values in (query_indices, row_indices, costs)
        )
        start = stop
    return [query_ids[query_indices], vec_ids[row_indices], costs]
