"""Exact top-k inner product search over integer vectors, pruned by norm order and SVD-rotated partial sums.

Vectors are scanned in descending norm order, and a query terminates early once even a parallel vector with the next
norm could not reach its k-th score. Until then, partial scores are computed over the table's leading singular
directions. Cauchy-Schwarz bounds the remainder, and the exact integer product is computed only for candidates whose
bound could reach the top k. Both techniques are from FEXIPRO (Li et al., 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    percentile_approx,
    sqrt,
    transform,
)

from tillmark.llm import block_search
from tillmark.llm.block_search import VectorIndex, as_matrix
from tillmark.sources.scratch import materialize

# Partial sums cover the leading directions that account for this fraction of the sum of singular values.
HEAD_SHARE = 0.7
# Bounds are widened by this fraction of the product of the two norms, well above any floating-point error.
ROUNDING_TOLERANCE = 1e-9
MAX_SCORE = 2**63 - 1


def quantise_vectors(
    df: DataFrame,
    scale: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component x quantised to the integer floor(scale * x).

    Rows are dropped if the id is null, or if the vector is null, empty or contains a null or non-finite
    component. Zero vectors are kept. Other columns are ignored.
    """
    vectors = block_search.select_finite_vectors(df, id_column, vector_column)
    return vectors.withColumn("vector", transform("vector", lambda x: floor(x * scale)))


def build_index(
    vectors: DataFrame, *, block_rows: int = block_search.BLOCK_ROWS
) -> VectorIndex:
    """Bucket the output of ``quantise_vectors`` by norm and compute its singular directions.

    Only vectors of the most common dimension are indexed. Rows are deduplicated by id, keeping the vector that
    sorts first. Empty input produces an index that returns no matches.
    """
    dimension = block_search.most_common_dimension(vectors)
    vectors = materialize(block_search.deduplicate_vectors(vectors, dimension))
    num_buckets = min(
        math.ceil(4 * vectors.count() / block_rows), block_search.MAX_CELLS
    )
    edges = []
    if num_buckets > 1:
        norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
        edges = vectors.agg(
            percentile_approx(norm, [i / num_buckets for i in range(1, num_buckets)])
        ).first()[0]
    directions, eigenvalues, _ = np.linalg.svd(_gram_matrix(vectors, dimension))
    singular_value_cumsum = np.sqrt(eigenvalues).cumsum()
    head_size = (
        int(
            np.searchsorted(
                singular_value_cumsum, HEAD_SHARE * singular_value_cumsum[-1]
            )
        )
        + 1
    )
    strategy = NormBuckets(np.unique(edges), directions, head_size)
    return block_search.build_index(
        vectors, strategy, dimension, len(strategy.edges) + 1, block_rows
    )


def search_top_k(
    index: VectorIndex, queries: DataFrame, k: int = 10, *, exclude_self: bool = True
) -> DataFrame:
    """Return up to k highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` is the output of ``quantise_vectors``. Ties are broken by the smaller id. With ``exclude_self``, the
    vector with the query's own id is skipped. Products that overflow 64 bits are clamped to +/- ``MAX_SCORE``.
    """
    matches = block_search.search(index, queries, k, exclude_self)
    return matches.select("query_id", "rank", "vec_id", (-col("cost")).alias("score"))


@dataclass(frozen=True)
class NormBuckets:
    """Search strategy with norm buckets between ascending ``edges`` as cells and negated inner products as costs."""

    edges: np.ndarray
    directions: np.ndarray
    head: int

    cost_type = "long"
    code_columns = "cell long, extent double"

    def encode(self, vectors: np.ndarray) -> dict:
        norms = np.linalg.norm(vectors, axis=1)
        return {
            "cell": np.searchsorted(self.edges, norms, side="right"),
            "extent": norms,
        }

    def promise(
        self, queries: np.ndarray, max_extents: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lower_bounds = -np.outer(np.linalg.norm(queries, axis=1), max_extents) * (
            1 + ROUNDING_TOLERANCE
        )
        return lower_bounds, lower_bounds

    def load(self, block: pa.Table) -> dict[str, np.ndarray]:
        block = block.sort_by([("extent", "descending"), ("vec_id", "ascending")])
        return self.rotated(as_matrix(block["vector"])) | {
            "vec_id": block["vec_id"].to_numpy()
        }

    def scan(self, block: dict[str, np.ndarray], queries: np.ndarray) -> PartialSumScan:
        return PartialSumScan(block, self.rotated(queries))

    def rotated(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """Return the vectors with their norms, leading rotated coordinates and residual norms."""
        coordinates = vectors @ self.directions
        return {
            "vector": vectors,
            "length": np.linalg.norm(vectors, axis=1),
            "head": np.ascontiguousarray(coordinates[:, : self.head]),
            "rest": np.linalg.norm(coordinates[:, self.head :], axis=1),
        }


@dataclass(frozen=True)
class PartialSumScan:
    block: dict[str, np.ndarray]
    queries: dict[str, np.ndarray]

    def contenders(
        self, rows: slice, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        norm_bounds = self.queries["length"] * self.block["length"][rows.start]
        min_scores = (
            np.where(thresholds < MAX_SCORE, -thresholds, -np.inf)
            - ROUNDING_TOLERANCE * norm_bounds
        )
        active = np.flatnonzero(norm_bounds >= min_scores)
        upper_bounds = self.queries["head"][active] @ self.block["head"][rows].T
        upper_bounds += np.outer(self.queries["rest"][active], self.block["rest"][rows])
        query_indices, row_indices = np.nonzero(
            upper_bounds >= min_scores[active, None]
        )
        return active[query_indices], row_indices

    def costs(self, query_indices: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        left = self.queries["vector"][query_indices]
        right = self.block["vector"][row_indices]
        scores = np.einsum("ij,ij->i", left, right)
        for i in np.flatnonzero(
            self.queries["length"][query_indices] * self.block["length"][row_indices]
            > MAX_SCORE / 2
        ):
            exact_score = left[i].astype(object) @ right[i].astype(object)
            scores[i] = max(-MAX_SCORE, min(exact_score, MAX_SCORE))
        return -scores


def _gram_matrix(vectors: DataFrame, dimension: int) -> np.ndarray:
    """Sum the outer products of all vectors. The eigenvectors of the result are their singular directions."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimension, dimension))
        for batch in batches:
            matrix = as_matrix(batch["vector"]).astype(np.float64)
            total += matrix.T @ matrix
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"entry": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partial_sums = vectors.select("vector").mapInArrow(
        compute_partial_sums, "entry long, value double"
    )
    sums = partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(dimension * dimension)
    gram[sums["entry"].to_numpy()] = sums["value"].to_numpy()
    return gram.reshape(dimension, dimension)
