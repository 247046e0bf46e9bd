"""Approximate nearest neighbour search with randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

Each vector is quantised to the sign bits of its rotated residual from a cell centroid, plus two scalars: the
residual's norm and the cosine between the residual and its sign vector. A few popcounts then give an unbiased
estimate of its inner product with a query, along with an error bound. Exact distances are computed only for vectors
that, within that bound, could be closer than the query's k-th neighbour.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from tillmark.llm import block_search
from tillmark.llm.block_search import VectorIndex, as_matrix
from tillmark.llm.skew import bounded_sample
from tillmark.sources.scratch import materialize

QUERY_BITS = 4
KMEANS_STEPS = 10


def build_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    sample_rows: int = 20_000,
    confidence: float = 2.2,
    block_rows: int = block_search.BLOCK_ROWS,
    seed: int = 0,
) -> VectorIndex:
    """Index every vector. Only centroid fitting uses a sample, of at most ``sample_rows`` vectors.

    ``confidence`` is the error bound in standard deviations. Higher values rerank more candidates and improve recall.

    Rows are dropped if the id is null, or if the vector is null, is all zeros, has a null or non-finite component,
    or does not have the most common dimension. Rows are deduplicated by id, keeping the vector that sorts first.
    Other columns are ignored, and empty input produces an empty index.
    """
    valid_vectors = _select_valid_vectors(df, id_column, vector_column)
    dimension = block_search.most_common_dimension(valid_vectors)
    vectors = materialize(block_search.deduplicate_vectors(valid_vectors, dimension))
    num_vectors = vectors.count()
    rng = np.random.default_rng(seed)
    centroids = np.zeros((1, dimension))
    if num_vectors:
        sample = as_matrix(
            bounded_sample(vectors, "vec_id", sample_rows, num_vectors).toArrow()[
                "vector"
            ]
        )
        num_cells = min(
            math.ceil(4 * num_vectors / block_rows), block_search.MAX_CELLS, len(sample)
        )
        centroids = _fit_centroids(sample, num_cells, rng)
    num_bits = 64 * math.ceil(dimension / 64)
    rotation = np.linalg.qr(rng.standard_normal((num_bits, dimension)))[0].T
    quantiser = OneBitQuantiser(centroids, rotation, confidence)
    return block_search.build_index(
        vectors, quantiser, dimension, len(centroids), block_rows
    )


def nearest(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    skip_own: bool = True,
) -> DataFrame:
    """Return up to k approximate nearest neighbours per query: ``query_id``, ``rank``, ``vec_id``, ``distance``.

    Distances are Euclidean and computed on the original vectors, with ties broken by smallest id. ``skip_own``
    excludes the vector with the same id as the query. Queries that would be invalid for indexing return no rows.
    """
    neighbours = block_search.search(
        index, _select_valid_vectors(queries, id_column, vector_column), k, skip_own
    )
    return neighbours.withColumnRenamed("cost", "distance")


@dataclass(frozen=True)
class OneBitQuantiser:
    """RaBitQ quantiser. ``rotation`` has orthonormal rows and pads each vector to whole 64-bit words."""

    centres: np.ndarray
    rotation: np.ndarray
    confidence: float

    cost_type = "double"
    code_columns = "cell long, extent double, alignment double, code array<long>"

    def encode(self, vectors: np.ndarray) -> dict:
        cells = _squared_distances(vectors, self.centres).argmin(axis=1)
        residuals = (vectors - self.centres[cells]) @ self.rotation
        norms = np.linalg.norm(residuals, axis=1)
        sign_projections = np.abs(residuals).sum(axis=1) / math.sqrt(residuals.shape[1])
        alignment = np.divide(
            sign_projections, norms, out=np.ones_like(norms), where=norms > 0
        )
        words = _pack_bits(residuals > 0).view(np.int64)
        codes = pa.ListArray.from_arrays(
            np.arange(len(words) + 1) * words.shape[1], words.ravel()
        )
        return {
            "cell": cells,
            "extent": norms,
            "alignment": np.minimum(alignment, 1),
            "code": codes,
        }

    def promise(
        self, queries: np.ndarray, cell_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = np.stack(
            [np.linalg.norm(queries - centroid, axis=1) for centroid in self.centres],
            axis=1,
        )
        return distances, distances * (1 - 1e-9) - cell_radii

    def load(self, block: pa.Table) -> dict[str, np.ndarray]:
        scalars = {
            name: block[name].to_numpy()
            for name in ("vec_id", "cell", "extent", "alignment")
        }
        return scalars | {
            "vector": as_matrix(block["vector"]),
            "code": as_matrix(block["code"]).view(np.uint64),
        }

    def scan(self, block: dict[str, np.ndarray], queries: np.ndarray) -> CodeScan:
        return CodeScan(self, block, queries)


class CodeScan:
    """A scan of one block, with each query's rotated residual from the cell centroid quantised into bit planes."""

    def __init__(
        self,
        quantiser: OneBitQuantiser,
        block: dict[str, np.ndarray],
        queries: np.ndarray,
    ):
        self.block = block
        self.queries = queries
        self.confidence = quantiser.confidence
        residuals = (queries - quantiser.centres[block["cell"][0]]) @ quantiser.rotation
        self.bits = residuals.shape[1]
        self.lengths = np.linalg.norm(residuals, axis=1, keepdims=True)
        self.lowest = residuals.min(axis=1, keepdims=True)
        self.step = np.ptp(residuals, axis=1, keepdims=True) / (2**QUERY_BITS - 1)
        levels = np.rint(
            (residuals - self.lowest) / np.where(self.step > 0, self.step, 1)
        ).astype(np.uint8)
        self.planes = [_pack_bits(levels >> plane & 1) for plane in range(QUERY_BITS)]
        self.totals = (self.lowest + self.step * levels).sum(axis=1, keepdims=True)

    def inner_products(self, rows: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated inner product of the residuals, and its error bound, for each (query, row) pair."""
        codes, norms, alignment = (
            self.block[name][rows] for name in ("code", "extent", "alignment")
        )
        level_sums = np.zeros((len(self.queries), len(codes)), np.int32)
        for plane in reversed(self.planes):
            level_sums *= 2
            for word in range(codes.shape[1]):
                level_sums += np.bitwise_count(plane[:, word, None] & codes[:, word])
        masked_sums = self.step * level_sums + self.lowest * np.bitwise_count(
            codes
        ).sum(axis=1)
        estimate = (2 * masked_sums - self.totals) * (
            norms / alignment / math.sqrt(self.bits)
        )
        variance = (
            self.lengths**2 * ((1 - alignment**2) / (self.bits - 1)) + self.step**2 / 12
        )
        return estimate, np.sqrt(variance) * (self.confidence * norms / alignment)

    def contenders(
        self, rows: slice, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        estimate, error_bound = self.inner_products(rows)
        squared_norm_sums = (self.lengths**2 + self.block["extent"][rows] ** 2) * (
            1 - 1e-9
        )
        return np.nonzero(
            squared_norm_sums - 2 * (estimate + error_bound) <= thresholds[:, None] ** 2
        )

    def costs(self, query_indices: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.square(
                self.queries[query_indices] - self.block["vector"][row_indices]
            ).sum(axis=1)
        )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return block_search.select_finite_vectors(df, id_column, vector_column).filter(
        exists("vector", lambda x: x != 0)
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.uint64)


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        np.square(vectors).sum(axis=1)[:, None]
        - 2 * vectors @ centroids.T
        + np.square(centroids).sum(axis=1)
    )


def _fit_centroids(
    sample: np.ndarray, num_cells: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = sample[rng.choice(len(sample), num_cells, replace=False)]
    chunks = np.array_split(sample, math.ceil(len(sample) / 2048))
    for _ in range(KMEANS_STEPS):
        assignments = np.concatenate(
            [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        for cell in np.unique(assignments):
            centroids[cell] = sample[assignments == cell].mean(axis=0)
    return centroids
