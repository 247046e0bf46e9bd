import math

import numpy as np
import pytest

from tests.llm.corpora import read_sample_rows, with_colliding_columns
from tests.support import table
from tillmark.llm import inner_product_search, jobs, one_bit_search

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
EDGE_CASE_ROWS = [
    (1, [1.0, 0.0]),
    (1, [1.0, 0.0]),
    (2, [0.0, 1.0]),
    (3, [0.0, 1.0]),
    (4, [0.0, 0.0]),
    (5, None),
    (6, []),
    (7, [None, 1.0]),
    (8, [math.nan, 1.0]),
    (9, [-math.inf, 1.0]),
    (10, [1.0, 2.0, 3.0]),
    (None, [1.0, 1.0]),
    (11, [-2.0, 0.0]),
]


def make_clustered_vectors(n_vectors: int, dimension: int) -> np.ndarray:
    """Generate clustered vectors with varying spread and norm; a third of the rows are duplicates of one vector."""
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((8, dimension)) * np.geomspace(3, 0.2, dimension)
    vectors = (
        centres[rng.integers(8, size=n_vectors)]
        + rng.standard_normal((n_vectors, dimension)) * 0.4
    )
    vectors *= rng.lognormal(0, 0.3, (n_vectors, 1))
    vectors[::3] = vectors[0]
    return vectors


def brute_force_top_k(cost_fn, query_ids, n_vectors: int, k: int = 10) -> list[tuple]:
    results = []
    for query_id in query_ids:
        costs = cost_fn(query_id)
        neighbour_ids = [
            vec_id
            for vec_id in np.lexsort((np.arange(n_vectors), costs))
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, costs[vec_id])
            for rank, vec_id in enumerate(neighbour_ids, 1)
        ]
    return results


def exact_top_inner_products(vectors: np.ndarray, step: int) -> list[tuple]:
    quantised = np.floor(vectors * 1024).astype(np.int64)
    top_k = brute_force_top_k(
        lambda query_id: -quantised @ quantised[query_id],
        range(0, len(quantised), step),
        len(quantised),
    )
    return [(query_id, rank, vec_id, -cost) for query_id, rank, vec_id, cost in top_k]


def assert_approximate_neighbours(actual, vectors: np.ndarray, step: int) -> None:
    query_ids = range(0, len(vectors), step)
    expected = brute_force_top_k(
        lambda query_id: np.linalg.norm(vectors - vectors[query_id], axis=1),
        query_ids,
        len(vectors),
    )
    actual = sorted(map(tuple, actual.collect()))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.97 * len(expected)
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [math.dist(vectors[q], vectors[v]) for q, _, v, _ in actual]
    )


def test_one_bit_search_finds_neighbours_across_blocks(spark, as_on_a_cluster):
    vectors = make_clustered_vectors(3000, 80)
    embeddings_df = table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    index = one_bit_search.build_index(embeddings_df, block_rows=250, sample_rows=500)
    assert index.rows.count() == 3000 and index.blocks.max() > 1
    assert_approximate_neighbours(
        one_bit_search.nearest(index, embeddings_df.filter("vec_id % 10 = 0")),
        vectors,
        10,
    )


def test_one_bit_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((2000, 128))
    queries = rng.standard_normal((20, 128))
    quantiser = one_bit_search.OneBitQuantiser(
        np.zeros((1, 128)), np.linalg.qr(rng.standard_normal((128, 128)))[0], 2.2
    )
    block = quantiser.encode(vectors)
    block["code"] = np.array(block["code"].to_pylist()).view(np.uint64)
    scan = quantiser.scan(block, queries)
    estimate, error_bound = scan.inner_products(slice(None))
    exact = queries @ vectors.T
    assert np.polyfit(exact.ravel(), estimate.ravel(), 1)[0] == pytest.approx(
        1, abs=0.02
    )
    assert 0.96 < (abs(estimate - exact) <= error_bound).mean() < 0.985
    kth_distances = np.sort(np.linalg.norm(queries[:, None] - vectors, axis=2))[:, 9]
    assert len(scan.contenders(slice(None), kth_distances)[0]) < 0.2 * exact.size


def test_one_bit_search_handles_edge_case_rows(spark):
    embeddings_df = with_colliding_columns(
        table(spark, EDGE_CASE_ROWS, EMBEDDINGS_SCHEMA)
    )
    actual = sorted(
        one_bit_search.nearest(
            one_bit_search.build_index(embeddings_df), embeddings_df
        ).collect()
    )
    assert {row.query_id for row in actual} == {1, 2, 3, 11}
    assert actual[:4] == [
        (1, 1, 2, math.sqrt(2)),
        (1, 2, 3, math.sqrt(2)),
        (1, 3, 11, 3.0),
        (2, 1, 3, 0.0),
    ]


def test_inner_product_search_is_exact_across_blocks(spark, as_on_a_cluster):
    vectors = make_clustered_vectors(3000, 24)
    quantised_df = inner_product_search.quantise_vectors(
        table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA), 1024
    )
    index = inner_product_search.build_index(quantised_df, block_rows=250)
    assert index.method.head < 24 and index.blocks.max() > 1
    result_df = inner_product_search.search_top_k(
        index, quantised_df.filter("vec_id % 10 = 0")
    )
    assert sorted(result_df.collect()) == exact_top_inner_products(vectors, 10)


def test_inner_product_search_handles_edge_case_rows(spark):
    overflow_rows = [(12, [1e9, 0.0]), (13, [1e9, 1.0])]
    quantised_df = inner_product_search.quantise_vectors(
        with_colliding_columns(
            table(spark, EDGE_CASE_ROWS + overflow_rows, EMBEDDINGS_SCHEMA)
        ),
        1024,
    )
    actual = sorted(
        inner_product_search.search_top_k(
            inner_product_search.build_index(quantised_df), quantised_df
        ).collect()
    )
    matches_by_query = {
        query_id: [row[2:] for row in actual if row.query_id == query_id]
        for query_id in {row.query_id for row in actual}
    }
    assert set(matches_by_query) == {1, 2, 3, 4, 11, 12, 13}
    assert matches_by_query[1] == [
        (12, 2**20 * 10**9),
        (13, 2**20 * 10**9),
        (2, 0),
        (3, 0),
        (4, 0),
        (11, -(2**21)),
    ]
    assert matches_by_query[4] == [(vec_id, 0) for vec_id in (1, 2, 3, 11, 12, 13)]
    assert matches_by_query[12][0] == (13, 2**63 - 1)


def test_empty_input_returns_no_matches(spark):
    empty_df = table(spark, [], EMBEDDINGS_SCHEMA)
    queries_df = table(spark, [(1, [1.0])], EMBEDDINGS_SCHEMA)
    assert one_bit_search.nearest(
        one_bit_search.build_index(empty_df), queries_df
    ).isEmpty()
    quantised_df = inner_product_search.quantise_vectors(empty_df, 1024)
    assert inner_product_search.search_top_k(
        inner_product_search.build_index(quantised_df), quantised_df
    ).isEmpty()


def test_jobs_match_brute_force(spark, corpus):
    rows = sorted(read_sample_rows(corpus, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert_approximate_neighbours(jobs.nearest_embeddings(spark, corpus), vectors, 100)
    assert sorted(
        jobs.top_inner_products(spark, corpus).collect()
    ) == exact_top_inner_products(vectors, 100)
