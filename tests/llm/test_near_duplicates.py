import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    random_words,
    preserves_colliding_columns,
    random_text,
    read_sample_rows,
    create_texts_df,
    with_colliding_columns,
)
from tests.support import table
from tillmark.llm import bag_minhash, jobs, near_duplicates
from tillmark.llm.components import connected_components
from tillmark.llm.near_duplicates import DedupConfig


def shingles(text: str, width: int = 5) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap / (left.total() + right.total() - overlap)


def brute_force_components(n_nodes: int, edges) -> list[int]:
    roots = np.arange(n_nodes)
    for edge in edges:
        low, high = sorted(roots[list(edge)])
        roots[roots == high] = low
    return roots.tolist()


def brute_force_clusters(texts: list[str]) -> list[int]:
    multisets = list(map(shingles, texts))
    inverted_index = defaultdict(list)
    for doc_id, multiset in enumerate(multisets):
        for shingle in multiset:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    return brute_force_components(
        len(texts),
        [
            (a, b)
            for a, b in pairs
            if weighted_jaccard(multisets[a], multisets[b]) >= 0.8
        ],
    )


def replace_random_words(words: list[str], seed: int, n_edits: int) -> list[str]:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(words)), n_edits),
            random_words(seed, n_edits),
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


@pytest.mark.parametrize(
    "left, right",
    [
        ("a b c d", "a b c e"),
        ("a " * 10, "a " * 7),
        ("a " * 1000 + "b", "a " * 300 + "b " * 50),
        ("a a b", "a b b"),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    left_sig, right_sig = bag_minhash.compute_signatures(
        bag_minhash.build_shingle_multisets(pa.array([left, right]), 1), 8192
    )
    assert (left_sig == right_sig).mean() == pytest.approx(
        weighted_jaccard(shingles(left, 1), shingles(right, 1)), abs=0.02
    )


def test_signature_is_independent_of_points_per_slot_and_batching():
    texts = [
        "",
        "one",
        "x y " * 300,
        random_text(0, 500),
        "é" * 40 + " " + random_text(1, 9),
    ]
    batch_signatures = bag_minhash.compute_signatures(
        bag_minhash.build_shingle_multisets(pa.array(texts), 5), 64, points_per_slot=30
    )
    for text, signature in zip(texts, batch_signatures):
        multiset = bag_minhash.build_shingle_multisets(
            pa.array([f" {text.upper()}\n"]), 5
        )
        assert (
            bag_minhash.compute_signatures(multiset, 64, points_per_slot=0.5)
            == signature
        ).all()
        assert sorted(multiset.weights) == sorted(shingles(text).values())


def test_connected_components_of_chains_and_stars_across_partitions(spark):
    chain_nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *[(399, leaf) for leaf in range(60, 399)],
        (400, 400),
        (401, 402),
        (402, 401),
    ]
    components_df = connected_components(
        table(spark, edges, "a long, b long").repartition(8), links_per_task=100
    )
    expected = [
        (node, root)
        for node, root in enumerate(brute_force_components(403, edges))
        if node != root
    ]
    assert sorted(components_df.collect()) == expected


def test_clusters_match_brute_force_with_skewed_buckets(spark, as_on_a_cluster):
    base = random_words(1, 120)
    chain = [random_words(2, 120)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    dissimilar = [replace_random_words(base, seed, 5) for seed in range(200, 215)]
    variants = (
        [replace_random_words(base, seed, 1 + seed % 3) for seed in range(100, 160)]
        + dissimilar
        + chain
    )
    variants += [replace_random_words(words, 300, 2) for words in dissimilar]
    texts = [" ".join(words) for words in variants]
    texts += [
        f"{random_text(3, 100)} {random_text(seed, 8 + seed % 40)}"
        for seed in range(400, 480)
    ]
    texts += [
        random_text(seed, 20) + " is so." * (seed % 200) for seed in range(500, 900, 10)
    ]
    texts += [texts[0]] * 150
    actual = near_duplicates.classes(
        create_texts_df(spark, texts), settings=DedupConfig(part_shingles=3000)
    ).collect()
    expected = brute_force_clusters(texts)
    assert sorted(actual) == [
        (doc_id, root, expected.count(root)) for doc_id, root in enumerate(expected)
    ]


@pytest.fixture(scope="module")
def odd_documents(spark):
    long_text = random_text(5, 150_000)
    text = random_text(6, 50)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "two words"),
        (5, "Two  WORDS"),
        (6, "two others"),
        (7, long_text),
    ]
    rows += [
        (8, long_text + " and more"),
        (9, long_text[:400_000] + random_text(7, 70_000)),
    ]
    rows += [(10, text), (10, text), (None, text), (10, "another text under a used id")]
    return with_colliding_columns(table(spark, rows, "doc_id long, text string"))


def test_clusters_edge_case_rows(odd_documents):
    expected = [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 2),
        (5, 4, 2),
        (6, 6, 1),
        (7, 7, 2),
        (8, 7, 2),
        (9, 9, 1),
    ]
    expected += [(10, 10, 3), (10, 10, 3), (None, 10, 3), (10, 10, 1)]
    assert Counter(near_duplicates.classes(odd_documents).collect()) == Counter(
        expected
    )


def test_deduplication_keeps_one_row_per_cluster(odd_documents):
    deduplicated = near_duplicates.deduplicate_documents(odd_documents).collect()
    assert sorted(row.doc_id for row in deduplicated) == [
        1,
        4,
        6,
        7,
        9,
        10,
        10,
    ] and preserves_colliding_columns(deduplicated)


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicates.classes(create_texts_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, corpus):
    texts = [
        row["text"]
        for row in sorted(
            read_sample_rows(corpus, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert [
        row.class_id
        for row in sorted(jobs.near_duplicate_classes(spark, corpus).collect())
    ] == brute_force_clusters(texts)
