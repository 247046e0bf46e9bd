from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    create_documents_df,
    preserves_colliding_columns,
    random_text,
    with_colliding_columns,
)
from tillmark.llm import jobs, mixing
from tillmark.llm.mixing import MixConfig

SIZES = np.array([100.0, 1000.0, 100_000.0])
SOURCES = np.array([2.0, 1.0, 1.0])


def weights(config: MixConfig) -> np.ndarray:
    powers = np.repeat(SIZES, SOURCES.astype(int)) ** mixing.choose_exponent(
        SIZES, SOURCES, config
    )
    return powers / powers.sum()


def test_exponent_achieves_target_entropy():
    actual = weights(MixConfig(entropy_bits=1.5, max_epochs=1e6))
    assert -actual @ np.log2(actual) == pytest.approx(1.5)
    assert weights(MixConfig(entropy_bits=9, max_epochs=1e6)) == pytest.approx(
        [0.25] * 4
    )
    assert weights(MixConfig(entropy_bits=0))[0] == pytest.approx(100 / 101_200)


def test_max_epochs_overrides_target_entropy():
    assert weights(MixConfig(entropy_bits=1.5, max_epochs=3))[
        0
    ] * 101_200 == pytest.approx(300)
    assert weights(MixConfig(max_epochs=2, budget_tokens=10**9))[0] == pytest.approx(
        100 / 101_200
    )


def test_samples_are_block_shuffled_within_source_quotas(spark, as_on_a_cluster):
    sources = ["hot"] * 900 + ["middle"] * 150 + [None] * 40
    documents_df = create_documents_df(
        spark,
        [(i, random_text(i, 5 + i % 20), source) for i, source in enumerate(sources)],
    )
    config = MixConfig(
        entropy_bits=1.5, max_epochs=3.5, budget_tokens=12_000, block_documents=8
    )
    samples_df = mixing.mix(with_colliding_columns(documents_df), config)
    rows = samples_df.collect()
    assert sum({row.source: row.weight for row in rows}.values()) == pytest.approx(1)
    for source in set(sources):
        source_rows = sorted(
            (row for row in rows if row.source == source), key=lambda row: row.offset
        )
        *offsets, total = accumulate((row.tokens for row in source_rows), initial=0)
        assert [row.offset for row in source_rows] == offsets and abs(
            total - source_rows[0].weight * 12_000
        ) <= 12.5
        block_keys = [
            block_key
            for block_key, _ in groupby((row.epoch, row.block) for row in source_rows)
        ]
        assert len(block_keys) == len(set(block_keys))
    sample_counts = Counter(row.doc_id for row in rows)
    assert {sample_counts[i] for i in range(900)} == {0, 1} and {
        sample_counts[i] for i in range(1050, 1090)
    } == {3, 4}
    null_source_rows = sorted(
        (row.offset, row.doc_id) for row in rows if row.source is None
    )
    assert [doc_id for _, doc_id in null_source_rows[:40]] != [
        doc_id for _, doc_id in null_source_rows[40:80]
    ]

    assert Counter(
        mixing.mix(documents_df.repartition(7), config).collect()
    ) == Counter(rows)
    sampled_docs = mixing.join_sampled_documents(
        with_colliding_columns(documents_df), samples_df
    ).collect()
    assert Counter(
        row.doc_id for row in sampled_docs
    ) == sample_counts and preserves_colliding_columns(sampled_docs)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 500_000
    rows = [
        (1, None, "a"),
        (2, " ", "empty"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, long_text, "a"),
    ]
    samples = mixing.mix(
        create_documents_df(spark, [*rows, (4, f"x y {long_text}", "b")])
    ).collect()
    assert Counter(row[:5] for row in samples) == Counter(
        [(3, "a", 2, 0.5, 0), (None, "a", 500_000, 0.5, 0), (4, "b", 500_002, 0.5, 0)]
    )


def test_supports_custom_size_column(spark):
    samples_df = mixing.mix(
        create_documents_df(spark, [(1, "abcde", "a")]),
        MixConfig(budget_tokens=15),
        col("n_chars"),
    )
    assert sorted((row.epoch, row.offset) for row in samples_df.collect()) == [
        (0, 0),
        (1, 5),
        (2, 10),
    ]


def test_empty_input_returns_no_samples(spark):
    assert mixing.mix(create_documents_df(spark, [])).isEmpty()


def test_job_token_shares_match_source_weights(spark, corpus):
    source_totals = (
        jobs.source_mix(spark, corpus)
        .groupBy("source", "weight")
        .sum("tokens")
        .collect()
    )
    total = sum(tokens for _, _, tokens in source_totals)
    assert len(source_totals) == 20 and all(
        tokens / total == pytest.approx(weight, abs=0.008)
        for _, weight, tokens in source_totals
    )
