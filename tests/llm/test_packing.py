import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    preserves_colliding_columns,
    random_text,
    read_sample_rows,
    create_texts_df,
    with_colliding_columns,
)
from tests.support import table
from tillmark.llm import configuration_lp, jobs, packing
from tillmark.llm.tokenising import Encoder


def get_sequence_counts(lengths, capacity: int) -> tuple[int, int, int]:
    """Return the planned sequence count, its lower bound, and the count from best-fit packing alone."""
    histogram = np.bincount(lengths, minlength=capacity + 1)
    plan = configuration_lp.plan_sequences(histogram)
    packed_histogram = sum(
        np.bincount(pattern, minlength=capacity + 1) * count
        for pattern, count in plan.sequences.items()
    )
    assert (packed_histogram == histogram).all() and max(
        map(sum, plan.sequences)
    ) <= capacity
    best_fit = configuration_lp.complete_with_best_fit(Counter(), histogram)
    return sum(plan.sequences.values()), plan.lower_bound, best_fit.total()


def assert_contiguous(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_lp_outperforms_best_fit_on_adversarial_input():
    n_planned, _, n_best_fit = get_sequence_counts(
        [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200, 100
    )
    assert n_best_fit == 1100 and 900 <= n_planned <= 905


@pytest.mark.parametrize(
    "low, high", [(1, 1024), (257, 500), (1, 60), (300, 900), (1024, 1024)]
)
def test_plan_is_within_half_percent_of_lower_bound(low, high):
    n_planned, lower_bound, n_best_fit = get_sequence_counts(
        np.random.default_rng(0).integers(low, high + 1, 20_000), 1024
    )
    assert lower_bound <= n_planned <= min(n_best_fit, 1.005 * lower_bound)


def test_plan_size_is_bounded_for_large_corpus():
    histogram = np.r_[0, np.random.default_rng(1).integers(10**8, 10**9, 256)]
    plan = configuration_lp.plan_sequences(histogram)
    assert (
        len(plan.sequences) < 5000
        and sum(plan.sequences.values()) <= 1.005 * plan.lower_bound
    )


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_distinct_word_encoding_matches_reference_tokenizer(name):
    fragments = [
        *"ab Z9.,'\n\t\r!é中😀  　\u0085\x00\x1f",
        "  ",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
        "\n\n",
    ]
    rng = random.Random(0)
    texts = [
        "",
        *["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)],
        random_text(0, 5000),
        "",
    ]
    path = Path(os.environ["TOKENIZER_DIR"], name)
    encoder = Encoder(path.read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(str(path))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected
    assert [ids.tolist() for ids in encoder.encode(pa.array(["", ""]))] == [[], []]


def test_edge_case_documents_round_trip(spark, as_on_a_cluster, tokenizer_file):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 31),
        (4, " a" * 32),
        (5, random_text(1, 30_000)),
        (None, "no id"),
    ]
    rows += [(6, "said again")] * 300 + [
        (seed, random_text(seed, seed % 25)) for seed in range(10, 200)
    ]
    documents_df = with_colliding_columns(
        table(spark, rows, "doc_id long, text string")
    )
    packed_df = packing.pack(
        with_colliding_columns(
            packing.tokenise_and_chunk(documents_df, tokenizer_file, 32, 2)
        ),
        32,
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert assert_contiguous(chunks, 32) == len(
        sequences
    ) and preserves_colliding_columns(chunks)

    tokenizer = Tokenizer.from_file(tokenizer_file)
    token_ids = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for doc_id, text in rows
    }
    for row in chunks:
        assert (
            sequences[row.sequence_id][row.offset :][: row.length]
            == token_ids[row.doc_id][row.start :][: row.length]
        )
    assert sum(row.length for row in chunks) == sum(
        len(token_ids[doc_id]) for doc_id, _ in rows
    )
    chunk_spans = sorted(row[:4] for row in chunks if row.doc_id in (1, 2, 3, 4))
    assert chunk_spans == [
        (1, 0, 0, 1),
        (2, 0, 0, 1),
        (3, 0, 0, 32),
        (4, 0, 0, 1),
        (4, 1, 1, 32),
    ]


def test_empty_input_returns_no_sequences(spark, tokenizer_file):
    assert packing.pack(
        packing.tokenise_and_chunk(create_texts_df(spark, []), tokenizer_file, 32, 2),
        32,
    ).isEmpty()


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack(
            table(
                spark,
                [(1, 0, 33), (2, 0, None), (3, 0, 5)],
                "doc_id long, piece int, length long",
            ),
            32,
        )


def test_job_packs_near_capacity_and_checksums_every_chunk(
    spark, corpus, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    chunks = jobs.packed_pieces(spark, corpus).collect()
    token_ids = {
        row["doc_id"]: np.array(
            tokenizer.encode(row["text"], add_special_tokens=False).ids + [2], "<u4"
        )
        for row in read_sample_rows(corpus, "documents")
    }
    n_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(row.length for row in chunks) == n_tokens
        and assert_contiguous(chunks, 1024) <= 1.005 * n_tokens / 1024
    )
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length].tobytes())
        for row in chunks
    )
