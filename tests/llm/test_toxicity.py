import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    random_words,
    read_sample_rows,
    create_texts_df,
    with_colliding_columns,
)
from tests.support import pairwise_auc, get_sample_data_dir, table
from tillmark.llm import jobs, string_kernel, toxicity
from tillmark.llm.sentences import split_sentences

# The insults in this file and their obfuscated spellings are synthetic test data.
INSULTS = ["idiot", "stupid", "worthless", "pathetic"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_sentence(seed: int, insult: str = "") -> str:
    words = random.Random(seed).sample(random_words(0, 400), 8)
    return " ".join([*words[:4], insult, *words[4:]]) + "."


def score_texts(spark, model, texts) -> list[float]:
    df = with_colliding_columns(create_texts_df(spark, texts))
    return [
        score
        for _, score in sorted(df.select("doc_id", model.score(col("text"))).collect())
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_sentence(seed, INSULTS[seed % 4] if seed < 120 else "")
        for seed in range(600)
    ] + [None, ""]
    labels = [(seed, int(seed < 120)) for seed in range(602)] + [
        (0, 1),
        (0, 0),
        (None, 1),
        (200, None),
        (999, 1),
    ]
    documents_df = with_colliding_columns(create_texts_df(spark, texts)).withColumn(
        "toxic", lit(1)
    )
    return toxicity.fit(
        documents_df.union(documents_df),
        with_colliding_columns(table(spark, labels, LABELS_SCHEMA)),
    )


def test_kernel_matches_reference_implementation():
    def to_unit_vector(word: str) -> dict:
        weights, padded = Counter(), f" {word} "
        for first, middle, last in combinations(range(len(padded)), 3):
            if (skipped := last - first - 2) <= string_kernel.MAX_SKIPPED:
                weights[padded[first], padded[middle], padded[last]] += (
                    string_kernel.DECAY**skipped
                )
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    def compute_kernel(left: dict, right: dict) -> float:
        return (
            sum(weight * right.get(key, 0) for key, weight in left.items())
            ** string_kernel.POWER
        )

    landmarks = ["idiot", "banana", "a", "grüße"]
    words = ["iddiot", "ananas", "a", "größe", *random_words(1, 300)]
    expected = [
        [compute_kernel(vector, to_unit_vector(landmark)) for landmark in landmarks]
        for vector in map(to_unit_vector, words)
    ]
    actual = np.concatenate(list(string_kernel.LandmarkKernel(landmarks).rows(words)))
    assert actual == pytest.approx(np.array(expected), abs=1e-3)


def test_split_sentences_normalises_simple_obfuscation():
    result = split_sentences(
        pa.array(["You I.D.I.O.T, you! So s t u p i d\nend", "", "...", "x" * 100])
    )
    sentences = [sorted(words) for words in result.as_lists().to_pylist()]
    assert sentences == [
        ["idiot", "you"],
        ["so", "stupid"],
        ["end"],
        ["x" * 4, "x" * 48],
    ]
    assert result.owners.tolist() == [0, 0, 0, 3]


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "IDIOT",
        "i.d.i.o.t",
        "s t u p i d",
        "stuupid",
        "idiiot",
        "worthxless",
        "pathet1c",
        "wrthless",
    ]
    assert (
        min(
            score_texts(
                spark, model, [make_sentence(1000, word) for word in obfuscated]
            )
        )
        >= jobs.TOXIC_FROM
    )
    benign = ["", "studio", "idiom", "worthy", "path", "aesthetic"]
    assert (
        max(score_texts(spark, model, [make_sentence(1000, word) for word in benign]))
        < jobs.TOXIC_FROM
    )


def test_learns_insult_when_each_inflection_occurs_once(spark):
    inflections = [
        f"trottel{suffix}"
        for suffix in ("", "n", "s", "ig", "ige", "iger", "iges", "haft")
    ]
    insults = INSULTS * 5 + inflections
    texts = [
        make_sentence(seed, insult) for seed, insult in enumerate(insults + [""] * 400)
    ]
    labels = [(seed, int(seed < len(insults))) for seed in range(len(texts))]
    model = toxicity.fit(
        create_texts_df(spark, texts), table(spark, labels, LABELS_SCHEMA)
    )
    unseen_score, clean_score = score_texts(
        spark, model, [make_sentence(1000, "trotteligen"), make_sentence(1000)]
    )
    assert (
        set(inflections) <= set(model.machine.landmarks)
        and clean_score < jobs.TOXIC_FROM <= unseen_score
    )


def test_handles_edge_case_texts(spark, model):
    long_text = " ".join(make_sentence(seed) for seed in range(1000, 1050)) * 600
    insults = " ".join(
        make_sentence(seed, INSULTS[seed % 4]) for seed in range(2000, 2004)
    )
    texts = [None, "", "?!", long_text, f"{long_text} {insults}", insults, insults]
    (
        null_score,
        empty_score,
        no_words_score,
        clean_score,
        toxic_suffix_score,
        toxic_score,
        duplicate_score,
    ) = score_texts(spark, model, texts)
    assert 0 <= null_score == empty_score == no_words_score < jobs.TOXIC_FROM
    assert (
        clean_score < jobs.TOXIC_FROM <= toxic_suffix_score
        and toxic_score == duplicate_score <= 1
    )
    assert (
        score_texts(spark, model, [""]) == [empty_score]
        and score_texts(spark, model, []) == []
    )


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(0, 0)], 0.0), ([(0, 1)], 1.0)])
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    model = toxicity.fit(
        create_texts_df(spark, ["some words"]), table(spark, labels, LABELS_SCHEMA)
    )
    assert score_texts(spark, model, ["other words", None]) == [score, score]


def test_held_out_accuracy(spark):
    data_dir = get_sample_data_dir("sf0.1")
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(data_dir, "labels")
    }
    scored_rows = jobs.toxicity_scores(spark, data_dir).collect()
    assert len(scored_rows) == 10_000 and all(
        row.predicted == (row.score >= 0.3) for row in scored_rows
    )
    held_out = [
        (row.score, row.predicted, labels_by_id[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    score, predicted, label = np.array(held_out).T
    assert pairwise_auc(score, label) > 0.95
    assert predicted[label == 1].mean() > 0.9 and predicted[label == 0].mean() < 0.01
