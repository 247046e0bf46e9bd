import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    random_words,
    read_sample_rows,
    create_texts_df,
    with_colliding_columns,
)
from tests.support import table
from tillmark.llm import jobs, language_id

LATIN = "aeikmnt"
CYRILLIC = "аеикмнт"
OTHER_LATIN = "ouybdsrl"
EXAMPLES_SCHEMA = "text string, lang string"


def random_text_from_alphabet(alphabet: str, seed: int, n_words: int = 60) -> str:
    return " ".join(random_words(seed, n_words, alphabet))


def predict_languages(spark, model, texts) -> list:
    df = with_colliding_columns(create_texts_df(spark, texts))
    return [
        prediction
        for _, prediction in sorted(
            df.select("doc_id", model.identify(col("text"))).collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on training data in which one language is written in two scripts."""
    alphabets = [(LATIN, "both"), (CYRILLIC, "both"), (OTHER_LATIN, "other")]
    rows = [
        (random_text_from_alphabet(alphabet, seed), language)
        for alphabet, language in alphabets
        for seed in range(150)
    ]
    rows += [rows[0]] * 200 + [
        (None, "both"),
        ("", "empty"),
        ("12 34", "digits"),
        ("no language", None),
    ]
    return language_id.fit(
        with_colliding_columns(table(spark, rows, EXAMPLES_SCHEMA)),
        sample_per_language=200,
    )


def test_fits_centroids_for_each_script_of_a_language(spark, model):
    predictions = predict_languages(
        spark,
        model,
        [
            random_text_from_alphabet(alphabet, 1000, 80)
            for alphabet in (LATIN, CYRILLIC, OTHER_LATIN)
        ],
    )
    assert [prediction.language for prediction in predictions] == [
        "both",
        "both",
        "other",
    ]
    assert (
        min(predictions[0].cosine, predictions[1].cosine) > 0.9 * predictions[2].cosine
    )
    assert set(model.languages) == {"both", "other"}


def test_rejects_out_of_distribution_texts(spark, model):
    for prediction in predict_languages(
        spark,
        model,
        [
            random_text_from_alphabet("αβγδεζ", 1),
            random_text_from_alphabet("afghjqwxz", 1),
        ],
    ):
        assert prediction.language == "und" and prediction.nearest in model.languages


def test_handles_edge_case_texts(spark, model):
    mostly_other = (
        random_text_from_alphabet(LATIN, 1, 30)
        + " "
        + random_text_from_alphabet(OTHER_LATIN, 2, 400_000)
    )
    predictions = predict_languages(
        spark, model, [None, "", " 123 !? 😀", "k", "k", mostly_other]
    )
    assert predictions[:3] == [("und", "und", 0.0)] * 3
    assert predictions[3] == predictions[4] and [
        prediction.nearest for prediction in predictions[4:]
    ] == ["both", "other"]


def test_chunking_preserves_ngram_counts(monkeypatch):
    text = "Ab, cd!  " + random_text_from_alphabet(LATIN, 3, 200)
    letter_mask = np.strings.isalpha(np.arange(256, dtype="u4").view("U1"))
    unchunked_counts = language_id.ngram_counts(text, letter_mask)
    monkeypatch.setattr(language_id, "CHARACTERS_AT_ONCE", 7)
    assert (language_id.ngram_counts(text, letter_mask) == unchunked_counts).all()
    assert language_id.ngram_counts("A!", letter_mask).sum() == 2 + 2 + 1


def test_handles_empty_training_set_and_empty_input(spark, model):
    assert predict_languages(
        spark, language_id.fit(table(spark, [], EXAMPLES_SCHEMA)), ["text"]
    ) == [("und", "und", 0.0)]
    assert predict_languages(spark, model, []) == []


def test_held_out_accuracy(spark, corpus):
    labels_by_id = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(corpus, "documents")
    }
    predictions = jobs.document_languages(spark, corpus).collect()
    assert len(predictions) == len(labels_by_id) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == labels_by_id[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
    assert np.mean([row.rejected for row in predictions]) < 0.03
