import random

from pyspark.sql.functions import col

from tests.support import table
from tillmark.functions.text import WHITE_SPACE, normalise_label


def normalise_labels(spark, labels):
    df = table(spark, enumerate(labels), "n int, label string").select(
        "n", normalise_label(col("label"))
    )
    return [label for _, label in sorted(df.collect())]


def test_words_start_after_any_uncased_character(spark):
    labels = [
        "KID'S e-bike",
        "\t3d PRINTING\xa0",
        "garden  care",
        "陶器pot",
        "",
        " \u2003",
        None,
    ]
    assert normalise_labels(spark, labels) == [
        "Kid'S E-Bike",
        "3D Printing",
        "Garden  Care",
        "陶器Pot",
        "",
        "",
        None,
    ]


def test_matches_python_strip_and_title_on_random_text(spark):
    rng = random.Random(1)
    alphabet = "abAB  '-$\\0\"éÉчЧßŉǆǄªİ陶😀" + WHITE_SPACE[:8]
    labels = ["".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(5000)]
    assert normalise_labels(spark, labels) == [
        label.strip().title() for label in labels
    ]


def test_very_long_labels_are_fully_normalised(spark):
    labels = ["Aisle " * 50_000 + "End", "aisle " * 50_000, "a" + " " * 100_000 + "b"]
    assert normalise_labels(spark, labels) == [
        label.strip().title() for label in labels
    ]
