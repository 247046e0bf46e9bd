"""Helpers for generating synthetic documents and test DataFrames."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' temporary columns, plus one that needs quoting.
COLLIDING_COLUMNS = [
    "row",
    "key",
    "id",
    "digest",
    "node",
    "size",
    "salt",
    "serial",
    "place",
    "position",
    "draw",
    "words",
    "a.b",
]


def random_words(
    seed: int, count: int, alphabet: str = "aeioubdfghklmnprst"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def create_texts_df(spark, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string")


def create_documents_df(spark, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, source)`` rows."""
    return table(
        spark,
        [(i, text, "en", source, text and len(text) or 0) for i, text, source in rows],
        DOCUMENTS_SCHEMA,
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit(f"own {name}").alias(name) for name in COLLIDING_COLUMNS]
    )


def preserves_colliding_columns(rows: Sequence) -> bool:
    return all(row[name] == f"own {name}" for row in rows for name in COLLIDING_COLUMNS)


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
