"""Corpus pipeline that filters, deduplicates, pseudonymises, mixes and packs documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
the last preserve the input columns, including extra columns with any name. Every stage processes texts of any
length without truncation, accepts nulls in any column, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.llm import jobs, mixing, near_duplicates, toxicity
from tillmark.sources.scratch import scratch_scope
from tillmark.sources.store import Store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels table in ``sf_dir``.

    Null and empty texts score as non-toxic, and duplicate rows get the same score. Without labels, no rows are dropped.
    """
    model = toxicity.fit(docs, jobs.read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score(col("text")) < jobs.TOXIC_FROM)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates.

    Identical rows are also deduplicated, and all null and empty texts form a single cluster.
    """
    return near_duplicates.deduplicate_documents(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace names, addresses and account numbers with realistic keyed surrogates.

    No rows are dropped. ``text`` and ``n_chars`` are updated only for documents that contain PII.
    """
    return jobs.pseudonymise(docs).drop("n_replaced")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling large ones and upsampling small ones. Repeated documents keep their ID.

    A null source is treated as a separate source. Null and empty texts are never sampled.
    """
    return mixing.join_sampled_documents(docs, mixing.mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including duplicates, into as few sequences as possible.

    Returns one row per chunk with its sequence and offset. A null or empty text produces a single-token chunk.
    """
    return jobs.build_packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is written under its stage name and read back."""
    store = Store(spark, out_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = store.write(name, stage(spark, docs, sf_dir))
    return docs
