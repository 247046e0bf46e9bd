"""Jobs that run each operator with production settings over its full table in an input directory."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
    when,
)

from tillmark.llm import (
    chat_snapshots,
    inner_product_search,
    language_id,
    mixing,
    near_duplicates,
    one_bit_search,
    packing,
    secret_scan,
    surrogates,
    toxicity,
)

NEIGHBOURS = 10
QUERY_EVERY = 100
QUANTISATION_SCALE = 1024

FOLDS, HELD_OUT_FOLD = 4, 2
TOXIC_FROM = 0.3

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2

SURROGATE_KEY_SETTING = "spark.tillmark.surrogates.secret"
TRIAL_KEY = "for trial runs only"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours of every hundredth embedding using one-bit codes, scored by distance."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = one_bit_search.build_index(embeddings)
    return one_bit_search.nearest(
        index, _select_queries(embeddings), NEIGHBOURS
    ).withColumnRenamed("distance", "score")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top ten matches by quantised inner product for every hundredth embedding, excluding itself."""
    vectors = inner_product_search.quantise_vectors(
        read_table(spark, data_dir, "embeddings"), QUANTISATION_SCALE
    )
    return inner_product_search.search_top_k(
        inner_product_search.build_index(vectors), _select_queries(vectors), NEIGHBOURS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions. Training excludes the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    model = language_id.fit(documents.filter(~_is_held_out()))
    return documents.select(
        "doc_id", model.identify(col("text")).alias("found")
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("found.nearest").alias("lang_pred"),
        col("found.cosine").alias("score"),
        (col("found.language") != col("found.nearest")).alias("rejected"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and label. Training excludes the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    score = build_toxicity_score(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= TOXIC_FROM).cast("int"))


def build_toxicity_score(documents: DataFrame, labels: DataFrame) -> Column:
    """Fit a model on the labels outside the held-out fold and return an expression that scores ``text``."""
    return toxicity.fit(documents, labels.filter(~_is_held_out())).score(col("text"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its smallest id, and the cluster size."""
    return near_duplicates.classes(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture that rebalances the sources, with at most four epochs per source."""
    return mixing.mix(read_table(spark, data_dir, "documents")).drop("key")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    return build_packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise and pack the documents. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = packing.tokenise_and_chunk(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_ID
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with PII replaced by surrogates, and the replacement count per document."""
    return pseudonymise(read_table(spark, data_dir, "documents"))


def pseudonymise(documents: DataFrame) -> DataFrame:
    """Replace PII using the secret key from the session config, and update ``n_chars`` if present."""
    secret_key = documents.sparkSession.conf.get(SURROGATE_KEY_SETTING, None)
    if not secret_key:
        warnings.warn(
            f"{SURROGATE_KEY_SETTING} is unset, so surrogates use a key that is public",
            stacklevel=2,
        )
    replaced = surrogates.replace_personal_data(documents, secret_key or TRIAL_KEY)
    if "n_chars" not in replaced.columns:
        return replaced
    return replaced.withColumn(
        "n_chars", when(col("n_replaced") > 0, length("text")).otherwise(col("n_chars"))
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per known pattern, a digest of those spans, and all detected spans."""
    known_kinds = [pattern.kind for pattern in secret_scan.SHAPES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", secret_scan.secret_spans(col("text")).alias("found")
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ],
        sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def maximal_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping any that are a prefix of a longer one."""
    return chat_snapshots.render_maximal(read_table(spark, data_dir, "conversations"))


def _select_queries(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % QUERY_EVERY == 0)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)
