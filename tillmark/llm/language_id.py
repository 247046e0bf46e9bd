"""Language identification with a nearest-centroid classifier over character n-gram vectors.

Each text is encoded as an L2-normalised TF-IDF vector of hashed n-grams. Spherical k-means fits several centroids
per language, since one language can have several scripts or registers. A text is assigned the language of the
centroid with the highest cosine similarity, unless its distance exceeds that of nearly all of that language's
training texts.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    xxhash64,
)

from tillmark.llm import arrays
from tillmark.llm.batching import limit_arrow_batch_size
from tillmark.llm.columns import named, text_or_empty
from tillmark.sources.literals import literal_table

UNDETERMINED = "und"
LONGEST_NGRAM = 4
BUCKET_BITS = 15
BUCKETS = 2**BUCKET_BITS
CHARACTERS_AT_ONCE = 2**20
KMEANS_STEPS = 6
# Number of training examples a language needs for each additional centroid.
EXAMPLES_PER_CENTROID = 50
# The centroids are serialised with every task and take 256 MB at this limit.
MAX_CENTROIDS = 2048


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``centroids`` has one column per centroid, aligned with ``languages`` and ``radii``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    def identify(self, text: Column) -> Column:
        """Classify the full, untruncated text and return a struct of ``language``, ``nearest`` and ``cosine``.

        ``nearest`` is the language of the closest centroid, with ties broken alphabetically. ``language`` is the
        same, or "und" if the text is outside that centroid's radius. Both are "und", with cosine 0, if the text is
        null, empty or has no letters, or if the model was fitted on no examples. Rows are classified independently,
        so duplicate rows get identical results. No other column is read or written.
        """
        result_type = pa.struct(
            {"language": pa.string(), "nearest": pa.string(), "cosine": pa.float64()}
        )

        @arrow_udf("language string, nearest string, cosine double")
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            letter_mask = _build_letter_mask()
            for texts in batches:
                yield pa.array(
                    [self._judge(text.as_py(), letter_mask) for text in texts],
                    result_type,
                )

        return identify(text_or_empty(text))

    def _judge(self, text: str, letter_mask: np.ndarray) -> tuple[str, str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, UNDETERMINED, 0.0
        buckets, weights = _tfidf_vector(ngram_counts(text, letter_mask), self.idf)
        cosines = weights @ self.centroids.take(buckets, axis=0)
        best_idx = int(cosines.argmax())
        nearest = self.languages[best_idx]
        cosine = min(float(cosines[best_idx]), 1.0)
        return (
            nearest if 1 - cosine <= self.radii[best_idx] else UNDETERMINED,
            nearest,
            cosine,
        )


def fit(
    examples: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    *,
    centroids: int = 4,
    sample_per_language: int = 2000,
    coverage: float = 0.995,
) -> LanguageModel:
    """Fit up to ``centroids`` centroids per language, with a radius at the ``coverage`` quantile of its distances.

    Document frequencies are computed over all examples. Centroids are fitted on a deduplicated, hash-based sample
    of at most ``sample_per_language`` full texts per language. Rows with a null language or no letters are
    dropped. If no rows remain, the result is an empty model that always predicts "und".
    """
    limit_arrow_batch_size(examples.sparkSession)
    df = examples.select(
        named(text_column).alias("text"),
        named(language_column).cast("string").alias("language"),
    )
    df = df.filter(col("language").isNotNull() & col("text").rlike(r"\p{L}"))
    counts_df = df.groupBy("language").agg(approx_count_distinct("text"))
    language_counts = counts_df.limit(MAX_CENTROIDS // centroids + 1).collect()
    if len(language_counts) * centroids > MAX_CENTROIDS:
        raise ValueError(
            f"a model holds at most {MAX_CENTROIDS} centroids; ask for fewer per language"
        )
    idf = _inverse_document_frequencies(df)

    def fit_language(group_key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("draw")
        vectors = [
            (b.values.to_numpy(), w.values.to_numpy())
            for b, w in zip(sample["buckets"], sample["weights"])
        ]
        centres, distances = _spherical_kmeans(
            vectors, min(centroids, 1 + len(vectors) // EXAMPLES_PER_CENTROID)
        )
        radius = float(np.quantile(distances, coverage, method="higher"))
        return pa.table(
            {
                "language": [group_key[0]],
                "radius": [radius],
                "centres": [centres.tobytes()],
            }
        )

    fitted_df = (
        _sample_vectors(df, language_counts, sample_per_language, idf)
        .groupBy("language")
        .applyInArrow(fit_language, "language string, radius double, centres binary")
    )
    centroid_records = [
        (language, radius, centre)
        for language, radius, centres in sorted(fitted_df.collect())
        for centre in np.frombuffer(centres, np.float32).reshape(-1, BUCKETS)
    ]
    languages, radii, centres = (
        zip(*centroid_records) if centroid_records else ((), (), ())
    )
    return LanguageModel(
        idf, np.array(centres).T.copy(), list(languages), np.array(radii)
    )


def ngram_counts(text: str, letter_mask: np.ndarray) -> np.ndarray:
    """Count n-grams per hash bucket, after lowercasing and collapsing each run of non-letters to one separator."""
    counts = np.zeros(BUCKETS, np.int64)
    padded, tail = f"{text} ", np.zeros(1, np.uint32)
    for start in range(0, len(padded), CHARACTERS_AT_ONCE):
        codes = arrays.code_points(padded[start : start + CHARACTERS_AT_ONCE].lower())
        codes = np.concatenate([tail, codes * letter_mask.take(codes)])
        codes = codes[(codes != 0) | arrays.run_start_mask(codes)]
        hashes = np.zeros(len(codes) + 1, np.uint32)
        ngram_hashes = []
        for ngram_size in range(1, LONGEST_NGRAM + 1):
            hashes = (hashes[:-1] + codes[ngram_size - 1 :] + 1) * np.uint32(0x9E3779B1)
            ngram_hashes.append(hashes[max(len(tail) - ngram_size + 1, 0) :])
        counts += np.bincount(
            np.concatenate(ngram_hashes) >> (32 - BUCKET_BITS), minlength=BUCKETS
        )
        tail = codes[1 - LONGEST_NGRAM :]
    return counts


def _build_letter_mask() -> np.ndarray:
    """Build a code point mask of letters and of the combining marks that many scripts use for vowels."""
    mask = np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
    mask[
        [
            code
            for code in range(0x300, 0x2000)
            if unicodedata.category(chr(code))[0] == "M"
        ]
    ] = True
    return mask


def _tfidf_vector(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    buckets = np.flatnonzero(counts > 0)
    weights = (1 + np.log(counts.take(buckets).astype(np.float32))) * idf.take(buckets)
    return buckets, weights / np.linalg.norm(weights)


def _inverse_document_frequencies(df: DataFrame) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra entry after the last bucket holds the total document count.
        letter_mask = _build_letter_mask()
        doc_counts = np.zeros(BUCKETS + 1, np.int32)
        for batch in batches:
            doc_counts[BUCKETS] += len(batch)
            for text in batch["text"]:
                doc_counts[:BUCKETS] += ngram_counts(text.as_py(), letter_mask) > 0
        nonzero_buckets = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "texts": doc_counts[nonzero_buckets]}
        )

    partial_counts = df.select("text").mapInArrow(
        count_documents, "bucket long, texts int"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_counts = np.zeros(BUCKETS + 1)
    doc_counts[totals["bucket"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_counts[BUCKETS]) / (1 + doc_counts[:BUCKETS]))).astype(
        np.float32
    )


def _sample_vectors(
    df: DataFrame, counts: list, limit: int, idf: np.ndarray
) -> DataFrame:
    """Return TF-IDF vectors for up to ``limit`` distinct texts per language, sampled by lowest hash."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = _build_letter_mask()
        for batch in batches:
            buckets, weights = zip(
                *(
                    _tfidf_vector(ngram_counts(text.as_py(), mask), idf)
                    for text in batch["text"]
                )
            )
            vectors = {
                "buckets": [indices.astype(np.int16) for indices in buckets],
                "weights": list(weights),
            }
            yield pa.record_batch(
                {"language": batch["language"], "draw": batch["draw"], **vectors}
            )

    joined = df.join(
        broadcast(
            literal_table(df.sparkSession, counts, "language string, texts long")
        ),
        "language",
    )
    hashed = joined.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    sampled = hashed.filter(
        col("draw") * col("texts") <= 1.5 * limit + 100
    ).dropDuplicates(["language", "draw"])
    vectors = sampled.mapInArrow(
        vectorise,
        "language string, draw double, buckets array<short>, weights array<float>",
    )
    row_number = F.row_number().over(Window.partitionBy("language").orderBy("draw"))
    return vectors.withColumn("place", row_number).filter(col("place") <= limit)


def _spherical_kmeans(
    vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit-length centroids and each vector's leave-one-out cosine distance to its nearest centroid."""
    assignments = np.arange(len(vectors)) % k
    for step in range(KMEANS_STEPS + 1):
        cluster_sums = np.zeros((BUCKETS, k), np.float32)
        for (buckets, weights), cluster in zip(vectors, assignments):
            cluster_sums[buckets, cluster] += weights
        norms = np.linalg.norm(cluster_sums, axis=0)
        dot_products = np.array(
            [
                weights @ cluster_sums.take(buckets, axis=0)
                for buckets, weights in vectors
            ]
        )
        is_assigned = assignments[:, None] == np.arange(k)
        squared_norms = np.where(is_assigned, norms**2 - 2 * dot_products + 1, norms**2)
        cosines = (dot_products - is_assigned) / np.sqrt(np.maximum(squared_norms, 1))
        if step < KMEANS_STEPS:
            assignments = cosines.argmax(axis=1)
    return (cluster_sums[:, norms > 0] / norms[norms > 0]).T, 1 - cosines.max(axis=1)
