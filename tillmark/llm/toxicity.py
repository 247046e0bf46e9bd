"""Toxicity scoring with a string-kernel support vector machine (SVM) trained on sentences.

Labels apply to whole texts, which may be single sentences. Every sentence of a clean text is labelled clean. In a
toxic text, only sentences containing the most indicative words are labelled toxic, since the rest are usually
harmless. A text is scored by its most toxic sentences, so a long text neither dilutes an insult nor accumulates
a high score from many weak matches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bool_or,
    broadcast,
    col,
    collect_set,
    desc,
    exists,
    exp,
    explode,
    first,
    lit,
    row_number,
    size,
    sort_array,
    substring,
    when,
    xxhash64,
    zip_with,
)

from tillmark.llm import arrays, string_kernel
from tillmark.llm.batching import limit_arrow_batch_size
from tillmark.llm.columns import named, text_or_empty
from tillmark.llm.sentences import split_sentences
from tillmark.llm.skew import bounded_sample
from tillmark.llm.string_kernel import KernelMachine, LandmarkKernel
from tillmark.sources.scratch import materialize

MAX_BATCH_BYTES = 4 * 2**20
# Maximum indicative words per toxic text, and their minimum evidence as a fraction of that text's top word.
WITNESSES, WITNESS_SHARE = 3, 1 / 3
# Prefix lengths used as stems. Words that share a stem contribute to each other's evidence.
STEM_LENGTHS = (5, 7)
SVM_COST = 1.0
MINING_PASSES = 2
MISSPELLINGS_PER_WORD = 8
# A text's raw score is the total amount by which its top few sentence margins exceed this threshold.
SUSPECT_FROM, WORST_SENTENCES = -0.5, 3
# Weight, in labelled texts, of the calibration prior that a single sentence with margin 0 has probability 0.5.
BOUNDARY_WEIGHT = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated toxicity classifier.

    ``calibration`` maps the output of ``_extract_text_features`` to log odds. If ``machine`` is None, every text
    scores ``base_rate``.
    """

    machine: KernelMachine | None
    calibration: np.ndarray | None
    base_rate: float

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text of any length is toxic.

        A null text, or one without words, scores like a short clean one. Rows are scored independently, so
        duplicates get the same score, and no other column is read or written.
        """
        if self.machine is None:
            return lit(self.base_rate)
        terms = zip_with(
            _extract_text_features(self.machine, text),
            lit(self.calibration),
            lambda value, weight: value * weight,
        )
        return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    *,
    texts_per_class: int = 4000,
    sentences_per_class: int = 4000,
    landmarks: int = 512,
) -> ToxicityModel:
    """Train a model on the documents whose id has a label: 1 for toxic, 0 for clean.

    Two samples of at most ``texts_per_class`` whole texts per class are drawn by hash, one to train the SVM and one
    to calibrate its scores. Training starts with at most ``sentences_per_class`` sentences per class. Two passes of
    hard negative mining then each add up to half that number of the highest-scoring clean sentences.

    Invalid labels, null labels and null ids are ignored. An id or text with conflicting labels counts as toxic, and
    duplicate rows count once. Other columns are ignored. If a class has no sentences, as with empty input, every
    text scores the fraction of toxic labels, or 0 if there are no labels.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        named(id_column).alias("id"), text_or_empty(named(text_column)).alias("text")
    )
    doc_labels = labels.select(
        named(id_column).alias("id"), named(label_column).try_cast("int").alias("toxic")
    )
    doc_labels = (
        doc_labels.filter(col("toxic").isin(0, 1))
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_labels = materialize(doc_labels.join(texts.select("id").distinct(), "id"))
    class_counts = _count_by_class(doc_labels)
    base_rate = class_counts[1] / max(class_counts.total(), 1)

    sample = materialize(
        _sample_texts(texts, doc_labels, class_counts, texts_per_class)
    )
    sentences = materialize(_extract_sentences(sample.filter("trains")))
    svm = _train_kernel_machine(sentences, sentences_per_class, landmarks)
    if svm is None:
        return ToxicityModel(None, None, base_rate)
    calibration_rows = sorted(
        sample.filter("calibrates")
        .select(_extract_text_features(svm, col("text")), "toxic")
        .collect()
    )
    features, targets = map(np.array, zip(*calibration_rows))
    return ToxicityModel(svm, _calibrate(features, targets, base_rate), base_rate)


def _count_by_class(df: DataFrame) -> Counter[int]:
    return Counter(dict(df.groupBy("toxic").count().collect()))


def _sample_texts(
    texts: DataFrame, labels: DataFrame, class_counts: Counter[int], sample_size: int
) -> DataFrame:
    """Draw stratified training and calibration samples.

    Ids are sampled first, so the corpus is filtered by a bounded broadcast join instead of being shuffled.
    """
    splits = ("trains", "calibrates")
    hash_fraction = xxhash64("use", "id") / 2.0**64 + 0.5
    candidates = labels.withColumn("use", explode(lit(list(splits)))).filter(
        hash_fraction * lit([class_counts[0], class_counts[1]])[col("toxic")]
        <= 2 * sample_size + 100
    )
    rank = row_number().over(
        Window.partitionBy("use", "toxic").orderBy(hash_fraction, "id")
    )
    sampled_ids = candidates.withColumn("place", rank).filter(
        col("place") <= sample_size
    )
    return (
        texts.join(broadcast(sampled_ids), "id")
        .groupBy("text")
        .agg(
            F.max("toxic").alias("toxic"),
            *[bool_or(col("use") == split).alias(split) for split in splits],
        )
    )


def _extract_sentences(sample: DataFrame) -> DataFrame:
    def explode_sentences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in arrays.text_batch_slices(batch["text"], MAX_BATCH_BYTES):
                parsed = split_sentences(batch["text"][batch_slice])
                yield batch[batch_slice].drop_columns("text").take(
                    parsed.owners
                ).append_column("words", parsed.as_lists())

    texts = sample.select(xxhash64("text").alias("origin"), "toxic", "text")
    sentences = texts.mapInArrow(
        explode_sentences, "origin long, toxic int, words array<string>"
    )
    return sentences.withColumn("words", sort_array("words"))


def _score_words(sentences: DataFrame) -> DataFrame:
    """Return each ``word`` in the toxic texts with its ``evidence`` score and the toxic ``origins`` containing it.

    The score is the smoothed ratio of toxic to clean document frequency. An insult's counts are sparse across its
    inflections and compounds, so the evidence of words sharing its stem is added to its own toxic count.
    """
    by_word = sentences.select(
        "origin", "toxic", explode("words").alias("word")
    ).groupBy("word")
    word_stats = materialize(
        by_word.agg(
            collect_set(when(col("toxic") == 1, col("origin"))).alias("origins"),
            size(collect_set(when(col("toxic") == 0, col("origin")))).alias("clean"),
        ).withColumn("toxic", size("origins"))
    )
    stems = [
        xxhash64(lit(length), substring("word", 1, length)) for length in STEM_LENGTHS
    ]
    stemmed = word_stats.withColumn("stem", explode(array(*stems)))
    stem_counts = stemmed.groupBy("stem").agg(
        F.sum("toxic").alias("stem_toxic"), F.sum("clean").alias("stem_clean")
    )
    stem_evidence = (col("stem_toxic") - col("toxic")) / (col("stem_clean") + 1)
    evidence = (col("toxic") + stem_evidence) / (col("clean") + 1)
    candidates = stemmed.filter(col("toxic") > 0).join(
        stem_counts.hint("merge"), "stem"
    )
    return candidates.groupBy("word").agg(
        first("origins").alias("origins"), F.max(evidence).alias("evidence")
    )


def _select_indicative_words(sentences: DataFrame, limit: int) -> list[str]:
    """Select words frequent in toxic texts and rare in clean ones, ranked by how often they are a text's top words."""
    word_scores = _score_words(sentences)
    text_window = Window.partitionBy("origin").orderBy(
        desc("evidence"), desc(F.length("word")), "word"
    )
    is_indicative = (row_number().over(text_window) <= WITNESSES) & (
        col("evidence") >= WITNESS_SHARE * first("evidence").over(text_window)
    )
    candidates = word_scores.select(
        "word", "evidence", explode("origins").alias("origin")
    ).withColumn("named", is_indicative)
    word_counts = candidates.filter("named").groupBy("word", "evidence").count()
    top_rows = (
        word_counts.orderBy(desc("count"), desc("evidence"), "word")
        .limit(limit)
        .collect()
    )
    # Rare words can appear in one or two toxic texts by chance, so use them only as a fallback.
    reliable_words = [
        word
        for word, evidence, num_texts in top_rows
        if evidence >= 3 or (evidence > 1 and num_texts > 1)
    ]
    return reliable_words or [row["word"] for row in top_rows]


def _train_kernel_machine(
    sentences: DataFrame, sample_size: int, max_landmarks: int
) -> KernelMachine | None:
    """Train the SVM, using indicative words for up to half of the landmarks and hard negative words for the rest."""
    indicative_words = _select_indicative_words(sentences, max_landmarks // 2)
    if not indicative_words:
        return None
    is_labelled = (col("toxic") == 0) | exists(
        "words", lambda word: word.isin(indicative_words)
    )
    labelled = materialize(
        sentences.filter(is_labelled)
        .groupBy("words")
        .agg(F.min("toxic").alias("toxic"))
    )
    class_counts = _count_by_class(labelled)
    if len(class_counts) < 2:
        return None
    samples = [
        bounded_sample(
            labelled.filter(col("toxic") == label),
            "words",
            sample_size,
            class_counts[label],
        )
        for label in (0, 1)
    ]
    clean, toxic = ([row["words"] for row in sample.collect()] for sample in samples)
    toxic += _augment_with_misspellings(toxic, indicative_words)

    def train(landmarks: list[str]) -> KernelMachine:
        return string_kernel.train(
            toxic + clean,
            np.repeat([1, -1], [len(toxic), len(clean)]),
            landmarks,
            SVM_COST,
        )

    svm = train(indicative_words)
    for passes_left in range(MINING_PASSES, 0, -1):
        hard_negatives = _top_sentences_by_margin(
            labelled.filter(col("toxic") == 0), svm, sample_size // 2
        )
        clean += hard_negatives
        landmark_budget = (max_landmarks - len(svm.landmarks)) // passes_left
        svm = train(
            svm.landmarks
            + _mine_hard_negative_words(hard_negatives, svm)[:landmark_budget]
        )
    return svm


def _mine_hard_negative_words(
    clean_sentences: list[list[str]], svm: KernelMachine
) -> list[str]:
    """Return the words in clean sentences that are not yet landmarks, by descending contribution to the margin."""
    words = pa.array(
        sorted(
            {word for sentence in clean_sentences for word in sentence}
            - set(svm.landmarks)
        ),
        pa.string(),
    )
    terms = svm.word_terms(LandmarkKernel(svm.landmarks), words)
    return words.take(np.argsort(-terms, kind="stable")).to_pylist()


def _augment_with_misspellings(
    sentences: list[list[str]], indicative_words: list[str]
) -> list[list[str]]:
    """Generate a few toxic sentence variants per indicative word by doubling, inserting, deleting or masking a character.

    Sentences are reused, so even a word seen only once gets every type of misspelling.
    """
    rng = np.random.default_rng(0)
    templates = ["{0}{0}", "x{0}", "", "x"]
    remaining = dict.fromkeys(indicative_words, MISSPELLINGS_PER_WORD)
    variants = []
    for sentence in sentences * len(templates):
        indices = [index for index, word in enumerate(sentence) if word in remaining]
        if (
            len(indices) == 1
            and remaining[word := sentence[indices[0]]] > 0
            and len(word) > 1
        ):
            remaining[word] -= 1
            pos = int(rng.integers(1, len(word)))
            misspelled = (
                word[:pos]
                + templates[remaining[word] % len(templates)].format(word[pos])
                + word[pos + 1 :]
            )
            variants.append(
                [misspelled if token == word else token for token in sentence]
            )
    return variants


def _top_sentences_by_margin(
    sentences: DataFrame, svm: KernelMachine, limit: int
) -> list[list[str]]:
    @arrow_udf("double")
    def margin_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = LandmarkKernel(svm.landmarks)
        for word_lists in batches:
            words = word_lists.flatten().dictionary_encode()
            terms = svm.word_terms(kernel, words.dictionary)[words.indices.to_numpy()]
            yield pa.array(
                np.bincount(
                    word_lists.value_parent_indices().to_numpy(), terms, len(word_lists)
                )
            )

    scored = materialize(sentences.select("words", margin_udf("words").alias("margin")))
    return [
        row["words"]
        for row in scored.orderBy(desc(F.round("margin", 6)), "words")
        .limit(limit)
        .collect()
    ]


def _extract_text_features(svm: KernelMachine, text: Column) -> Column:
    """Compute a text's features from its sentence margins. See ``_build_calibration_features``."""

    def compute_features(kernel: LandmarkKernel, texts: pa.Array) -> np.ndarray:
        sentences = split_sentences(texts)
        terms = svm.word_terms(kernel, sentences.vocabulary)[sentences.words]
        margins = np.add.reduceat(terms, sentences.bounds[:-1]) + svm.bias
        raw_scores = _sum_top_positive(
            margins - SUSPECT_FROM, sentences.owners, len(texts)
        )
        return _build_calibration_features(
            raw_scores, np.bincount(sentences.owners, minlength=len(texts))
        )

    @arrow_udf("array<double>")
    def features_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = LandmarkKernel(svm.landmarks)
        for texts in batches:
            batch_slices = arrays.text_batch_slices(texts, MAX_BATCH_BYTES)
            features = np.concatenate(
                [
                    compute_features(kernel, texts[batch_slice])
                    for batch_slice in batch_slices
                ]
            )
            yield pa.ListArray.from_arrays(
                np.arange(len(features) + 1) * features.shape[1], features.ravel()
            )

    return features_udf(text_or_empty(text))


def _build_calibration_features(
    raw_scores: np.ndarray, sentence_counts: np.ndarray
) -> np.ndarray:
    """Build one feature row per text: intercept, square root of score density, log score and log length."""
    length = sentence_counts + 4
    return np.stack(
        [
            np.ones(len(length)),
            np.sqrt(raw_scores / length),
            np.log1p(raw_scores),
            np.log(length),
        ],
        axis=1,
    )


def _sum_top_positive(
    values: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Sum the largest positive values per text. Duplicate values, as from a repeated sentence, count once."""
    text_indices, negated = np.unique(
        np.stack([text_indices, -values.round(9)])[:, values > 0], axis=1
    )
    is_top_k = (
        np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
        < WORST_SENTENCES
    )
    return np.bincount(
        text_indices[is_top_k].astype(np.int64), -negated[is_top_k], num_texts
    )


def _calibrate(
    features: np.ndarray, targets: np.ndarray, base_rate: float
) -> np.ndarray:
    """Fit a logistic regression, reweighting the sampled classes to match the overall label distribution.

    With few labels there is a wide gap between the classes, so a prior anchors the fit to the SVM decision boundary.
    """
    sample_weights = (
        np.array([1 - base_rate, base_rate])[targets]
        / np.bincount(targets)[targets]
        * len(targets)
    )
    features = np.vstack(
        [features, _build_calibration_features(np.array([-SUSPECT_FROM]), np.ones(1))]
    )
    sample_weights = np.append(sample_weights, BOUNDARY_WEIGHT)
    targets = np.append(targets, 0.5)
    ridge = np.array([1e-3, 0.1, 0.1, 1.0])
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ features + np.diag(ridge)
        weights += np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (targets - probabilities)) - ridge * weights,
        )
    return weights
