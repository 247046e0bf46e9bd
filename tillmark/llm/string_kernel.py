"""A support vector machine over sentences, with a subsequence string kernel and Nyström landmarks.

Word similarity is based on shared three-character subsequences, whose weights decay with each skipped character
(Lodhi et al., 2002), so "iddiot" and "idot" stay close to "idiot". The word kernel is normalised and raised to a
power, and the sentence kernel is its sum over all word pairs. The Nyström approximation then represents a
sentence by its kernel values against only a few hundred landmark words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillmark.llm import arrays

MAX_SKIPPED = 2
DECAY = 0.6
POWER = 2
# Each subsequence is packed into a 32-bit sort key: word index in the batch, hash, and number of skipped characters.
WORD_BITS, HASH_BITS, SKIP_BITS = 8, 22, 2
NEWTON_STEPS = 30


class LandmarkKernel:
    """Kernel between words and fixed landmarks, computed with an inverted index of the landmarks' subsequences."""

    def __init__(self, landmarks: Sequence[str]):
        self.size = len(landmarks)
        vectors = [subsequence_features([landmark]) for landmark in landmarks]
        hashes = np.concatenate([vector[1] for vector in vectors])
        order = np.argsort(hashes, kind="stable")
        self.landmarks = np.repeat(
            np.arange(self.size), [len(vector[1]) for vector in vectors]
        )[order]
        self.weights = np.concatenate([vector[2] for vector in vectors])[order]
        unique_hashes, self.starts, self.lengths = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        self.entries = np.full(2**HASH_BITS, -1, np.int32)
        self.entries[unique_hashes] = np.arange(len(unique_hashes))

    def rows(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in batches of rows."""
        for start in range(0, len(words), 2**WORD_BITS):
            batch = words[start : start + 2**WORD_BITS]
            word_indices, hashes, weights = subsequence_features(batch)
            entries = self.entries.take(hashes)
            matched = np.flatnonzero(entries >= 0)
            lengths = self.lengths.take(entries[matched])
            postings = arrays.concat_ranges(self.starts.take(entries[matched]), lengths)
            flat_indices = np.repeat(
                word_indices[matched] * self.size, lengths
            ) + self.landmarks.take(postings)
            products = np.repeat(weights[matched], lengths) * self.weights.take(
                postings
            )
            yield np.bincount(flat_indices, products, len(batch) * self.size).reshape(
                len(batch), -1
            ) ** POWER

    def of_sentences(self, sentences: Sequence[Sequence[str]]) -> np.ndarray:
        """Return the sentence-by-landmark kernel matrix. Sentences must be non-empty."""
        matrix = np.empty((len(sentences), self.size), np.float32)
        lengths = np.array([len(sentence) for sentence in sentences])
        for batch_slice in arrays.batch_slices(lengths, 2**WORD_BITS):
            rows = np.concatenate(
                list(
                    self.rows(
                        [
                            word
                            for sentence in sentences[batch_slice]
                            for word in sentence
                        ]
                    )
                )
            )
            matrix[batch_slice] = (
                np.repeat(
                    np.eye(len(lengths[batch_slice])), lengths[batch_slice], axis=1
                )
                @ rows
            )
        return matrix


@dataclass(frozen=True)
class KernelMachine:
    """A trained SVM. A sentence's margin is ``bias`` plus the sum of ``kernel_row @ coefficients`` over its words."""

    landmarks: list[str]
    coefficients: np.ndarray
    bias: float

    def word_terms(self, kernel: LandmarkKernel, words: pa.Array) -> np.ndarray:
        return np.concatenate(
            [
                np.empty(0),
                *(rows @ self.coefficients for rows in kernel.rows(words.to_pylist())),
            ]
        )


def subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode a batch of words as sparse unit vectors in COO format: word indices, subsequence hashes and weights.

    Each word is padded with a space on both sides, so subsequences capture its prefix and suffix.
    """
    codes = arrays.code_points(f" {'  '.join(words)} " + " " * (MAX_SKIPPED + 2))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    total = int(lengths.sum())
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(total)
    word_indices = np.repeat(
        np.arange(len(words), dtype=np.uint32) << (HASH_BITS + SKIP_BITS), lengths
    )
    first, second, third = (
        codes * np.uint32(factor) for factor in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
    )
    keys = []
    for last in range(2, MAX_SKIPPED + 3):
        in_bounds = remaining_chars > last
        for middle in range(1, last):
            hashes = (
                first[:total]
                + second[middle : middle + total]
                + third[last : last + total]
            ) >> (32 - HASH_BITS)
            keys.append((word_indices | hashes << SKIP_BITS | last - 2)[in_bounds])
    keys = np.sort(np.concatenate(keys))
    is_run_start = arrays.run_start_mask(keys >> SKIP_BITS)
    weights = np.bincount(
        np.cumsum(is_run_start) - 1,
        (DECAY ** np.arange(2**SKIP_BITS)).take(keys & 2**SKIP_BITS - 1),
    )
    entries = keys[is_run_start] >> SKIP_BITS
    word_indices = (entries >> HASH_BITS).astype(np.int64)
    return (
        word_indices,
        entries & 2**HASH_BITS - 1,
        weights / np.sqrt(np.bincount(word_indices, weights**2)).take(word_indices),
    )


def train(
    sentences: Sequence[Sequence[str]],
    labels: np.ndarray,
    landmarks: list[str],
    cost: float,
) -> KernelMachine:
    """Fit an SVM to +1/-1 labels using Newton's method on the squared hinge loss, weighted by ``cost``."""
    kernel = LandmarkKernel(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.concatenate(list(kernel.rows(landmarks)))
    )
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    features = np.ones((len(sentences), whitening.shape[1] + 1), np.float32)
    features[:, :-1] = kernel.of_sentences(sentences) @ whitening.astype(np.float32)
    features *= labels[:, None]
    ridge = np.append(np.full(whitening.shape[1], 1 / cost), 1e-3)

    def loss(weights: np.ndarray) -> float:
        return (
            ridge @ weights**2
            + np.square(np.maximum(1 - features @ weights.astype(np.float32), 0)).sum()
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        active_set = features[features @ weights.astype(np.float32) < 1]
        newton_weights = np.linalg.solve(
            active_set.T @ active_set + np.diag(ridge),
            active_set.sum(axis=0, dtype=np.float64),
        )
        next_weights = min(
            (
                weights + (newton_weights - weights) / 2**halvings
                for halvings in range(4)
            ),
            key=loss,
        )
        if loss(next_weights) >= loss(weights) * (1 - 1e-4):
            break
        weights = next_weights
    return KernelMachine(landmarks, whitening @ weights[:-1], float(weights[-1]))
