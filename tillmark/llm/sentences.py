"""Split a batch of texts into sentences of normalised words, reversing simple obfuscation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmark.llm import arrays

# Longer sentences and words are split into chunks, so their content is neither truncated nor diluted.
MAX_SENTENCE_WORDS = 16
MAX_WORD_LENGTH = 48
# Minimum number of consecutive single-character tokens to merge into one word.
MIN_SPACED_LETTERS = 4
# Digits commonly substituted for the letters they resemble.
LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}


@dataclass(frozen=True)
class Sentences:
    """Dictionary-encoded sentences.

    ``words`` holds indices into ``vocabulary``. Sentence i is ``words[bounds[i]:bounds[i + 1]]`` and belongs to
    the text at index ``owners[i]``.
    """

    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds, self.vocabulary.take(self.words))


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences of whitespace-delimited words, lowercased and stripped to letters and digits.

    A sentence ends at a newline, or after a word ending in a full stop, question mark or exclamation mark.
    Words are deduplicated within each sentence, and their order is not preserved.
    """
    token_lists = pc.utf8_split_whitespace(pc.replace_substring(texts, "\n", " . "))
    tokens = token_lists.flatten().dictionary_encode()
    if pc.any(pc.greater(pc.utf8_length(tokens.dictionary), MAX_WORD_LENGTH)).as_py():
        return split_sentences(_cap_word_length(token_lists))
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM\pN]+", ""
    )
    for digit, letter in LEETSPEAK_MAP.items():
        normalised = pc.replace_substring(normalised, digit, letter)
    indices = tokens.indices.to_numpy().copy()
    text_indices = pc.list_parent_indices(token_lists).to_numpy()
    is_sentence_start = arrays.run_start_mask(text_indices)
    is_sentence_start[1:] |= pc.match_substring_regex(
        tokens.dictionary, "[.!?。]$"
    ).to_numpy(zero_copy_only=False)[indices[:-1]]
    lengths = pc.utf8_length(normalised).to_numpy()[indices]

    merged_words = []
    for start, end in _find_spaced_words(lengths == 1, is_sentence_start):
        merged_words.append("".join(normalised.take(indices[start:end]).to_pylist()))
        indices[start], lengths[start + 1 : end] = (
            len(normalised) + len(merged_words) - 1,
            0,
        )
    vocabulary = pa.concat_arrays(
        [normalised, pa.array(merged_words, normalised.type)]
    ).dictionary_encode()

    non_empty = np.flatnonzero(lengths)
    starts = np.flatnonzero(
        arrays.run_start_mask(np.cumsum(is_sentence_start, dtype=np.int32)[non_empty])
    )
    is_chunk_start = (
        arrays.concat_ranges(0, np.diff(starts, append=len(non_empty)))
        % MAX_SENTENCE_WORDS
        == 0
    )
    pairs = np.sort(
        np.cumsum(is_chunk_start) << 32
        | vocabulary.indices.to_numpy()[indices[non_empty]]
    )
    pairs = pairs[arrays.run_start_mask(pairs)]
    bounds = np.append(np.flatnonzero(arrays.run_start_mask(pairs >> 32)), len(pairs))
    return Sentences(
        vocabulary.dictionary,
        pairs.astype(np.int32),
        bounds,
        text_indices[non_empty[is_chunk_start]],
    )


def _cap_word_length(token_lists: pa.Array) -> pa.Array:
    tokens = token_lists.flatten().dictionary_encode()
    chunked = pc.replace_substring_regex(
        tokens.dictionary, f"(.{{{MAX_WORD_LENGTH}}})", r"\1 "
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(token_lists.offsets, chunked.take(tokens.indices)),
        pa.scalar(" ", chunked.type),
    )


def _find_spaced_words(
    is_single_char: np.ndarray, is_sentence_start: np.ndarray
) -> list[tuple[int, int]]:
    positions = np.flatnonzero(is_single_char)
    run_offsets = np.flatnonzero(
        arrays.run_start_mask(positions - np.arange(len(positions)))
        | is_sentence_start[positions]
    )
    run_lengths = np.diff(run_offsets, append=len(positions))
    is_spaced_word = run_lengths >= MIN_SPACED_LETTERS
    return [
        (start, min(start + MAX_WORD_LENGTH, run_start + run_length))
        for run_start, run_length in zip(
            positions[run_offsets[is_spaced_word]], run_lengths[is_spaced_word]
        )
        for start in range(run_start, run_start + run_length, MAX_WORD_LENGTH)
    ]
