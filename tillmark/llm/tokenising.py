"""Tokenise a batch of texts, encoding each distinct word in the batch only once."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tillmark.llm import arrays

BYTES_PER_DICTIONARY = 8 * 2**20
BYTES_PER_CALL = 2**17
BYTES_PER_INPUT = 2048


class Encoder:
    """Batch encoder that produces the same ids as tokenising each full text without adding special tokens.

    A byte-level tokenizer never merges across word boundaries, so texts can be split into words and deduplicated,
    leaving far fewer to encode. Any other kind of tokenizer receives the texts unsplit.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts_words = _preserves_word_boundaries(self.tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in order. Texts must be non-null."""
        if not self.cuts_words:
            yield from self._encode_whole(texts)
            return
        for batch_slice in arrays.text_batch_slices(texts, BYTES_PER_DICTIONARY):
            data, offsets = arrays.utf8_buffer(texts[batch_slice])
            is_boundary = _word_boundary_mask(data)
            is_boundary[offsets] = True
            word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
            words = _to_string_array(data, word_offsets).dictionary_encode()
            bounds = np.searchsorted(word_offsets, offsets)
            del is_boundary, word_offsets
            ids, starts = self._encode_words(words.dictionary)
            token_counts = np.diff(starts)
            indices = words.indices.to_numpy()
            for start, end in zip(bounds, bounds[1:]):
                yield ids[
                    arrays.concat_ranges(
                        starts[indices[start:end]], token_counts[indices[start:end]]
                    )
                ]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each word's offset. Words that cannot merge share a tokenizer input."""
        data, offsets = arrays.utf8_buffer(words)
        is_input_start = ~_word_boundary_mask(data)[offsets] | arrays.run_start_mask(
            offsets // BYTES_PER_INPUT
        )
        ids = np.concatenate(
            [
                np.empty(0, np.uint32),
                *self._encode_whole(_to_string_array(data, offsets[is_input_start])),
            ]
        )
        return ids, np.searchsorted(
            arrays.lengths_to_offsets(self.token_bytes[ids]), offsets
        )

    def _encode_whole(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for batch_slice in arrays.text_batch_slices(texts, BYTES_PER_CALL):
            for encoding in self.tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            ):
                yield np.array(encoding.ids, np.uint32)


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    preserves_added_tokens = all(
        token.content.isascii()
        and not (token.lstrip or token.rstrip or token.single_word)
        and not _word_boundary_mask(
            np.frombuffer(token.content.encode(), np.uint8)
        ).any()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        is_plain_byte_level and tokenizer.normalizer is None and preserves_added_tokens
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where the byte-level regex always splits, regardless of context.

    These are the offsets where a space or newline follows a non-whitespace character, or where a full stop or
    comma follows an ASCII letter. No whitespace character starts with a lead byte in the tested ranges.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    mask_view = is_boundary[:-1]
    mask_view[1:] = data[:-1] - np.uint8(ord("!")) <= ord("~") - ord("!")
    mask_view[2:] |= data[:-2] - np.uint8(0xC3) <= 0xDF - 0xC3
    mask_view[3:] |= data[:-3] - np.uint8(0xE4) <= 0xEF - 0xE4
    mask_view &= (data == ord(" ")) | (data == ord("\n"))
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation + 1] = (data[before_punctuation] | 32) - np.uint8(
        ord("a")
    ) < 26
    return is_boundary


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
