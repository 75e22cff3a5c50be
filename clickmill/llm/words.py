"""Vectorized tokenization of text batches. A word is a run of characters other than ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickmill.llm.arrays import hash_strings, sizes_to_offsets, mix64


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts in order, each as a `vocabulary` index (`codes`) and a text index (`owners`)."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each text's words, followed by the total word count."""
        return sizes_to_offsets(self.counts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    text_idx = pc.list_parent_indices(word_lists).to_numpy()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy()[is_nonempty]
    text_idx = text_idx[is_nonempty]
    return TokenizedTexts(
        encoded.dictionary, codes, text_idx, np.bincount(text_idx, minlength=len(texts))
    )


def window_hashes(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of the `width`-word window starting at each word, and whether that window is complete.

    If the text ends within a window, the hash covers only the remaining words.
    """
    positions = np.arange(len(words.codes)) + words.owners * (width - 1)
    size = len(positions) + len(words.counts) * (width - 1)
    padded = np.zeros(size + width, np.uint64)
    padded[positions] = (hash_strings(words.vocabulary) | 1)[words.codes]
    hashes = np.zeros(size, np.uint64)
    for shift, factor in enumerate(mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1):
        hashes += padded[shift : shift + size] * factor
    return mix64(hashes[positions]), padded[positions + width - 1] != 0
