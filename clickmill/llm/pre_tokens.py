"""Vectorized pre-tokenization for byte-level BPE tokenizers.

Text is split at transitions between letters, digits, whitespace and other characters. The last whitespace character
before a word is also split off, and is attached to the word if it is a space. English contractions and special
tokens become separate pre-tokens.
"""

import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import pre_tokenizers

from clickmill.llm.arrays import binary_array, get_string_buffers, sizes_to_offsets

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNKNOWN, _LETTER, _DIGIT, _OTHER, _SPACE = range(5)
_SAMPLE_CHARS = {_LETTER: "a", _DIGIT: "0", _OTHER: "!"}


class PreTokenizer:
    """Pre-tokenizer that matches the `tokenizers` library, which it uses to classify each new character."""

    def __init__(self, special_pattern: re.Pattern | None):
        self._special = special_pattern
        self._kinds = None

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split non-null texts and return the pre-tokens as bytes, along with the pre-token count per text."""
        data, _ = get_string_buffers(texts)
        joined_text = data.tobytes().decode()
        offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        special_spans = self._special_spans(joined_text, offsets)

        is_boundary = np.zeros(len(joined_text) + 1, bool)
        is_boundary[offsets] = is_boundary[special_spans.ravel()] = True
        is_start = self._starts(
            np.frombuffer(joined_text.encode("utf-32-le"), np.uint32), is_boundary
        )
        for start, end in special_spans.tolist():
            is_start[start + 1 : end] = False

        split_points = np.flatnonzero(is_start)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        return binary_array(data, byte_offsets[split_points]), np.diff(
            np.searchsorted(split_points, offsets)
        )

    def _special_spans(self, joined_text: str, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self._special and self._special.search(joined_text):
            for start, end in zip(offsets[:-1], offsets[1:]):
                spans += [
                    match.span()
                    for match in self._special.finditer(joined_text, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _starts(self, chars: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token start positions. Rules never cross a text or special-token boundary."""
        char_classes = self._kinds_of(chars)
        is_last_space = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_boundary[1:-1]
        )
        is_start = is_boundary.copy()
        is_start[1:-1] |= (char_classes[:-1] != char_classes[1:]) & (
            chars[:-1] != ord(" ")
        )
        is_start[:-2] |= is_last_space

        apostrophes = np.flatnonzero(is_start[:-1] & (chars == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[chars[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start

    def _kinds_of(self, chars: np.ndarray) -> np.ndarray:
        if self._kinds is None:
            self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
        char_classes = self._kinds.take(chars)
        if len(unknown_idx := np.flatnonzero(char_classes == _UNKNOWN)):
            split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
            for char in np.unique(chars[unknown_idx]).tolist():
                matches = (
                    char_class
                    for char_class, sample in _SAMPLE_CHARS.items()
                    if len(split(sample + chr(char))) == 1
                )
                self._kinds[char] = next(matches, _SPACE)
            char_classes[unknown_idx] = self._kinds[chars[unknown_idx]]
        return char_classes
