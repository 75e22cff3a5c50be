"""Byte-level BPE token counting and encoding, with a fast path for whole tokens.

The tokenizer splits text into pre-tokens and merges the bytes of each independently. Before the job starts, every
vocabulary string is run through the BPE merges to verify which ones encode to a single token. On the executors, a
pre-token that matches a verified string is encoded by direct lookup. Only the remaining pre-tokens are merged, once
per distinct value in each slice of texts. Results are identical to those of the `tokenizers` library.
"""

import functools
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickmill.llm import frames
from clickmill.llm.arrays import (
    sizes_to_offsets,
    segment_sums,
    slice_by_bytes,
    make_text_udf,
)
from clickmill.llm.pre_tokens import PreTokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SLICE_BYTES = 8 << 20
_CACHE_BYTES = 1 << 17
_MAX_BULK_MERGE_LENGTH = 256

# Vocabulary files store printable bytes as is and map the rest to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {byte: 256 + i for i, byte in enumerate(_UNPRINTABLE)}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each full text, without a shuffle.

    BOS and EOS tokens are not added, and a special token within a text counts as one. Both counts are 0 for null or
    empty text. Rows are counted independently, regardless of id. Empty input produces empty output.
    """
    size_columns = {
        "n_bytes": F.octet_length(frames.text()).cast("long"),
        "n_tokens": token_count(tokenizer_file),
    }
    return docs.withColumns(size_columns)


def token_count(tokenizer_file: str | None = None) -> Column:
    """Return a column with the number of tokens in each document's text."""
    return make_text_udf(load_encoder(tokenizer_file).count, "long", _SLICE_BYTES)(
        frames.text()
    )


def load_encoder(tokenizer_file: str | None = None) -> "Encoder":
    """Load an encoder from a tokenizer JSON file, by default in `TOKENIZER_DIR`. Only the driver needs the file."""
    if tokenizer_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}."
            )
        tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    return Encoder(definition, *prove_whole_tokens(definition))


@functools.lru_cache(maxsize=4)
def prove_whole_tokens(definition: str) -> tuple[dict[bytes, int], dict[bytes, int]]:
    """Return id mappings for the strings that encode to a single token (in merge order) and for special tokens."""
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(tokenizer.to_str())
    _check_supported(config)
    vocabulary = config["model"]["vocab"]
    candidates = [token for token in vocabulary if len(token) == 1] + list(
        map("".join, config["model"]["merges"])
    )
    tokenize = tokenizer.model.tokenize
    whole_tokens = {
        s.translate(_UNICODE_TO_BYTE).encode("latin-1"): vocabulary[s]
        for s in candidates
        if len(tokenize(s)) == 1
    }
    return whole_tokens, {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if not (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(model[option] for option in unsupported_options)
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and all(
            chr(byte).translate(_BYTE_TO_UNICODE) in model["vocab"]
            for byte in range(256)
        )
        and len(set(map("".join, model["merges"]))) == len(model["merges"])
    ):
        raise ValueError(
            "The whole-token shortcut is proven only for plain byte-level BPE tokenizers."
        )


class Encoder:
    """Byte-level BPE encoder for arrays of non-null texts."""

    def __init__(
        self,
        definition: str,
        whole_tokens: dict[bytes, int],
        special_tokens: dict[bytes, int],
    ):
        self._definition = definition
        self._n_mergeable = len(whole_tokens)
        self._strings = pa.array([*whole_tokens, *special_tokens], pa.binary())
        self._ids = np.array(
            [*whole_tokens.values(), *special_tokens.values()], np.uint32
        )
        self._sizes = pc.binary_length(self._strings).to_numpy()
        longest_first = sorted(map(bytes.decode, special_tokens), key=len, reverse=True)
        self._cutter = PreTokenizer(
            re.compile("|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        encodings, encoding_idx, offsets = self._look_up(texts)
        return pa.array(
            segment_sums(encodings.value_lengths().to_numpy()[encoding_idx], offsets),
            pa.int64(),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        encodings, encoding_idx, offsets = self._look_up(texts)
        ids = encodings.take(encoding_idx)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def _look_up(
        self, texts: pa.Array
    ) -> tuple[pa.LargeListArray, np.ndarray, np.ndarray]:
        """Return the ids per distinct pre-token, each pre-token's index into them, and per-text pre-token offsets."""
        pre_token_chunks, counts = zip(
            *(
                self._cutter.split(texts[chunk])
                for chunk in slice_by_bytes(texts, _CACHE_BYTES)
            )
        )
        pre_tokens = pa.concat_arrays(pre_token_chunks).dictionary_encode()
        distinct = pre_tokens.dictionary
        lookup_idx = (
            pc.index_in(distinct, value_set=self._strings).fill_null(-1).to_numpy()
        )
        needs_fallback = pc.binary_length(distinct).to_numpy() > _MAX_BULK_MERGE_LENGTH
        needs_fallback |= pc.match_substring(distinct, "\0").to_numpy(
            zero_copy_only=False
        )

        whole_token_idx = np.flatnonzero(lookup_idx >= 0)
        bulk_idx, fallback_idx = (
            np.flatnonzero((lookup_idx < 0) & mask)
            for mask in (~needs_fallback, needs_fallback)
        )
        encodings = [
            pa.LargeListArray.from_arrays(
                np.arange(len(whole_token_idx) + 1),
                self._ids[lookup_idx[whole_token_idx]],
            ),
            self._merge_in_bulk(distinct.take(bulk_idx)),
            self._merge_singly(distinct.take(fallback_idx)),
        ]
        inverse_order = np.argsort(
            np.concatenate([whole_token_idx, bulk_idx, fallback_idx]), kind="stable"
        )
        return (
            pa.concat_arrays(encodings),
            inverse_order[pre_tokens.indices.to_numpy()],
            sizes_to_offsets(np.concatenate(counts)),
        )

    def _merge_in_bulk(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        """Encode short pre-tokens in a single call by joining them with a NUL separator."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(pre_tokens)], pre_tokens), b"\0"
        )[0].as_py()
        ranks = self._bulk_merger.encode_to_numpy(
            joined.decode(), disallowed_special=()
        )
        offsets = np.searchsorted(
            sizes_to_offsets(self._sizes[ranks]),
            sizes_to_offsets(pc.binary_length(pre_tokens).to_numpy()),
        )
        return pa.LargeListArray.from_arrays(offsets, self._ids[ranks])

    def _merge_singly(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        unicode_pieces = (
            piece.decode("latin-1").translate(_BYTE_TO_UNICODE)
            for piece in pre_tokens.to_pylist()
        )
        ids = [
            [token.id for token in self._model.tokenize(piece)]
            for piece in unicode_pieces
        ]
        return pa.array(ids, pa.large_list(pa.uint32()))

    @functools.cached_property
    def _bulk_merger(self) -> tiktoken.Encoding:
        """The `tiktoken` encoding used for bulk BPE merges.

        `tiktoken` merges any adjacent pair that forms a ranked string, while `tokenizers` only merges listed pairs.
        Ranking only verified strings makes them equivalent: an adjacent pair that forms such a string is the final
        merge in that string's own encoding, and is therefore its listed pair.
        """
        tokens = self._strings[: self._n_mergeable].to_numpy(zero_copy_only=False)
        ranks = dict(zip(tokens, range(len(tokens))))
        return tiktoken.Encoding(
            "proven", pat_str=r"[^\x00]+", mergeable_ranks=ranks, special_tokens={}
        )

    @functools.cached_property
    def _model(self):
        return Tokenizer.from_str(self._definition).model
