import json
import os
import random
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, models, pre_tokenizers

from clickmill.llm import plans
from clickmill.llm.tokens import count_tokens, load_encoder, prove_whole_tokens
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    generate_random_text,
    read_rows,
    build_rows_with_edge_cases,
)

FRAGMENTS = [
    *" \n\t'stmdA1!é漢\0\u00a0\u2003\x85\x1c",
    "re",
    "ll",
    "ve",
    "  ",
    "<|endoftext|>",
    "<|endo",
    "ftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return load_encoder()


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join)
        | strategies.text(),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(encoder, library_ids, texts):
    assert encode_texts(encoder, texts) == list(map(library_ids, texts))


def test_token_ids_match_reference_across_unicode_range(encoder, library_ids):
    text = "".join(
        f"a{chr(code_point)} "
        for code_point in range(1, sys.maxunicode, 97)
        if not 0xD800 <= code_point < 0xE000
    )
    assert encode_texts(encoder, [text]) == [library_ids(text)]


def test_fast_path_excludes_tokens_unreachable_by_bpe_merges(tmp_path):
    vocab = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "bc", "ab", "abc"]
    tokenizer = Tokenizer(
        models.BPE(
            {token: i for i, token in enumerate(vocab)},
            [("b", "c"), ("a", "b"), ("ab", "c")],
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "tiny.json"))
    assert "abc" in json.loads(tokenizer.to_str())["model"]["vocab"]
    assert b"abc" not in prove_whole_tokens(tokenizer.to_str())[0]
    assert encode_texts(load_encoder(path), ["abc", "ab"]) == [
        tokenizer.encode("abc").ids,
        tokenizer.encode("ab").ids,
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def counts(doc_id, text, library_ids):
    return {
        "doc_id": doc_id,
        "n_bytes": len((text or "").encode()),
        "n_tokens": len(library_ids(text)),
    }


def test_plan_matches_reference_tokenizer(spark, sample_data, library_ids):
    expected = [
        counts(*row, library_ids)
        for row in read_rows(sample_data, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        plans.token_counts(spark, sample_data),
        [row | {"over_limit": row["n_tokens"] > 512} for row in expected],
    )


def test_handles_edge_cases_long_texts_and_column_collisions(table, library_ids):
    rows = build_rows_with_edge_cases(
        [generate_random_text(random.Random(1), n_words) for n_words in (5, 50, 60_000)]
        + ["x" * 200_000]
    )
    counts_df = count_tokens(table(rows, extra=["n_tokens"]))
    assert_same_rows(
        counts_df.drop("text"), [counts(*row, library_ids) for row in rows]
    )
    assert "Exchange" not in counts_df._jdf.queryExecution().simpleString()
    assert count_tokens(table([])).collect() == []
