"""Test encoding and cached token counts against the underlying tokenizer libraries."""

from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from daybook.llm.token_counts import count_tokens
from daybook.llm.tokenizer import Encoder, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"
BY_PIECE = "piece_bpe_32k.model"


@cache
def library(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name):
    return Encoder.from_file(tokenizer_path(name))


def encode_to_lists(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BY_WORD, BY_BYTE, BY_PIECE])
def test_token_ids_match_reference_tokenizer(name):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(1, 500, "de"),
        generate_text(2, 50, "ru"),
    ]
    assert encode_to_lists(name, texts) == list(map(library(name), texts))
    assert encoder(name).drops_white_space == (name == BY_WORD)


@given(
    st.lists(
        st.text(max_size=4) | st.sampled_from([*" \n\x0b'sΣ́\x85", "<|endoftext|>"])
    )
)
def test_per_word_encoding_matches_full_text_encoding(fragments):
    text = "".join(fragments)
    assert encode_to_lists(BY_WORD, [text]) == [library(BY_WORD)(text)]


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def count_and_get_cache_state(name, texts):
        docs = with_clashing_columns(documents(spark, texts))
        rows = (
            count_tokens(docs, tokenizer_path(name), str(tmp_path))
            .orderBy("doc_id")
            .collect()
        )
        assert [row.n_tokens for row in rows] == [
            len(library(name)(text)) for text in texts
        ]
        return [row.cached for row in rows], spark.read.parquet(str(tmp_path)).count()

    assert count_and_get_cache_state(BY_WORD, ["a b", " a \n b ", "a b", "ab"]) == (
        [False] * 4,
        2,
    )
    assert count_and_get_cache_state(BY_WORD, ["a\tb", "new", "ab"]) == (
        [True, False, True],
        3,
    )
    assert count_and_get_cache_state(BY_WORD, ["new"]) == ([True], 3)
    assert count_and_get_cache_state(BY_BYTE, ["a b", " a \n b "]) == (
        [False, False],
        5,
    )


def test_counts_tokens_for_every_edge_case_row(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 60_000)]
    ids = [None, 1] * len(EDGE_CASE_TEXTS) + [2]
    counts_df = count_tokens(
        documents(spark, texts, ids), tokenizer_path(BY_WORD), str(tmp_path)
    )
    expected = [
        (i, len((text or "").encode()), len(library(BY_WORD)(text or "")), False)
        for i, text in zip(ids, texts)
    ]
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)


def test_empty_input_returns_no_counts(spark, tmp_path):
    assert count_tokens(
        documents(spark, []), tokenizer_path(BY_PIECE), str(tmp_path)
    ).isEmpty()


def test_small_batch_filters_cache_with_broadcast_semi_join(
    spark, tmp_path, stored_steps
):
    count_tokens(documents(spark, ["a b"]), tokenizer_path(BY_WORD), str(tmp_path))
    _, lookup, _ = stored_steps
    assert "LeftSemi, BuildRight" in lookup.plan
