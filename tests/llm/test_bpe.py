"""Test that BPE encoding matches the tokenizers library regardless of how a text is chunked."""

from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import sha256
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    make_random_text,
    read_column_by_key,
)
from tests.support import get_physical_plan
from yardcast.llm import bpe, jobs

TEXT_FRAGMENTS = [
    *" \n\t\xa0　'sa1-<|é語😀",
    "'re",
    "ll",
    " the",
    "<|endoftext|>",
    "a" * 70,
    " " * 40,
]
edge_case_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=120).map("".join)


@settings(deadline=None, database=None)
@given(st.lists(edge_case_texts, max_size=5))
def test_batch_encoding_matches_per_text_encoding(vocabulary, tokenizer, texts):
    encoded = vocabulary.encode(column(texts))
    assert encoded.to_pylist() == [tokenizer.encode(text).ids for text in texts]


@settings(deadline=None, database=None)
@given(
    edge_case_texts.filter(bool),
    st.integers(1, 40),
    st.lists(st.floats(0, 1), max_size=6),
)
def test_concatenated_chunks_match_full_text_encoding(
    vocabulary, tokenizer, base_text, repeats, split_fractions
):
    text = base_text * repeats
    boundaries = sorted(
        {0, len(text), *(int(fraction * len(text)) for fraction in split_fractions)}
    )
    chunks = [
        np.array(tokenizer.encode(text[start:end]).ids, np.int32)
        for start, end in pairwise(boundaries)
    ]
    assert vocabulary.concatenate(chunks).tolist() == tokenizer.encode(text).ids


def test_encodes_over_a_million_consecutive_spaces(vocabulary, tokenizer):
    text = " " * 1_100_000 + "x"
    assert tokenizer.decode_batch(vocabulary.encode(column([text])).to_pylist()) == [
        text
    ]


def test_partial_utf8_sequences_decode_to_replacement_character(
    spark, vocabulary, tokenizer
):
    ids = tokenizer.encode("a😀語b").ids
    malformed_ids = [ids[:2], ids[2:], ids[::-1], [10**6, *ids]]
    encoded_df = spark.createDataFrame(
        enumerate([*malformed_ids, None]), "doc_id int, ids array<int>"
    )
    decoded_df = bpe.decode(encoded_df, vocabulary)
    assert [row.text for row in sorted(decoded_df.collect())] == [
        *tokenizer.decode_batch(malformed_ids),
        "",
    ]


@pytest.mark.parametrize("leaf_bytes", [300, bpe.CHUNK_BYTES])
def test_round_trip_preserves_documents_at_any_chunk_size(
    spark, vocabulary, tokenizer, leaf_bytes
):
    text_without_spaces = make_random_text(1, 9000).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(0, 9000),
        text_without_spaces,
        "a" * 70_001,
        "語" * 20_000,
        EDGE_CASE_TEXTS[5] * 900,
    ]
    encoded_df = bpe.encode(
        make_documents_df(spark, texts), vocabulary, leaf_bytes=leaf_bytes
    )
    rows = sorted(bpe.decode(encoded_df, vocabulary).collect())
    assert [row.text for row in rows] == [text or "" for text in texts]
    assert [row.ids for row in rows] == [
        tokenizer.encode(text or "").ids for text in texts
    ]


def test_round_trip_job_hashes_token_ids_and_texts(spark, tiny_dir, tokenizer):
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text in read_column_by_key(tiny_dir, "text").items()
        for ids in [tokenizer.encode(text).ids]
    ]
    result_df = jobs.token_round_trip(spark, tiny_dir)
    # The vocabulary must not appear as a column, or it would be copied into every row.
    assert "_table" not in get_physical_plan(result_df)
    assert sorted(result_df.collect()) == expected
