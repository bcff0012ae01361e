"""Test suffix sorting against ``sorted``, and substring deduplication against a brute-force window scan."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import find_duplicate_spans, sha256, remove_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_random_text,
    read_column_by_key,
)
from yardcast.llm import jobs, suffix_dedup
from yardcast.llm.suffix_sort import HASH_BASES, sort_suffixes


def assert_suffixes_sorted(data, depth, **options):
    starts = np.arange(len(data))
    lengths = np.minimum(len(data) - starts, depth)
    suffix_array = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, lengths, **options
    )
    suffixes = [data[start : start + depth] for start in suffix_array.order]
    assert sorted(suffix_array.order) == list(starts) and suffixes == sorted(suffixes)
    assert list(suffix_array.shared) == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 12])), st.integers(1, 90)
)
def test_sorts_suffixes_and_computes_lcp_array(fragments, depth):
    assert_suffixes_sorted(b"".join(fragments), depth)


def test_detects_hash_collision_and_retries_with_next_base():
    # With base 1 the hash is the sum of the bytes, so "ab" and "ba" collide.
    data = b"x" * 16 + b"abz" + b"x" * 16 + b"bay"
    with pytest.raises(ArithmeticError):
        assert_suffixes_sorted(data, 19, bases=(1,))
    assert_suffixes_sorted(data, 19, bases=(1, HASH_BASES[0]))


def make_edge_case_corpus():
    base = make_random_text(0, 300)
    boilerplate = "Subscribe to our made-up newsletter"
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        replace_random_words(base, 1, 12),
        base[100:149],
        base[100:150],
    ]
    # Text split across adjacent documents, a repeat within one document, and split multi-byte characters.
    texts += [
        make_random_text(2, 9)[:30],
        make_random_text(2, 9)[30:],
        make_random_text(2, 9),
        make_random_text(3, 20) * 3,
    ]
    texts += [f"é{'語' * 17}é", f"ĩ{'語' * 17}è"]
    texts += [f"😀{base[:60]}😀", f"🙀{base[:60]}😁"]
    # Periodic text at several offsets, and boilerplate too short to deduplicate, whose anchors become hot keys.
    texts += [
        "a" * 49,
        "b" + "a" * 200_000,
        "a" * 51 + "c" + "a" * 300,
        "xyz" * 40,
        "yzx" * 900,
    ]
    texts += [
        f"{make_random_text(n % 150, 3)} {boilerplate} {make_random_text(n, 4)}"
        for n in range(3000)
    ]
    return {7 * index - 20: text for index, text in enumerate(texts)}


@pytest.mark.parametrize(
    "window, task_bytes", [(50, suffix_dedup.TASK_BYTES), (23, 2**19)]
)
def test_removes_exactly_the_duplicate_spans(spark, window, task_bytes):
    texts = make_edge_case_corpus()
    expected_spans = find_duplicate_spans(texts, window)
    docs = make_documents_df(spark, texts)
    rows = suffix_dedup.mark_repeats(docs, window, task_bytes=task_bytes).collect()
    assert {row.doc_id: row.removed for row in rows} == expected_spans
    for row in rows:
        segments = remove_spans(texts[row.doc_id], expected_spans[row.doc_id])
        assert row.kept_bytes == b"".join(segments)
        assert row.kept_text == "".join(
            segment.decode(errors="ignore") for segment in segments
        )


def test_partitions_in_multiple_passes_when_buckets_exceed_fan_out(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "FAN_OUT", 2)
    texts = make_edge_case_corpus()
    docs = make_documents_df(spark, texts).selectExpr("*", "1 AS removed", "2 AS bytes")
    marked_df = suffix_dedup.mark_repeats(
        docs, keep=["doc_id", "removed", "bytes"], task_bytes=2**22
    )
    assert marked_df.columns == [
        "doc_id",
        "bytes",
        "removed",
        "kept_bytes",
        "kept_text",
    ]
    assert {
        row.doc_id: row.removed for row in marked_df.collect()
    } == find_duplicate_spans(texts)


def test_job_matches_brute_force(spark, tiny_dir):
    texts = read_column_by_key(tiny_dir, "text")
    expected = []
    for doc_id, spans in find_duplicate_spans(texts).items():
        num_bytes = len(texts[doc_id].encode())
        kept_bytes = b"".join(remove_spans(texts[doc_id], spans))
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(kept_bytes),
                len(spans),
                sha256(kept_bytes),
            )
        )
    assert sorted(jobs.repeated_passages(spark, tiny_dir).collect()) == expected
