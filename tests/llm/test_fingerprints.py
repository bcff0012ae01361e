"""Test that I-Match fingerprints depend only on a text's terms within the IDF band."""

import re

import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_column_by_key,
)
from tests.support import assert_same_rows, get_physical_plan
from yardcast.llm import fingerprints, jobs
from yardcast.llm.fingerprints import Lexicon, fingerprint_similarity, with_fingerprint

CORPUS = [f"the {make_random_text(seed, 400)}" for seed in range(20)]
WORDS = make_random_text(0, 400).split()
TEXT_VARIANTS = {
    "original": WORDS,
    "reordered": [word.upper() + "," for word in WORDS[::-1] * 500],
    "with noise": [*WORDS, "the", "neverseenbefore"],
    "shortened": WORDS[8:],
    "half": WORDS[200:] + make_random_text(1, 200).split(),
    "unrelated": make_random_text(2, 400).split(),
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.of(make_documents_df(spark, CORPUS))


def test_signatures_and_similarity_match_brute_force(spark, lexicon):
    texts = [*map(" ".join, TEXT_VARIANTS.values()), " ".join(CORPUS), "the", None]
    band_terms = brute_force.get_idf_band_terms(CORPUS)
    expected = [
        brute_force.compute_imatch_signatures(text, band_terms, fingerprints.SUBSETS)
        for text in texts
    ]
    similarity_expr = fingerprint_similarity(
        "fingerprint", f"'{':'.join(expected[0])}'"
    )
    result_df = with_fingerprint(make_documents_df(spark, texts), lexicon).selectExpr(
        "*", f"{similarity_expr} AS near"
    )
    for row, signatures in zip(sorted(result_df.collect()), expected, strict=True):
        assert row.fingerprint.split(":") == signatures
        matches = [
            left == right
            for left, right in zip(signatures, expected[0])
            if left or right
        ]
        assert row.near == sum(matches) / len(matches)


def test_similarity_decreases_as_more_terms_change(spark, lexicon):
    fingerprints_df = with_fingerprint(
        make_documents_df(spark, map(" ".join, TEXT_VARIANTS.values())), lexicon
    )
    with_original_df = fingerprints_df.selectExpr(
        "*", "first(fingerprint) OVER (ORDER BY doc_id) AS original"
    )
    rows = sorted(
        with_original_df.selectExpr(
            "doc_id", fingerprint_similarity("original", "fingerprint")
        ).collect()
    )
    similarity = {name: row[1] for name, row in zip(TEXT_VARIANTS, rows)}
    assert (
        similarity["original"]
        == similarity["reordered"]
        == similarity["with noise"]
        == 1
    )
    assert (
        1
        > similarity["shortened"]
        > 0.5
        > similarity["half"]
        > similarity["unrelated"]
        >= 0
    )


def test_texts_without_lexicon_terms_match_only_exact_duplicates(spark, lexicon):
    rows = sorted(
        with_fingerprint(
            make_documents_df(spark, EDGE_CASE_TEXTS * 2), lexicon
        ).collect()
    )
    actual = [row.fingerprint for row in rows]
    assert actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :]
    assert actual[0] == actual[1] and len(set(actual)) == len(EDGE_CASE_TEXTS) - 1


def test_lexicon_too_large_to_broadcast_gives_same_fingerprints(
    spark, lexicon, monkeypatch
):
    docs = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, *map(" ".join, TEXT_VARIANTS.values())] * 2
    )
    broadcast_result_df = with_fingerprint(docs, lexicon)
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(with_fingerprint(docs, lexicon), broadcast_result_df)


def test_job_avoids_python_udfs_and_gives_one_fingerprint_per_term_set(spark, tiny_dir):
    texts = read_column_by_key(tiny_dir, "text")
    terms = {doc_id: brute_force.terms(text) for doc_id, text in texts.items()}
    band_terms = brute_force.get_idf_band_terms(list(texts.values()))
    result_df = jobs.document_fingerprints(spark, tiny_dir)
    # The lexicon must not appear as a column, or it would be copied into every row.
    assert not re.search("Python|Arrow|Pandas|_table", get_physical_plan(result_df))
    pairs = {
        (fingerprint, frozenset(terms[doc_id] & band_terms) or texts[doc_id])
        for doc_id, fingerprint in result_df.collect()
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({content_key for _, content_key in pairs})
    )
