"""Test the base quality rules against brute force, and the likelihood ratio against unseen labels."""

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_column_by_key,
)
from yardcast.llm import jobs, quality


def test_quality_rules_match_brute_force(spark):
    rng, fragments = np.random.default_rng(0), [
        *"ab é#<\n\r\t\xa0",
        " a b ",
        "\nline\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(0, 49),
        make_random_text(0, 50),
        f"{make_random_text(0, 25)} " * 2 + make_random_text(1, 50),
    ]
    texts += [make_random_text(2, 100_000), "a " * 100_000]
    texts += ["".join(rng.choice(fragments, size)) for size in range(300)]
    docs = make_documents_df(spark, texts)
    rows = sorted(quality.score_quality(docs, quality.fit_log_ratios(docs)).collect())
    for row, text in zip(rows, texts, strict=True):
        assert row.asDict().items() >= brute_force.evaluate_quality_rules(text).items()
        assert np.isfinite(row.log_ratio) and not (row.kept and row.base_failed)


def test_log_ratios_and_kept_flags_match_brute_force_ngram_counts(spark):
    rng, words = (
        np.random.default_rng(1),
        "ka lo mi né su ta ri vo pe, du. #$ BUY!".split(),
    )

    def sample_text(num_words, skew):
        weights = skew ** np.arange(len(words))
        return " ".join(rng.choice(words, num_words, p=weights / weights.sum()))

    trusted_texts = [sample_text(300, 0.7) for _ in range(20)]
    raw_texts = [
        None,
        "",
        "ka",
        *(sample_text(80, skew) for skew in np.linspace(0.7, 1.3, 60)),
    ] * 2
    log_ratios = quality.fit_log_ratios(
        make_documents_df(spark, raw_texts), make_documents_df(spark, trusted_texts)
    )
    rows = sorted(
        quality.score_quality(make_documents_df(spark, raw_texts), log_ratios).collect()
    )
    expected = brute_force.mean_log_ratios(raw_texts, trusted_texts, prior=10)
    assert [row.log_ratio for row in rows] == pytest.approx(expected)
    for row, log_ratio in zip(rows, expected):
        assert row.kept == (not row.base_failed and log_ratio >= quality.MIN_LOG_RATIO)
    assert {row.kept for row in rows if not row.base_failed} == {True, False}


def test_trusted_corpus_determines_filtering_regardless_of_length(spark):
    untrusted_vocab = "zu xi qo"
    raw_texts = [make_random_text(n, 400, "ka lo") for n in range(20)] + [
        make_random_text(n, 400, untrusted_vocab) for n in range(20)
    ]
    trusted_texts = [make_random_text(n, 400, "ka lo") for n in range(50, 80)]
    log_ratios = quality.fit_log_ratios(
        make_documents_df(spark, raw_texts), make_documents_df(spark, trusted_texts)
    )
    unseen_texts = [
        make_random_text(99, 60, "ka lo"),
        make_random_text(99, 60, untrusted_vocab),
        make_random_text(99, 3000, untrusted_vocab),
    ]
    rows = sorted(
        quality.score_quality(
            make_documents_df(spark, unseen_texts), log_ratios
        ).collect()
    )
    assert [(row.base_failed, row.kept) for row in rows] == [(0, 1), (0, 0), (0, 0)]
    assert rows[1].log_ratio == pytest.approx(rows[2].log_ratio, rel=0.2)


def test_job_matches_quality_labels(spark, sample_dir):
    labels = read_column_by_key(sample_dir, "quality", "labels")
    rows = jobs.quality_verdicts(spark, sample_dir).filter("NOT base_failed").collect()
    for label in (0, 1):
        is_correct = [
            row.kept == label for row in rows if labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.95
