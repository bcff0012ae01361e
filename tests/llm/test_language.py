"""Test the language-ID CRF against exhaustive enumeration, and its accuracy on held-out text."""

import zlib
from itertools import product

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    make_random_text,
    read_column_by_key,
)
from yardcast.llm import crf, jobs, language
from yardcast.llm.corpus import IS_HELD_OUT, read_corpus
from yardcast.operators.frames import extend

# Two synthetic languages. Their training texts share one word, "ok".
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "ж ы щу ör üz"}


@pytest.fixture(scope="module")
def model(spark):
    def make_training_df(lang, first_id):
        texts = {
            doc_id: f"{make_random_text(doc_id, 5, SYLLABLES[lang])} ok " * 4
            for doc_id in range(first_id, 99, 2)
        }
        return make_documents_df(spark, texts, lang=lang)

    unlabelled_df = make_documents_df(spark, {-1: "words without any label"})
    return language.fit_language_model(
        make_training_df("aa", 0).union(make_training_df("bb", 1)).union(unlabelled_df)
    )


@pytest.mark.parametrize("segment_words", [1, 2, 3, crf.SEGMENT_WORDS])
def test_forward_backward_matches_exhaustive_enumeration(segment_words):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 8))
    transitions = rng.normal(size=(3, 3))
    lengths = [3, 1, 4]
    marginals = np.zeros((3, 8))
    pair_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(8), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        path_weights = np.exp(
            scores[paths, positions].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[path, positions] += probability
            np.add.at(pair_counts, (path[:-1], path[1:]), probability)
    actual = crf.forward_backward(scores, np.array(lengths), transitions, segment_words)
    np.testing.assert_allclose(actual[0], marginals)
    np.testing.assert_allclose(actual[1], pair_counts)


def test_evidence_propagates_through_its_own_sequence_only():
    lengths = np.array([0, 2001, 0, 5])
    scores = np.zeros((2, 2006))
    scores[1, 1000] = 50
    marginals, _ = crf.forward_backward(scores, lengths, 8 * np.eye(2))
    margin = np.tanh(8 / 2) ** np.abs(np.arange(2001) - 1000)
    np.testing.assert_allclose(marginals[1], [*(1 + margin) / 2, *[0.5] * 5])


def test_detects_language_switch_and_labels_shared_word_from_context(model):
    first = " ok ".join(
        make_random_text(seed, 3, SYLLABLES["aa"]) for seed in (107, 108)
    )
    second = " ok ".join(
        make_random_text(seed, 9, SYLLABLES["bb"]) for seed in (107, 108)
    )
    predictions = model.predict(column([f"{first}, {second}!"]))
    assert predictions["spans"].to_pylist() == [
        [
            {"start": 0, "end": len(first), "lang": "aa"},
            {
                "start": len(first) + 2,
                "end": len(first) + 2 + len(second),
                "lang": "bb",
            },
        ]
    ]
    assert predictions["lang_pred"][0] == "bb" and predictions["score"][
        0
    ] == pytest.approx(19 / 26, abs=0.02)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    long_text = f"{make_random_text(1, 1000, SYLLABLES['aa'])} {make_random_text(2, 99_000, SYLLABLES['bb'])}"
    docs = make_documents_df(spark, [*EDGE_CASE_TEXTS, long_text])
    rows = sorted(language.identify_languages(docs, model).collect())
    assert [row[1:] for row in rows[:4]] == [("und", 0, [])] * 4
    assert all(row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1 for row in rows[4:])
    assert rows[-1].lang_pred == "bb" and rows[-1].score == pytest.approx(
        0.99, abs=0.005
    )


def test_held_out_documents_are_classified_accurately_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_column_by_key(sample_dir, "lang")
    rows = sorted(jobs.document_languages(spark, sample_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )

    mislabelled_df = extend(
        read_corpus(spark, sample_dir), {"lang": f"if({IS_HELD_OUT}, 'xx', lang)"}
    )
    mislabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(jobs.document_languages(spark, str(tmp_path)).collect()) == rows


def test_learns_language_from_mostly_numeric_documents(spark):
    numbers = " ".join(map(str, range(20_000)))
    docs = make_documents_df(
        spark,
        [f"{make_random_text(seed, 4)} {numbers}" for seed in range(10)],
        lang="en",
    )
    rows = language.identify_languages(
        docs, language.fit_language_model(docs)
    ).collect()
    assert [row.lang_pred for row in rows] == ["en"] * 10


def test_score_is_expected_word_fraction_over_all_label_sequences(model):
    words = ["ok", "lomi", "q", "örы", "ok"]
    scores = np.hstack([model.scores(model.features(column([word]))) for word in words])
    paths = np.array(list(product(range(2), repeat=5)))
    transition_scores = model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    path_weights = np.exp(scores[paths, range(5)].sum(axis=1) + transition_scores)
    bb_fraction = np.average(paths.mean(axis=1), weights=path_weights)
    predictions = model.predict(column(["neighbour", "OK, lomi 7 q-Örы ok"]))
    assert predictions["lang_pred"][1] == ("bb" if bb_fraction > 0.5 else "aa")
    assert predictions["score"][1] == pytest.approx(max(bb_fraction, 1 - bb_fraction))


def test_ties_resolve_to_first_language():
    untrained_model = language.LanguageModel.untrained(
        ["aa", "bb"], np.zeros(0, np.int64)
    )
    predictions = untrained_model.predict(column(["any words"]))
    assert (predictions["lang_pred"][0], predictions["score"][0]) == ("aa", 0.5)


def test_fit_rejects_too_many_distinct_labels(spark):
    docs = make_documents_df(spark, ["word"] * (language.MAX_LANGUAGES + 1))
    with pytest.raises(ValueError, match="no language code"):
        language.fit_language_model(extend(docs, {"lang": "string(doc_id)"}))
