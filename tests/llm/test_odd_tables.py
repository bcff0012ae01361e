"""Test every operator on empty tables, null and duplicate IDs, and conflicting column names."""

import pytest

from tests.llm.samples import make_documents_df, make_random_text
from tests.support import run_cases_concurrently
from yardcast.llm import bpe, language, packing, pii, quality, toxicity, warc
from yardcast.llm.byte_pairs import BpeTokenizer
from yardcast.llm.corpus import DOCUMENTS_SCHEMA, deduplicate_by_key
from yardcast.llm.fingerprints import Lexicon, with_fingerprint
from yardcast.llm.near_duplicates import near_duplicate_groups
from yardcast.llm.suffix_dedup import mark_repeats
from yardcast.operators.frames import create_small_dataframe
from yardcast.sources.workspace import Workspace

IDS = [None, -5, -5, 2**62, 2**62, 7]
TEXTS = ["no id", make_random_text(0, 60), make_random_text(0, 60), "a", "b", None]
DEDUPLICATED_TEXTS = {-5: TEXTS[1], 2**62: "b", 7: None}
CONFLICTING_COLUMNS = "ids score spans count kept bytes removed start length digest fingerprint term _terms"


def archive(docs):
    pages_df = docs.selectExpr(
        "*", "doc_id AS page_id", "source AS url", "text AS html"
    )
    records_df = warc.read_archives(
        warc.write_archives(pages_df, Workspace.open(docs.sparkSession))
    )
    return records_df.selectExpr(
        "bigint(headers['page-id']) AS doc_id", "record_type", "payload"
    )


def score_toxicity(docs):
    labels_df = docs.selectExpr("*", "if(text = 'a', 1, NULL) AS toxic")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels_df))


KEYED_TRANSFORMS = {
    "near duplicates": near_duplicate_groups,
    "encoding": lambda docs: bpe.encode(docs, BpeTokenizer.load()),
    "repeats": mark_repeats,
    "packing": lambda docs: packing.pack_documents(docs, BpeTokenizer.load()),
    "archives": archive,
}
ROW_WISE_TRANSFORMS = {
    "languages": lambda docs: language.identify_languages(
        docs, language.fit_language_model(docs)
    ),
    "fingerprints": lambda docs: with_fingerprint(docs, Lexicon.of(docs)),
    "toxicity": score_toxicity,
    "personal data": pii.find_personal_data,
    "quality": lambda docs: quality.score_quality(docs, quality.fit_log_ratios(docs)),
}


def make_edge_case_documents(spark, num_rows):
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "aa"}
        for doc_id, text in zip(IDS, TEXTS)
    ]
    conflicting_exprs = (
        f"map('in', 'the way') AS {name}" for name in CONFLICTING_COLUMNS.split()
    )
    return create_small_dataframe(spark, rows[:num_rows], DOCUMENTS_SCHEMA).selectExpr(
        "*", *conflicting_exprs
    )


@pytest.fixture(scope="module")
def results(request, spark):
    def run_case(name, count):
        transform = (KEYED_TRANSFORMS | ROW_WISE_TRANSFORMS)[name]
        edge_case_df = make_edge_case_documents(spark, count)
        clean_df = (
            make_documents_df(spark, DEDUPLICATED_TEXTS)
            if name in KEYED_TRANSFORMS
            else edge_case_df.select(*DOCUMENTS_SCHEMA)
        )
        return transform(edge_case_df).collect(), (
            transform(clean_df).collect() if count else []
        )

    yield from run_cases_concurrently(request, run_case)


@pytest.mark.parametrize("count", [0, len(IDS)])
@pytest.mark.parametrize("name", KEYED_TRANSFORMS | ROW_WISE_TRANSFORMS)
def test_edge_case_input_gives_same_results_as_clean_input(results, name, count):
    actual_rows, expected_rows = results(name=name, count=count)
    expected_ids = IDS[:count] if name in ROW_WISE_TRANSFORMS else set(IDS[1:count])
    assert sorted(str(row.doc_id) for row in actual_rows) == sorted(
        map(str, expected_ids)
    )
    projected_rows = [
        {column: row[column] for column in expected_rows[0].asDict()}
        for row in actual_rows
    ]
    assert sorted(projected_rows, key=str) == sorted(
        (row.asDict() for row in expected_rows), key=str
    )
    assert len({str(row) for row in projected_rows if row["doc_id"] == -5}) == min(
        count, 1
    )


def test_deduplicate_by_key_keeps_max_row_per_id(spark):
    rows = deduplicate_by_key(
        make_edge_case_documents(spark, len(IDS)).select("doc_id", "text")
    ).collect()
    assert dict(rows) == DEDUPLICATED_TEXTS
