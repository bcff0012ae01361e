"""Test each pipeline stage on documents constructed to exercise it."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.samples import make_documents_df, replace_random_words, make_random_text
from tests.llm.test_odd_tables import IDS, DEDUPLICATED_TEXTS, make_edge_case_documents
from tests.llm.test_odd_tables import TEXTS as ODD_TABLE_TEXTS
from tests.support import run_cases_concurrently
from yardcast.llm.corpus import DOCUMENTS_SCHEMA

PASSAGE = make_random_text(1, 60)
TEXTS = {
    1: make_random_text(0, 200),
    2: None,
    3: "12 34",
    4: make_random_text(0, 200),
    5: replace_random_words(make_random_text(0, 200), 0, 2),
    6: f"{make_random_text(2, 100)}<{PASSAGE}>",
    7: f"{make_random_text(3, 100)}[{PASSAGE}]",
    8: PASSAGE,
    # Synthetic email address.
    9: f"{make_random_text(4, 30)} pat@example.org",
    10: make_random_text(5, 20_000),
}
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, tokenizer, tmp_path):
    make_documents_df(spark, TEXTS, lang="aa").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    def read_stage_texts(stage):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage}")
        assert dict(stage_df.dtypes) == DOCUMENTS_SCHEMA
        return dict(stage_df.select("doc_id", "text").collect())

    assert read_stage_texts("language_id") == {
        n: TEXTS[n] for n in (1, 4, 5, 6, 7, 8, 9, 10)
    }
    assert read_stage_texts("near_duplicates") == {
        n: TEXTS[n] for n in (1, 6, 7, 8, 9, 10)
    }
    expected = {n: TEXTS[n] for n in (1, 6, 9, 10)} | {
        7: f"{make_random_text(3, 100)}[]"
    }
    assert read_stage_texts("repeated_passages") == expected
    expected[9] = f"{make_random_text(4, 30)} [EMAIL]"
    assert read_stage_texts("personal_data") == expected

    tokens_by_doc = {doc_id: [] for doc_id in expected}
    for piece in pieces_df.orderBy("start").collect():
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


@pytest.fixture(scope="module")
def results(request, spark):
    def run_case(name, count):
        return STAGES[name](
            spark, make_edge_case_documents(spark, count), "unused"
        ).toArrow()

    yield from run_cases_concurrently(request, run_case)


@pytest.mark.parametrize("count", [0, len(IDS)])
@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_and_edge_case_tables(results, tokenizer, name, count):
    expected_count = {"language_id": 5, "personal_data": 6}.get(name, 3)
    result = results(name=name, count=count)
    assert len(result) == min(expected_count, count)
    assert name == "packing" or result.column_names == list(DOCUMENTS_SCHEMA)

    input_rows = list(zip(IDS, ODD_TABLE_TEXTS))
    expected = {"language_id": input_rows[:5], "personal_data": input_rows}.get(
        name, list(DEDUPLICATED_TEXTS.items())
    )
    if name == "packing":
        expected = [
            (doc_id, [*tokenizer.encode(text or "").ids, 0])
            for doc_id, text in expected
        ]
        contents = [
            np.frombuffer(token_bytes, "<u4").tolist()
            for token_bytes in result["ids"].to_pylist()
        ]
    else:
        contents = result["text"].to_pylist()
    actual = zip(result["doc_id"].to_pylist(), contents)
    assert sorted(actual, key=str) == sorted(expected[:count], key=str)
