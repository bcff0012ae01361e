"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage, and all but the last return the
``documents`` schema; extra input columns are ignored. Empty input produces empty output, and no
stage truncates long texts. Run it with ``spark-submit corpus_pipeline.py DATA OUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from yardcast.llm import language, packing, pii
from yardcast.llm.byte_pairs import BpeTokenizer
from yardcast.llm.corpus import (
    DOCUMENTS_SCHEMA,
    conform_to_schema,
    deduplicate_by_key,
    read_corpus,
)
from yardcast.llm.near_duplicates import near_duplicate_groups
from yardcast.llm.suffix_dedup import mark_repeats
from yardcast.operators.frames import extend
from yardcast.operators.groups import lookup_join
from yardcast.session import build_session
from yardcast.sources.workspace import Workspace

# Low enough that a bilingual document always meets the threshold for one of its two languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that have no letters or score below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the documents' own labels and imputes null ``lang`` values. If no
    document is labelled, every document containing a letter is kept. Duplicate rows get the same
    prediction, long texts are scored in full, and ties are broken by language name.
    """
    docs = conform_to_schema(docs)
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    predictions_df = language.identify_languages(
        docs, model, keep=list(DOCUMENTS_SCHEMA)
    )
    accepted_df = predictions_df.filter(f"score >= {MIN_LANGUAGE_SCORE}")
    return conform_to_schema(extend(accepted_df, {"lang": "coalesce(lang, lang_pred)"}))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% similarity on 5-word shingles).

    Texts without words are never grouped and are kept. Rows are deduplicated by id, and rows with
    a null id are dropped. Long texts are compared on all their shingles.
    """
    docs = deduplicate_by_key(conform_to_schema(docs))
    duplicate_ids_df = near_duplicate_groups(docs).filter("NOT kept").select("doc_id")
    return lookup_join(docs, duplicate_ids_df, ["doc_id"], how="left_anti")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte substring found in an earlier document, on character boundaries.

    Documents that become empty are dropped; null and empty input texts are unchanged. Rows are
    deduplicated by id, and rows with a null id are dropped. Long texts are searched in full.
    """
    marked_df = mark_repeats(conform_to_schema(docs), keep=list(DOCUMENTS_SCHEMA))
    cleaned_df = extend(marked_df, {"text": "if(size(removed) = 0, text, kept_text)"})
    return _recompute_n_chars(cleaned_df.filter("size(removed) = 0 OR text <> ''"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials by tags, in texts of any length.

    Every row stays, also a repeated one, and null stays null.
    """
    return _recompute_n_chars(
        pii.mask_pii(conform_to_schema(docs), keep=list(DOCUMENTS_SCHEMA))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each chunk's token ids and position in a 1,024-token sequence.

    A null or empty text yields only the end-of-document token. Rows are deduplicated by id, and
    rows with a null id are dropped. Long texts span as many sequences as needed, and chunks of
    equal length are ordered by hash. Use `packing.assemble_sequences` to concatenate the chunks.
    """
    return packing.pack_documents(conform_to_schema(docs), BpeTokenizer.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes a table named after it, which the next reads."""
    workspace = Workspace.open(spark, out_dir)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = workspace.settle(name, stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return conform_to_schema(extend(docs, {"n_chars": "length(text)"}))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "sf_dir", metavar="DATA_DIR", help="the folder of documents.parquet"
    )
    parser.add_argument(
        "out_dir", metavar="OUT_DIR", help="where the stages write their tables"
    )
    options = parser.parse_args()
    run(build_session(), options.sf_dir, options.out_dir)
