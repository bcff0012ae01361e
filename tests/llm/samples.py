"""Helpers for building small test corpora. All texts here are synthetic."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from yardcast.llm.corpus import DOCUMENTS_SCHEMA
from yardcast.operators.frames import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 345 !?",
    "one",
    "It's  two\xa0words　\n\n  and <|endoftext|>  <|endoftext|>\x00",
    "日本語のテキスト 😀👍🏽 Ünï İß ﬁ ́ नमस्ते",
]


def make_random_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    """Generate a text of random words, each two to five syllables long."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words of a text with new, unique words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Iterable[str | None],
    **common_fields: str,
) -> DataFrame:
    """Create a documents DataFrame. Texts without ids get sequential ids starting at 0."""
    pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    rows = ({"doc_id": doc_id, "text": text, **common_fields} for doc_id, text in pairs)
    return create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def column(texts: Iterable[str]) -> pa.Array:
    """Convert texts to the Arrow array type that a Spark task receives."""
    return pa.array(texts, pa.large_string())


def read_column_by_key(
    data_dir: str, column_name: str, table: str = "documents"
) -> dict:
    """Read one column of an input table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(Path(data_dir, f"{table}.parquet"))
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist()))
