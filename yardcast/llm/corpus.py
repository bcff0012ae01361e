"""Corpus table schemas and helpers shared by all corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yardcast.functions.sql import NamedExprs, is_true
from yardcast.operators.frames import extend, aggregate_by_key
from yardcast.operators.tasks import map_batches
from yardcast.schema import Schema, to_ddl
from yardcast.sources.tables import table_path

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

# Selects the 20% of documents held out from classifier training for evaluation.
IS_HELD_OUT = is_true("crc32(CAST(doc_id AS string)) % 5 = 0")

# Python workers process about this much text at a time, so that their arrays fit in the CPU cache.
SLICE_BYTES = 2**20
# Below this input size per core, files are too few or too small to keep all cores busy.
_BYTES_PER_CORE = 4 * 2**20

Columns = Mapping[str, Any]


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the declared columns of a corpus table."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, table_name)), TABLE_SCHEMAS[table_name]
    )


def conform_to_schema(df: DataFrame, schema: Schema = DOCUMENTS_SCHEMA) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null key and keep the greatest row per key, comparing columns in order.

    Duplicates are rare, so they are first checked for by shuffling only the keys.
    """
    keyed_df = df.where(f"{key} IS NOT NULL")
    if keyed_df.groupBy(key).count().where("count > 1").count() == 0:
        return keyed_df
    max_row_agg = {"chosen": f"max(struct({', '.join(df.columns)}))"}
    return aggregate_by_key(keyed_df, [key], max_row_agg).select("chosen.*")


def repartition_if_small(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition across all cores if the input is so small that only a few tasks would read it."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(num_cores, key)
        if estimated_bytes < num_cores * _BYTES_PER_CORE
        else df
    )


def extend_with_scalar_subquery(
    df: DataFrame, scalar_df: DataFrame, exprs: NamedExprs
) -> DataFrame:
    """Add columns whose expressions reference ``_table``, the single value of ``scalar_df``, once.

    A SQL lambda cannot contain a subquery, but it can reference a column that the optimizer
    replaces with one. The value is then sent to each task once and never copied into a row.
    """
    return extend(df.withColumn("_table", scalar_df.scalar()), exprs).drop("_table")


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield batch slices of about ``slice_bytes`` of ``text``, with their texts (nulls as '')."""
    for batch in batches:
        texts = batch["text"].fill_null("").cast(pa.large_string())
        slice_ids = pc.binary_length(texts).to_numpy().cumsum() // slice_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch[start:stop], texts[start:stop]


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: Schema,
    keep: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns of each row plus the columns ``func`` computes from its text."""
    input_df = docs.select(*dict.fromkeys((*keep, "text")))
    passthrough_schema = {
        name: dtype
        for name, dtype in input_df.dtypes
        if name in keep and name not in schema
    }
    pa_schema = arrow_schema(passthrough_schema | schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, slice_bytes):
            columns = {name: batch[name] for name in passthrough_schema} | func(texts)
            yield pa.RecordBatch.from_pydict(columns, pa_schema)

    return map_batches(input_df, process_batches, passthrough_schema | schema)


def arrow_schema(schema: Schema) -> pa.Schema:
    """Convert a schema to the Arrow schema that a task's output batches must have."""
    return to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
