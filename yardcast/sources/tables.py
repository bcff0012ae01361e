"""Readers for the input tables, each a Parquet file or directory: ``<data_dir>/<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

from yardcast.schema import TABLE_SCHEMAS, to_ddl

# Approximate input size per core for each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    df = spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )
    return df.drop(
        *(column for column in df.columns if column not in TABLE_SCHEMAS[name])
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # The default maxFileAge would skip files more than a week older than the newest file.
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE)
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    return reader.parquet(re.sub(r"[^/]+$", r"{\g<0>}", table_path(data_dir, name)))
