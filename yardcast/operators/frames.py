"""Helpers for applying named SQL expressions, and other general DataFrame utilities."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yardcast.functions.sql import NamedExprs, to_select_exprs
from yardcast.schema import Schema, to_ddl


def extend(frame: DataFrame, formulas: NamedExprs) -> DataFrame:
    """Add or replace columns. An expression may reference new columns defined before it."""
    replaced_columns = [name for name in frame.columns if name in formulas]
    passthrough_expr = (
        f"* EXCEPT ({', '.join(replaced_columns)})" if replaced_columns else "*"
    )
    return frame.selectExpr(passthrough_expr, *to_select_exprs(formulas))


def aggregate_by_key(
    frame: DataFrame, key: Sequence[str], aggregates: NamedExprs
) -> DataFrame:
    """Group by ``key`` and compute the named aggregates."""
    return frame.groupBy(*key).agg(*map(F.expr, to_select_exprs(aggregates)))


def checksum(frame: DataFrame) -> str:
    """Return a string with the row count and an order-independent hash of all rows."""
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in frame.columns)
    hash_sum_expr = f"sum(CAST(xxhash64({hash_args}) AS decimal(38)))"
    return "{} rows that hash to {}".format(
        *frame.selectExpr("count(*)", hash_sum_expr).first()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_tasks(spark: SparkSession, num_rows: int, rows_per_task: int) -> int:
    """Return the number of tasks needed to process at most about ``rows_per_task`` rows each.

    The result is rounded up to a multiple of the core count, so that every wave uses all cores.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * math.ceil(num_rows / rows_per_task / num_cores)


def repartition_for_compute(frame: DataFrame, key: Sequence[str]) -> DataFrame:
    """Distribute small but compute-heavy rows across all shuffle partitions.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce these rows into too
    few. Partitioning by a hash of the key, rather than the key itself, prevents the optimizer from
    removing this shuffle as redundant.
    """
    return frame.repartition(
        get_shuffle_partitions(frame.sparkSession), F.xxhash64(*key)
    )


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few records, such as report rows. Missing fields are null."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block.

    Lineage is preserved, so lost partitions can be recomputed.
    """
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
