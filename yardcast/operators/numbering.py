"""Zero-based row numbering for large tables, without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from yardcast.operators.frames import extend, aggregate_by_key
from yardcast.operators.groups import lookup_join
from yardcast.sources.workspace import Workspace


def add_row_numbers_by_run(
    rows: DataFrame, run_key: Sequence[str], output_column: str, workspace: Workspace
) -> DataFrame:
    """Add consecutive row numbers, ordered by ``run_key`` and then by read order within each run.

    A run is a contiguous range of rows in one partition, such as a file split. The rows are
    materialized once in ``workspace`` to keep their generated ids stable; only one row per run is
    then sorted.
    """
    with_ids = extend(rows, {"_place": "monotonically_increasing_id()"})
    materialized = workspace.save("placed", with_ids)
    run_stats = aggregate_by_key(
        materialized, run_key, {"_first": "min(_place)", "count": "count(*)"}
    )
    offset_expr = f"sum(count) OVER (ORDER BY {', '.join(run_key)}) - count - _first"
    run_offsets = workspace.save("runs", extend(run_stats, {"_shift": offset_expr}))
    joined = lookup_join(
        materialized,
        run_offsets.select(*run_key, "_shift"),
        run_key,
        "_place",
        sizes=run_offsets,
    )
    return joined.selectExpr(f"_place + _shift AS {output_column}", *rows.columns)


def add_sorted_row_numbers(
    rows: DataFrame, order_by: Sequence[str], output_column: str, workspace: Workspace
) -> DataFrame:
    """Add consecutive row numbers, ordered by the ``order_by`` columns."""
    sorted_rows = extend(rows.orderBy(*order_by), {"_part": "spark_partition_id()"})
    return add_row_numbers_by_run(
        sorted_rows, ["_part"], output_column, workspace
    ).drop("_part")
