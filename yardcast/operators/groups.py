"""Skew-aware joins and per-group operations.

A play has about 22 rows, but a faulty source can assign the same id to any number of rows.
Aggregations tolerate this skew because they partially aggregate before the shuffle. Windows and
joins do not, so every step that attaches a group's result to its rows goes through this module.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardcast.functions.sql import NamedExprs, SqlExpr
from yardcast.operators.frames import (
    extend,
    get_shuffle_partitions,
    aggregate_by_key,
    compute_num_tasks,
)
from yardcast.schema import PLAY_KEY

# Largest group processed by a single task; it fits in the window operator's in-memory buffer.
MAX_GROUP_ROWS = 4096
# Approximate maximum number of rows per task, which bounds the size of its sorts and hash tables.
TASK_ROWS = 250_000
# Maximum number of keys treated as hot. Any other key holds under 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000
# Minimum number of rows per salt bucket when a join salts a hot key.
ROWS_PER_SALT = 64
# Maximum row count for broadcasting a narrow lookup table.
MAX_BROADCAST_ROWS = 500_000


def align(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both scale with the input, on an evenly distributed key.

    Neither side is ever broadcast. Without the hint, Spark estimates size from the compressed
    files and can mistake millions of player rows for a small table. A side that is already
    partitioned by the join key is not shuffled again.
    """
    return left.join(right.hint("merge"), list(key), how)


def find_hot_keys(sizes: DataFrame, key: Sequence[str], threshold: int) -> pa.Table:
    """Collect the keys whose ``count`` exceeds ``threshold``, up to the `MAX_HOT_KEYS` largest."""
    hot_keys = sizes.select(*key, "count").filter(f"count > {threshold}")
    return hot_keys.orderBy(F.desc("count"), *key).limit(MAX_HOT_KEYS).toArrow()


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    slice_by: SqlExpr,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join ``rows`` to ``lookup``, salting only the hot keys.

    The salt is a hash of ``slice_by``, which must vary within a large group. ``sizes`` holds each
    key's row ``count``, or an upper bound on it. Pass it when that is cheaper than recomputing
    ``rows``.
    """
    sizes = rows.groupBy(*key).count() if sizes is None else sizes
    candidate_keys = find_hot_keys(sizes, key, 4 * ROWS_PER_SALT)
    if not candidate_keys.num_rows:
        return align(rows, lookup, key, how)
    # A key is hot if it alone exceeds half of an average partition's share of the candidates' rows.
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    threshold = candidate_keys["count"].to_numpy().sum() // (2 * num_partitions)
    hot_keys = F.broadcast(
        rows.sparkSession.createDataFrame(candidate_keys).filter(f"count > {threshold}")
    )
    salt_counts = hot_keys.selectExpr(
        *key, f"least(count div {ROWS_PER_SALT}, {16 * num_partitions}) AS _slices"
    )

    def add_salt(df: DataFrame, salt_expr: SqlExpr) -> DataFrame:
        with_salt_counts = df.join(salt_counts, list(key), "left")
        return with_salt_counts.selectExpr(
            "* EXCEPT (_slices)", f"{salt_expr} AS _salt"
        )

    salted_rows = add_salt(rows, f"pmod(xxhash64({slice_by}), coalesce(_slices, 1))")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0L, coalesce(_slices, 1) - 1))"
    )
    return align(salted_rows, replicated_lookup, [*key, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    slice_by: SqlExpr | None = None,
    how: str = "inner",
    sizes: DataFrame | None = None,
    most_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a narrow lookup table with unique keys: broadcast if small, else shuffled.

    With ``slice_by``, the shuffle join is a `salted_join`. Omit it only if no key can be hot.
    ``most_rows`` is a guaranteed upper bound on the lookup table's row count, such as a limit,
    and avoids counting it.
    """
    if (lookup.count() if most_rows is None else most_rows) <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(key), how)
    if slice_by is None:
        return align(rows, lookup, key, how)
    return salted_join(rows, lookup, key, slice_by, how, sizes)


@dataclass(frozen=True, eq=False)
class SkewAwareGroups:
    """A table's grouping key and its hot keys, whose groups are too large for one task.

    Profile a table once with `SkewAwareGroups.of` and pass the result to every operator that reads
    it. Key columns must not be null.
    """

    key: tuple[str, ...] = PLAY_KEY
    # The hot keys, or None if there are none.
    hot: DataFrame | None = None
    # Whether all input rows belong to hot keys.
    only_hot: bool = False
    # Whether the input is already partitioned by the key, as with a bucketed table.
    gathered: bool = False
    # The row count used to size tasks, or 0 to use the session defaults.
    size: int = 0

    @classmethod
    def of(cls, rows: DataFrame, key: tuple[str, ...] = PLAY_KEY) -> SkewAwareGroups:
        """Count rows per key to find hot keys. Triggers jobs that read only the key columns."""
        hot_keys = find_hot_keys(rows.groupBy(*key).count(), key, MAX_GROUP_ROWS)
        groups = cls(key, size=rows.count())
        if not hot_keys.num_rows:
            return groups
        return replace(
            groups,
            hot=F.broadcast(rows.sparkSession.createDataFrame(hot_keys.select(key))),
        )

    @property
    def small(self) -> bool:
        """Whether every group fits in one task, i.e. there are no hot keys."""
        return self.hot is None

    def split_by(self, *columns: str) -> SkewAwareGroups:
        """Extend the grouping key with low-cardinality columns, keeping the current partitioning."""
        return replace(self, key=(*self.key, *columns), size=0)

    def apply(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame, SkewAwareGroups], DataFrame],
    ) -> DataFrame:
        """Apply a per-group transform to regular and hot keys separately, and union the results.

        This keeps hot keys from affecting the query plan of the other groups.
        """
        if self.small or self.only_hot:
            return transform(rows, self)

        def filter_by_hot_keys(how: str) -> DataFrame:
            return rows.join(self.hot, self.hot.columns, how).selectExpr(*rows.columns)

        regular_result = transform(
            filter_by_hot_keys("left_anti"), replace(self, hot=None)
        )
        return regular_result.unionByName(
            transform(filter_by_hot_keys("left_semi"), replace(self, only_hot=True))
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by the key once, so that later per-group steps need no shuffle.

        This is a no-op if the rows are already partitioned by the key or there are hot keys.
        """
        if self.gathered or not self.small:
            return rows
        spark = rows.sparkSession
        return rows.repartition(
            max(self._tasks(spark), get_shuffle_partitions(spark)), *self.key
        )

    def attach(self, rows: DataFrame, aggregates: NamedExprs) -> DataFrame:
        """Add each group's aggregates to its rows, replacing any columns with the same names.

        Small groups use a single window, which leaves the rows partitioned by the key for
        downstream steps. Hot groups are aggregated separately and joined back, so their rows are
        never shuffled into a single partition.
        """

        def attach_aggregates(df: DataFrame, groups: SkewAwareGroups) -> DataFrame:
            if groups.small:
                if num_tasks := groups._tasks(df.sparkSession):
                    df = df.repartition(num_tasks, *self.key)
                over_clause = f"OVER (PARTITION BY {', '.join(self.key)})"
                return extend(
                    df,
                    {
                        name: f"{expr} {over_clause}"
                        for name, expr in aggregates.items()
                    },
                )
            base_rows = df.drop(*aggregates)
            aggregated = aggregate_by_key(df, self.key, aggregates)
            joined = lookup_join(
                base_rows, aggregated, self.key, ", ".join(base_rows.columns)
            )
            return joined.selectExpr(*base_rows.columns, *aggregates)

        return self.apply(rows, attach_aggregates)

    def _tasks(self, spark: SparkSession) -> int:
        """Return the number of tasks for a large table, or 0 if the session defaults suffice.

        Adaptive query execution sizes partitions by compressed bytes, which expand fiftyfold in a
        task's memory, and it never creates more tasks than there are shuffle partitions.
        """
        if self.gathered or not self.size:
            return 0
        parallelism = min(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        )
        return (
            compute_num_tasks(spark, self.size, TASK_ROWS)
            if self.size > parallelism * TASK_ROWS
            else 0
        )


def per_play(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator taking ``(rows, groups, ...)`` to run through `SkewAwareGroups.apply`.

    If the caller passes no ``groups``, they are computed from ``rows`` first.
    """

    @functools.wraps(operator)
    def wrapper(
        rows: DataFrame, groups: SkewAwareGroups | None = None, *args, **kwargs
    ) -> DataFrame:
        return (groups or SkewAwareGroups.of(rows)).apply(
            rows,
            lambda subset, subset_groups: operator(
                subset, subset_groups, *args, **kwargs
            ),
        )

    return wrapper
