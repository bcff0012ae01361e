"""The tracking table bucketed by play, so that its rows are shuffled once instead of by every job.

Hot plays would skew their buckets, so they are stored in a separate directory across many files.
Jobs that are unaware of this layout read the two directories as a regular tracking table.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from yardcast.functions.sql import quoted
from yardcast.operators.frames import get_shuffle_partitions
from yardcast.operators.groups import SkewAwareGroups
from yardcast.schema import PLAY_KEY, TRACKING_SCHEMA, to_ddl
from yardcast.sources.tables import read_table
from yardcast.sources.workspace import Workspace, resolve_hadoop_path

# Approximate default cap on rows per bucket, since each bucket is read by a single task.
ROWS_PER_BUCKET = 4_000_000
# Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000

_TABLE_DIR = "tracking.parquet"
_ORDINARY = f"{_TABLE_DIR}/plays=ordinary"
_HOT = f"{_TABLE_DIR}/plays=hot"
_LAYOUT_FILE = f"{_TABLE_DIR}/_layout.json"


@dataclass(frozen=True)
class PlayTable:
    """Player rows split into parts with disjoint plays, each paired with its `SkewAwareGroups`."""

    parts: Sequence[tuple[DataFrame, SkewAwareGroups]]

    @classmethod
    def of(cls, df: DataFrame) -> PlayTable:
        """Wrap a DataFrame with any partitioning. Triggers a Spark job to count rows per play."""
        return cls([(df, SkewAwareGroups.of(df))])

    @property
    def rows(self) -> DataFrame:
        """The union of all parts."""
        return self.apply(lambda df, _: df)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> PlayTable:
        """Transform each part. May filter rows or change columns, but must preserve play keys."""
        return PlayTable([(transform(df), groups) for df, groups in self.parts])

    def apply(self, operator: Callable[..., DataFrame], **options: Any) -> DataFrame:
        """Call ``operator(df, groups, **options)`` on every part and union the results.

        The operator must process each play independently.
        """
        return reduce(
            DataFrame.unionByName, (operator(*part, **options) for part in self.parts)
        )


def write_bucketed_by_play(
    df: DataFrame, workspace: Workspace, buckets: int | None = None
) -> None:
    """Write player rows as a tracking table bucketed by play. Fails if the table already exists."""
    if workspace.exists(_TABLE_DIR):
        raise FileExistsError(
            f"{workspace.root} already has a tracking table; choose another folder"
        )
    if buckets is None:
        target_buckets = max(
            math.ceil(df.count() / ROWS_PER_BUCKET),
            get_shuffle_partitions(workspace.spark),
        )
        buckets = min(target_buckets, MAX_BUCKETS)
    hot_keys_df = SkewAwareGroups.of(df).hot
    ordinary_df = (
        df if hot_keys_df is None else df.join(hot_keys_df, list(PLAY_KEY), "left_anti")
    )
    # Repartition to match the bucketing, so each task writes a single file for a single bucket.
    writer = ordinary_df.select(*TRACKING_SCHEMA).repartition(buckets, *PLAY_KEY).write
    with _temp_table_name(workspace.spark) as table_name:
        bucketed_writer = writer.bucketBy(buckets, *PLAY_KEY).sortBy(*PLAY_KEY)
        bucketed_writer.saveAsTable(
            table_name, "parquet", path=_qualified_table_path(workspace)
        )
    if hot_keys_df is not None:
        workspace.write(
            _HOT,
            df.join(hot_keys_df, list(PLAY_KEY), "left_semi").select(*TRACKING_SCHEMA),
        )
    workspace.put(_LAYOUT_FILE, json.dumps({"buckets": buckets}).encode())


def read_plays(spark: SparkSession, data_dir: str) -> PlayTable:
    """Read the tracking table, using its bucketing if `write_bucketed_by_play` wrote it."""
    workspace = Workspace.open(spark, data_dir)
    if not workspace.exists(_ORDINARY):
        return PlayTable.of(read_table(spark, data_dir, "tracking"))
    if not workspace.exists(_LAYOUT_FILE):
        raise FileNotFoundError(
            f"the tracking table in {workspace.root} was not written to its end"
        )

    buckets = json.loads(workspace.get(_LAYOUT_FILE))["buckets"]
    key_sql = ", ".join(PLAY_KEY)
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({to_ddl(TRACKING_SCHEMA)}) USING parquet CLUSTERED BY ({key_sql})"
            f" SORTED BY ({key_sql}) INTO {buckets:d} BUCKETS LOCATION {quoted(_qualified_table_path(workspace))}"
        )
        parts = [(spark.table(table_name), SkewAwareGroups(gathered=True))]
    if workspace.exists(_HOT):
        hot_df = workspace.read(_HOT, TRACKING_SCHEMA)
        parts.append((hot_df, replace(SkewAwareGroups.of(hot_df), only_hot=True)))
    return PlayTable(parts)


def _qualified_table_path(workspace: Workspace) -> str:
    """Return the fully qualified path of the bucketed table.

    The catalog would resolve a relative path against its warehouse directory.
    """
    fs, path = resolve_hadoop_path(workspace.spark, workspace.path(_ORDINARY))
    return fs.makeQualified(path).toString()


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary catalog table name, and drop the table on exit.

    Spark only supports bucketing through the catalog. The table is external, so dropping it leaves
    its files, and the query plans that read them, intact.
    """
    table_name = f"yardcast_plays_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
