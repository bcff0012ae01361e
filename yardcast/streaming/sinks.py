"""Idempotent Parquet sinks for micro-batches. Replaying a batch leaves the tables unchanged."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from yardcast.functions.sql import SqlExpr
from yardcast.operators.frames import create_small_dataframe, aggregate_by_key
from yardcast.operators.groups import align, lookup_join
from yardcast.schema import Schema, to_ddl
from yardcast.sources.workspace import Workspace, resolve_hadoop_path

# Number of same-level segments that are compacted into one.
FAN_IN = 8

# A lookup groups a batch's ids into about `_CELLS` buckets and filters on at most `_RANGES` ranges.
_CELLS, _RANGES = 4096, 64
_MATCH_NO_ROWS = "false"
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 2**24}


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch id. No batch reads another's partition."""

    out: Workspace
    name: str
    schema: Schema

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows."""
        self.out.write(
            f"{self.name}/batch_id={batch_id}", rows.selectExpr(*self.schema)
        )

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return all stored rows, or only those of the given micro-batch."""
        name = self.name if batch_id is None else f"{self.name}/batch_id={batch_id}"
        if not self.out.exists(name):
            return create_small_dataframe(self.out.spark, [], self.schema)
        return self.out.read(name, self.schema)


class SegmentedStateStore:
    """A log-structured state store whose per-batch cost does not grow with the state size.

    Each micro-batch adds an immutable *segment*. Whenever `FAN_IN` segments of the same level are
    complete, they are compacted into one, so both the number of live segments and the write
    amplification are logarithmic in the number of batches. Compaction sorts by ``sort_columns``,
    whose leading columns let a lookup skip nearly all of a large segment. The full sort key must
    be unique per row, so that the sort distributes even a hot key across tasks.
    """

    def __init__(
        self, out: Workspace, name: str, schema: Schema, sort_columns: Sequence[str]
    ):
        self.out = out
        self.name = name
        self.schema = schema
        self._order = sort_columns
        self._written: set[str] = set()

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write one micro-batch's rows and return them as read back from storage."""
        segment = self._segment(batch_id, 1)
        self._write(segment, rows.selectExpr(*self.schema))
        if (batch_id + 1) % FAN_IN == 0:
            self._compact(batch_id)
        return self._read([segment])

    def recall(
        self,
        rows: DataFrame,
        batch_id: int,
        key: Sequence[str],
        slice_by: SqlExpr | None = None,
    ) -> DataFrame:
        """Return the rows stored by earlier batches whose key appears in ``rows``."""
        state_df = self._read(self.segments(batch_id))
        if batch_id == 0:
            return state_df
        for column in (name for name in key if self.schema[name] == "bigint"):
            if (range_filter := build_id_range_filter(rows, column)) == _MATCH_NO_ROWS:
                return self._read([])
            state_df = state_df.filter(range_filter)
        return lookup_join(
            state_df, rows.select(*key).distinct(), key, slice_by, "left_semi"
        )

    def read(self) -> DataFrame:
        """Return the rows of all fully written batches."""
        batch_counts = {
            int(directory.rpartition("-")[2]) + 1
            for directory in self.out.list(self.name)
        }
        for num_batches in sorted(batch_counts, reverse=True):
            if all(map(self.out.is_complete, self.segments(num_batches))):
                return self._read(self.segments(num_batches))
        return self._read([])

    def segments(self, num_batches: int) -> list[str]:
        """Return the segments covering the first ``num_batches``, from its base-`FAN_IN` digits."""
        paths, span = [], 1
        while num_batches:
            if num_batches % (span * FAN_IN):
                num_batches -= span
                paths.append(self._segment(num_batches, span))
            else:
                span *= FAN_IN
        return paths

    def _reduce(self, rows: DataFrame) -> DataFrame:
        """Return the rows to retain during compaction."""
        return rows

    def _compact(self, batch_id: int) -> None:
        target_segment, *unchanged_segments = self.segments(batch_id + 1)
        live_segments = [self._segment(batch_id, 1), *self.segments(batch_id)]
        source_segments = [
            segment for segment in live_segments if segment not in unchanged_segments
        ]
        self._write(
            target_segment,
            self._reduce(self._read(source_segments)).orderBy(*self._order),
        )
        # Retain the source segments until the next compaction, for replays and in-flight readers.
        # Only segments written by this run are ever deleted.
        for segment in self._written - {target_segment, *live_segments}:
            fs, path = resolve_hadoop_path(self.out.spark, self.out.path(segment))
            fs.delete(path, True)
            self._written.remove(segment)

    def _segment(self, first: int, span: int) -> str:
        return f"{self.name}/batches={first}-{first + span - 1}"

    def _write(self, segment: str, rows: DataFrame) -> None:
        if not self.out.is_complete(segment):
            self.out.write(segment, rows, **_SMALL_ROW_GROUP_OPTIONS)
            self._written.add(segment)

    def _read(self, segments: Sequence[str]) -> DataFrame:
        if not segments:
            return create_small_dataframe(self.out.spark, [], self.schema)
        return self.out.spark.read.schema(to_ddl(self.schema)).parquet(
            *map(self.out.path, segments)
        )


class SeenIds(SegmentedStateStore):
    """Tracks processed ids for deduplication across micro-batches."""

    def __init__(self, out: Workspace, id_column: str):
        super().__init__(out, "seen_ids", {id_column: "bigint"}, [id_column])

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows whose id no earlier micro-batch appended. Input ids must be unique."""
        key = list(self.schema)
        return align(rows, self.recall(rows, batch_id, key), key, "left_anti")


class KeyedTable(SegmentedStateStore):
    """A merge-on-read table with one row per key, stored as partial aggregates.

    Columns in ``sums`` are summed. The others come from the row with the highest ``newest_by``.
    Each segment holds at most one row per key, regardless of how many updates the key received.
    """

    def __init__(
        self,
        out: Workspace,
        name: str,
        schema: Schema,
        key: Sequence[str],
        newest_by: str = "batch_id",
        sums: Sequence[str] = (),
    ):
        super().__init__(out, name, {**schema, "batch_id": "bigint"}, key)
        value_columns = ", ".join(
            name for name in self.schema if name not in (*key, *sums)
        )
        self._merged = {"newest": f"max_by(struct({value_columns}), {newest_by})"}
        self._merged |= {name: f"sum({name})" for name in sums}

    def merge(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch's rows, which must have unique keys, and return them as written."""
        versioned_df = rows.selectExpr("*", f"{batch_id}L AS batch_id")
        return self.append(versioned_df, batch_id).drop("batch_id")

    def before(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored row, if any, for each key in ``rows`` as of the start of the batch."""
        return self._reduce(self.recall(rows, batch_id, self._order)).drop("batch_id")

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._reduce(super().read()).drop("batch_id")

    def _reduce(self, rows: DataFrame) -> DataFrame:
        merged_df = aggregate_by_key(rows, self._order, self._merged)
        return merged_df.selectExpr("*", "newest.*").selectExpr(*self.schema)


def build_id_range_filter(rows: DataFrame, column: str) -> SqlExpr:
    """Build a range predicate over the ids in ``rows`` for data skipping via Parquet statistics.

    The widest gaps between ids are excluded, so one old id does not force a scan of all later data.
    """
    bounds_aggs = {"low": f"min({column})", "high": f"max({column})"}
    min_id, max_id = aggregate_by_key(rows, [], bounds_aggs).first()
    if min_id is None:
        return _MATCH_NO_ROWS
    bucketed_df = rows.selectExpr(
        column, f"{column} div {(max_id - min_id) // _CELLS + 1}L AS cell"
    )
    buckets = sorted(
        aggregate_by_key(bucketed_df.dropna(), ["cell"], bounds_aggs).collect()
    )
    gap_indices = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1].high - buckets[i].low
    )
    start_indices = [0, *sorted(gap_indices[: _RANGES - 1])]
    ranges = zip(start_indices, [*start_indices[1:], len(buckets)])
    return " OR ".join(
        f"({column} >= {buckets[first].low}L AND {column} <= {buckets[stop - 1].high}L)"
        for first, stop in ranges
    )
