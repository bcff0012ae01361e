"""Count phrases with a suffix tree built in independent partitions.

Uses vertical partitioning, as in Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree
Construction for Very Long Strings" (2011).

1. Count the suffixes under each one-word prefix. A prefix with too many for the memory budget is
   *split*: it is replaced by its one-word extensions, which are counted in turn.
2. Pack the remaining prefixes into *groups* that fit the budget.
3. Shuffle each group's suffixes to one task, which builds their subtrees and extracts the counts.
   Only the nodes of split prefixes span several groups; their counts are summed afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from yardcast.llm import ragged
from yardcast.llm.corpus import (
    Columns,
    arrow_schema,
    iter_text_slices,
    repartition_if_small,
)
from yardcast.llm.suffix_trees import PACKED_SUFFIXES_SCHEMA, Suffixes
from yardcast.operators.frames import get_shuffle_partitions, aggregate_by_key
from yardcast.operators.tasks import map_batches, broadcast_by_value
from yardcast.schema import Schema
from yardcast.sources.workspace import Workspace

# Number of suffixes per task. Each suffix needs about 200 bytes of memory.
DEFAULT_SUFFIX_BUDGET = 2**20
# Beyond this many groups the budget grows instead. This bounds the data collected and broadcast:
# per group, `_CELLS_PER_GROUP` cells and `_SPLIT_THRESHOLD_DIVISOR` split prefixes of each length.
MAX_GROUPS = 2**20

PHRASE_COUNTS_SCHEMA = {
    "lang": "string",
    "phrase": "string",
    "n_words": "int",
    "occurrences": "bigint",
}

# A prefix is split if its suffix count exceeds the budget divided by this value.
_SPLIT_THRESHOLD_DIVISOR = 4
# Prefixes are as numerous as words, so they are hashed into cells (buckets) before being grouped.
_CELLS_PER_GROUP = 8
# Smaller groups do not justify the overhead of a separate task.
_MIN_GROUP_SIZE = 2**14


class PrefixPartitioning(NamedTuple):
    """The sorted hashes of the split prefixes and the cell-to-group mapping."""

    split: np.ndarray
    groups: np.ndarray = np.zeros(1, np.int32)

    def splits(self, prefix_hashes: np.ndarray) -> np.ndarray:
        """Return a mask of split prefixes. A hash collision with a split prefix counts as split."""
        return self.split.searchsorted(prefix_hashes) < self.split.searchsorted(
            prefix_hashes, "right"
        )

    def groups_of(self, suffixes: Suffixes, salt: int) -> np.ndarray:
        """Return the group of each suffix's shortest unsplit prefix.

        Suffixes so frequent that they are split even at full length are distributed by ``salt``.
        """
        _, *prefix_hashes = suffixes.prefix_hashes()
        partition_keys = prefix_hashes[-1] // 2 + salt * _CELLS_PER_GROUP
        for hashes in reversed(prefix_hashes):
            partition_keys = np.where(self.splits(hashes), partition_keys, hashes)
        return self.groups.take(partition_keys % len(self.groups))


def count_phrases(
    docs: DataFrame, depth: int, min_count: int, budget: int = DEFAULT_SUFFIX_BUDGET
) -> DataFrame:
    """Count all phrases of up to ``depth`` words that occur at least ``min_count`` times.

    The result follows `PHRASE_COUNTS_SCHEMA`. Texts are ASCII-lowercased and split into segments at
    ``.,;:!?`` and line breaks. A phrase is a run of words within a segment; occurrences may overlap.
    Each ``lang`` is counted separately (null as ``und``), and its empty phrase holds its total word
    count regardless of ``min_count``. Rows are not deduplicated, and a null text has no words. Each
    text is read in full by one task, however long it is. ``budget`` controls task size and does not
    affect the result.
    """
    spark = docs.sparkSession
    texts_df = repartition_if_small(
        docs.selectExpr("doc_id", "text", "coalesce(lang, 'und') AS lang")
    )
    partitioning = partition_prefixes(texts_df, depth, budget)
    partitioning_bc = broadcast_by_value(spark, partitioning)
    output_schema = arrow_schema(PHRASE_COUNTS_SCHEMA)

    def pack_by_group(suffixes: Suffixes) -> Columns:
        leaves = suffixes.leaves()
        return leaves.pack(
            partitioning_bc.value.groups_of(leaves, TaskContext.get().partitionId())
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if packed_batches := list(batches):
            tree = Suffixes.unpack(
                pa.Table.from_batches(packed_batches), depth
            ).leaves()
            for counts in _extract_phrase_counts(
                tree, partitioning_bc.value, min_count
            ):
                yield pa.RecordBatch.from_pydict(counts, output_schema)

    packed_df = _map_suffixes(
        texts_df, depth, pack_by_group, {"group": "int", **PACKED_SUFFIXES_SCHEMA}
    )
    partitioned_df = packed_df.repartitionById(
        int(partitioning.groups.max()) + 1, "group"
    )
    *key_cols, count_col = PHRASE_COUNTS_SCHEMA
    counts_df = aggregate_by_key(
        map_batches(partitioned_df, count_partition, PHRASE_COUNTS_SCHEMA),
        key_cols,
        {count_col: f"sum({count_col})"},
    )
    return counts_df.filter(f"occurrences >= {min_count} OR n_words = 0")


def partition_prefixes(
    texts_df: DataFrame, depth: int, budget: int = DEFAULT_SUFFIX_BUDGET
) -> PrefixPartitioning:
    """Extend prefixes until each fits the budget, then group them. Eagerly scans all texts."""
    split_hashes = np.zeros(0, np.int64)
    unsplit_dfs = []
    with Workspace.scratch(texts_df.sparkSession) as workspace:
        for length in range(1, depth + 1):
            estimates_df = _estimate_prefix_sizes(
                texts_df, PrefixPartitioning(split_hashes), length, length == depth
            )
            sizes_df = workspace.settle(f"prefixes_{length}", estimates_df)
            if length == 1:
                (total_size,) = sizes_df.selectExpr("coalesce(sum(load), 1)").first()
                size_per_partition = max(
                    total_size // get_shuffle_partitions(workspace.spark),
                    _MIN_GROUP_SIZE,
                )
                budget = max(
                    min(budget, size_per_partition), math.ceil(total_size / MAX_GROUPS)
                )
            fits_budget = f"load * {_SPLIT_THRESHOLD_DIVISOR} <= {budget}"
            unsplit_dfs.append(sizes_df.filter(fits_budget))
            oversized = sizes_df.filter(f"NOT {fits_budget}").toArrow()
            split_hashes = np.union1d(split_hashes, oversized["prefix"].to_numpy())
            if not oversized.num_rows:
                break
        num_cells = _CELLS_PER_GROUP * math.ceil(total_size / budget)
        cells_df = reduce(DataFrame.union, unsplit_dfs).selectExpr(
            f"pmod(prefix, {num_cells}) cell", "load"
        )
        cell_totals = aggregate_by_key(
            cells_df, ["cell"], {"load": "sum(load)"}
        ).toArrow()
    # Prefixes that are still oversized are salted, which spreads them across all cells.
    cell_sizes = np.full(num_cells, oversized["load"].to_numpy().sum() // num_cells)
    cell_sizes[cell_totals["cell"].to_numpy()] += cell_totals["load"].to_numpy()
    # Fill each group with consecutive cells, leaving headroom for one maximum-size prefix.
    target_size = budget - budget // _SPLIT_THRESHOLD_DIVISOR
    is_group_start = ragged.run_start_mask(
        ragged.counts_to_offsets(cell_sizes)[:-1] // target_size
    )
    return PrefixPartitioning(split_hashes, is_group_start.cumsum(dtype=np.int32) - 1)


def _estimate_prefix_sizes(
    texts_df: DataFrame,
    partitioning: PrefixPartitioning,
    length: int,
    is_max_depth: bool,
) -> DataFrame:
    """Return an upper bound on the suffixes shuffled per ``prefix`` that extends a split prefix."""
    partitioning_bc = broadcast_by_value(texts_df.sparkSession, partitioning)

    def count_by_prefix(suffixes: Suffixes) -> Columns:
        _, *ancestor_hashes, prefix_hashes = suffixes.prefix_hashes()
        indices = np.arange(len(prefix_hashes))
        for hashes in ancestor_hashes:
            indices = indices[partitioning_bc.value.splits(hashes[indices])]
        codes, unique_hashes = ragged.factorize(prefix_hashes[indices])
        sizes = np.bincount(codes)
        # Under a prefix that cannot branch, all suffixes are equal and merge before the shuffle.
        sizes[codes[suffixes.has_ended(length)[indices] | is_max_depth]] = 1
        return {"prefix": unique_hashes, "load": sizes}

    partial_counts_df = _map_suffixes(
        texts_df, length, count_by_prefix, {"prefix": "bigint", "load": "bigint"}
    )
    return aggregate_by_key(partial_counts_df, ["prefix"], {"load": "sum(load)"})


def _extract_phrase_counts(
    tree: Suffixes, partitioning: PrefixPartitioning, min_count: int
) -> Iterator[Columns]:
    """Yield counts bottom-up for nodes that are locally frequent or shared with other groups."""
    for depth in range(tree.depth, -1, -1):
        tree = tree.nodes(depth)
        is_shared = partitioning.splits(tree.prefix_hashes()[-1]) | (depth == 0)
        should_emit = ((tree.totals >= min_count) | is_shared) & ~tree.has_ended(depth)
        nodes = tree.take(np.flatnonzero(should_emit))
        langs = nodes.langs.take(nodes.paths[0])
        n_words = np.full(len(nodes.totals), depth)
        yield dict(
            zip(PHRASE_COUNTS_SCHEMA, (langs, nodes.phrases(), n_words, nodes.totals))
        )


def _map_suffixes(
    texts_df: DataFrame, depth: int, func: Callable[[Suffixes], Columns], schema: Schema
) -> DataFrame:
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches):
            suffixes = Suffixes.of_texts(texts, rows["lang"], depth)
            if len(suffixes.totals):
                yield pa.RecordBatch.from_pydict(func(suffixes), output_schema)

    return map_batches(texts_df.select("text", "lang"), process_batches, schema)
