"""A nearest-neighbour graph, refined by NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Each step therefore runs a *local join* over
the forward and reverse neighbours of a *pivot*: they are compared with each other, and each keeps
the closest it has seen. The neighbour lists are initialized by local joins over vectors that are
adjacent when sorted by random projection codes.

A vector takes part in about a dozen local joins per step. These run in *waves*, each of which frees
its shuffle files before the next begins, so only a few copies of the vectors are on disk at a time.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yardcast.functions.sql import SqlExpr, double_literal, is_true
from yardcast.llm.vectors import NNDescentConfig, group_by_space, run_local_joins
from yardcast.operators.frames import (
    extend,
    get_shuffle_partitions,
    create_small_dataframe,
    aggregate_by_key,
)
from yardcast.operators.groups import align, salted_join
from yardcast.operators.numbering import add_row_numbers_by_run
from yardcast.operators.tasks import map_batches
from yardcast.sources.workspace import Workspace

log = logging.getLogger(__name__)

_CANDIDATES_SCHEMA = {"vec_id": "bigint", "neighbour": "bigint", "cosine": "double"}
EDGES_SCHEMA = {**_CANDIDATES_SCHEMA, "is_new": "boolean", "crowded": "boolean"}

# NN-descent has converged once at most this fraction of the links is new in a step.
_CONVERGENCE_THRESHOLD = 0.001
# Local join rows per wave, scaled by the vector count or the core count, whichever gives more.
_SEATS_PER_VECTOR, _SEATS_PER_CORE = 3, 2**14
# Total seed candidates per vector, in addition to its links, as a multiple of its list size.
_SEED_CANDIDATES = 2


class NeighbourGraph:
    """Neighbour lists for ``nodes``, a materialized table of ``vec_id``, ``space`` and ``vector``.

    Vectors are only compared within the same space. ``edges`` stores the lists as `EDGES_SCHEMA`
    rows. An edge that meets the similarity threshold is a *link*, and is never dropped. Every step
    is written to the workspace, and no result depends on how the nodes are partitioned or on
    ``rows_per_wave``.
    """

    def __init__(
        self, nodes: DataFrame, workspace: Workspace, rows_per_wave: int | None = None
    ):
        self.nodes = nodes
        self.edges = create_small_dataframe(workspace.spark, [], EDGES_SCHEMA)
        self._work = workspace
        self._steps = 0
        self._trees = 0
        min_rows = _SEATS_PER_CORE * workspace.spark.sparkContext.defaultParallelism
        self._wave_seats = rows_per_wave or max(
            _SEATS_PER_VECTOR * nodes.count(), min_rows
        )

    def seed(self, config: NNDescentConfig) -> None:
        """Seed the lists by comparing vectors that are adjacent in new random projection trees."""
        trees = range(self._trees, self._trees + config.trees)
        self._trees = trees.stop
        # Duplicates have equal codes. Break ties differently per tree so that their groups overlap.
        with_codes = extend(
            _projection_codes(self.nodes, trees), {"turn": "xxhash64(vec_id, tree)"}
        )
        sorted_df = with_codes.orderBy("space", "tree", "code", "turn")
        with_partition = sorted_df.selectExpr(
            "vec_id", "tree", "spark_partition_id() AS part"
        )
        numbered = add_row_numbers_by_run(with_partition, ["part"], "place", self._work)
        group_expr = f"xxhash64(tree, place div {config.meeting_size}) AS meeting"
        top_k = math.ceil(config.neighbours * min(_SEED_CANDIDATES / config.trees, 1))
        assignments = numbered.selectExpr(group_expr, "vec_id")
        self._merge(self._meet(assignments, config, top_k), config)

    def descend(self, config: NNDescentConfig) -> None:
        """Run NN-descent steps until the fraction of new links reaches the convergence threshold."""
        while True:
            assignments = self._neighbourhoods(config)
            self._merge(self._meet(assignments, config, config.neighbours), config)
            links = self.edges.filter(
                f"cosine >= {double_literal(config.threshold)} AND NOT crowded"
            )
            added, total = links.selectExpr("count_if(is_new)", "count(*)").first()
            log.info("step %d added %d of %d listed links", self._steps, added, total)
            if added <= _CONVERGENCE_THRESHOLD * total:
                return

    def _neighbourhoods(self, config: NNDescentConfig) -> DataFrame:
        """Assign the neighbours of each pivot with a new edge to join groups, splitting large hubs."""
        symmetrize_expr = (
            "stack(2, vec_id, neighbour, neighbour, vec_id) AS (pivot_id, vec_id)"
        )
        symmetric_edges = self.edges.filter("NOT crowded").selectExpr(
            symmetrize_expr, "is_new"
        )
        deduplicated = aggregate_by_key(
            symmetric_edges, ["pivot_id", "vec_id"], {"is_new": "max(is_new)"}
        )
        neighbours = self._work.settle(f"guests_{self._steps}", deduplicated)
        pivots = aggregate_by_key(
            neighbours, ["pivot_id"], {"count": "count(*)", "has_news": "max(is_new)"}
        )
        active_pivots = pivots.filter("has_news AND count > 1")
        with_counts = salted_join(
            neighbours, active_pivots, ["pivot_id"], "vec_id", sizes=pivots
        )
        subgroup_expr = f"pmod(xxhash64(vec_id, {self._steps}), ceil(count / {config.meeting_size}))"
        assignments = with_counts.selectExpr(
            f"xxhash64(pivot_id, {subgroup_expr}) AS meeting", "vec_id"
        )
        return self._work.settle(f"seats_{self._steps}", assignments)

    def _meet(
        self, assignments: DataFrame, config: NNDescentConfig, top_k: int
    ) -> DataFrame:
        """Run the local joins, returning each vector's links and ``top_k`` nearest as candidates."""
        vectors = self._with_lists(config)
        join_config = replace(config, neighbours=top_k)
        num_waves = max(math.ceil(assignments.count() / self._wave_seats), 1)

        def run_wave(wave: int) -> DataFrame:
            wave_assignments = assignments.filter(
                f"pmod(meeting, {num_waves}) = {wave}"
            )
            with_vectors = salted_join(wave_assignments, vectors, ["vec_id"], "meeting")
            partitioned = with_vectors.repartition(
                get_shuffle_partitions(self._work.spark), "meeting"
            )
            sorted_df = partitioned.sortWithinPartitions("space", "meeting", "vec_id")
            return map_batches(
                sorted_df,
                lambda batches: run_local_joins(batches, join_config),
                _CANDIDATES_SCHEMA,
            )

        materialized = [
            self._work.settle(f"wave_{self._steps}_{n}", run_wave(n))
            for n in range(1, num_waves)
        ]
        return reduce(DataFrame.unionByName, materialized, run_wave(0))

    def _merge(self, candidates: DataFrame, config: NNDescentConfig) -> None:
        """Merge candidates into the neighbour lists, and truncate each list to its capacity."""
        existing = self.edges.selectExpr(*_CANDIDATES_SCHEMA, "false AS is_new")
        combined = existing.unionByName(extend(candidates, {"is_new": "true"}))
        dedup_aggs = {"cosine": "max(cosine)", "is_new": "min(is_new)"}
        window_spec = "PARTITION BY vec_id"
        window_cols = {
            "links": f"{_link_count(config)} OVER ({window_spec})",
            "is_tied": f"max(cosine) OVER ({window_spec}) = double('inf')",
            "rank": f"row_number() OVER ({window_spec} ORDER BY cosine DESC, neighbour)",
        }
        ranked = extend(
            aggregate_by_key(combined, ["vec_id", "neighbour"], dedup_aggs), window_cols
        )
        flagged = extend(
            ranked, {"crowded": f"is_tied OR links >= {config.crowd_links}"}
        )
        truncated = flagged.filter(
            f"rank <= if(crowded, links, {_neighbour_list_capacity('links', config)})"
        )
        self._steps += 1
        self.edges = self._work.settle(
            f"edges_{self._steps}", truncated.select(*EDGES_SCHEMA)
        )

    def _with_lists(self, config: NNDescentConfig) -> DataFrame:
        """Join the nodes with the neighbour list state that `run_local_joins` needs."""
        is_full = f"count(*) >= {_neighbour_list_capacity(_link_count(config), config)}"
        state_aggs = {
            "known": "collect_list(neighbour) FILTER (WHERE NOT crowded)",
            "floor": f"if({is_full}, min(cosine), NULL)",
            "crowded": "max(crowded)",
        }
        defaults = {
            "known": "coalesce(known, array())",
            "floor": "coalesce(floor, double('-inf'))",
            "crowded": is_true("crowded"),
        }
        neighbour_lists = aggregate_by_key(self.edges, ["vec_id"], state_aggs)
        return extend(align(self.nodes, neighbour_lists, ["vec_id"], "left"), defaults)


def _link_count(config: NNDescentConfig) -> SqlExpr:
    return f"count_if(cosine >= {double_literal(config.threshold)})"


def _neighbour_list_capacity(link_count: SqlExpr, config: NNDescentConfig) -> SqlExpr:
    """Return the list capacity, doubled until it fits all links plus a below-threshold neighbour."""
    doublings = (
        f"length(trim(LEADING '0' FROM bin({link_count} div {config.neighbours})))"
    )
    return f"shiftleft({config.neighbours}L, {doublings})"


def _projection_codes(nodes: DataFrame, trees: Sequence[int]) -> DataFrame:
    schema = {"vec_id": "bigint", "space": "string", "tree": "bigint", "code": "bigint"}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in group_by_space(batch):
                row_idx = np.tile(np.arange(len(rows)), len(trees))
                replicated = rows.select(["vec_id", "space"]).take(row_idx)
                codes = np.concatenate([vectors.codes(tree) for tree in trees])
                columns = [*replicated.columns, np.repeat(trees, len(rows)), codes]
                yield pa.record_batch(columns, list(schema))

    return map_batches(nodes, project, schema)
