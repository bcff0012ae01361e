"""Near-duplicate detection for embeddings, using the links in an NN-descent neighbour graph."""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yardcast.functions.sql import double_literal, is_true
from yardcast.llm.components import connected_components
from yardcast.llm.corpus import deduplicate_by_key, repartition_if_small
from yardcast.llm.crowds import (
    BLOCK_VECTORS,
    LINK_COUNTS_SCHEMA,
    count_dense_cluster_links,
)
from yardcast.llm.nn_descent import NeighbourGraph
from yardcast.llm.sketches import SketchedVectors
from yardcast.llm.vectors import NNDescentConfig, group_by_space
from yardcast.operators.frames import extend, create_small_dataframe, aggregate_by_key
from yardcast.operators.groups import align, salted_join
from yardcast.operators.tasks import map_batches, broadcast_by_value
from yardcast.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Vectors within this multiple of the threshold angle of a dense cluster may link to its members.
_DENSE_CLUSTER_RADIUS_FACTOR = 1.5
_ENDPOINT_COLUMNS = ("vec_id", "neighbour")
_IS_VALID_EMBEDDING = f"""label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> {is_true("abs(x) < double('inf')")})"""


@dataclass(frozen=True)
class RecallConfig:
    """Settings for measuring link recall, and the minimum recall required."""

    # Number of query vectors, sampled by hash, that are broadcast and compared with all others.
    queries: int = 2000
    min_recall: float = 0.95
    # Each retry doubles the number of projection orders and the neighbour list size.
    attempts: int = 6


class DeduplicationResult(NamedTuple):
    """The result of `find_embedding_duplicates`."""

    # One row per vector, with ``n_links``, ``component_id`` and the ``kept`` flag.
    groups: DataFrame
    # Links outside dense clusters: ``vec_id``, ``neighbour`` (the smaller id) and ``cosine``.
    # For pairs well above the threshold, the cosine is approximated from their sketches.
    links: DataFrame
    # The dense cluster (``crowd_id``) of each member. Links within one are counted, not listed.
    crowds: DataFrame
    # Fraction of true links found, averaged over the sampled vectors that have at least one.
    recall: float


class RecallError(RuntimeError):
    """Raised when the search does not reach the minimum recall."""


def find_embedding_duplicates(
    embeddings: DataFrame,
    search_config: NNDescentConfig = NNDescentConfig(),
    recall_config: RecallConfig = RecallConfig(),
) -> DeduplicationResult:
    """Link vectors with the same ``label`` whose double-precision cosine meets the threshold.

    Each connected component is identified by its smallest ``vec_id``, and that vector is kept.
    There are no false positives: the search runs on `SketchedVectors`, and borderline pairs are
    verified exactly. The search is widened until it reaches the minimum recall, and raises
    `RecallError` if it runs out of attempts. Exact duplicates are linked like any other vectors,
    and ties in a neighbour list are broken by the smallest id.

    A vector gets no links if it is null, empty or zero, contains a null or non-finite value, or
    has no label. Vectors of different dimensions are never linked. Rows with a missing or duplicate
    id are handled by `deduplicate_by_key`, and other columns are ignored.
    """
    spark = embeddings.sparkSession
    input_df = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding", "label")
    deduped_df = deduplicate_by_key(input_df, "vec_id")
    output = Workspace.open(spark)
    space_expr = "concat_ws(':', size(embedding), label) AS space"
    valid_df = deduped_df.filter(_IS_VALID_EMBEDDING).selectExpr(
        "vec_id", space_expr, "embedding AS vector"
    )
    with Workspace.scratch(spark) as scratch:
        nodes = SketchedVectors.of(repartition_if_small(valid_df, "vec_id"), scratch)
        threshold = search_config.threshold
        graph = NeighbourGraph(nodes.coarse, scratch)
        search_config = replace(search_config, threshold=nodes.band(threshold)[0])
        for attempt in range(recall_config.attempts):
            graph.seed(search_config)
            graph.descend(search_config)
            links, clusters, partial_counts = _compute_link_counts(
                graph.edges, nodes, threshold, scratch, output
            )
            totals = aggregate_by_key(
                partial_counts, ["vec_id"], {"n_links": "sum(n_links)"}
            )
            link_counts = scratch.settle("counts", totals)
            recall = measure_recall(
                nodes.exact, link_counts, threshold, recall_config.queries, attempt
            )
            log.info("attempt %d reached a recall of %.4f", attempt + 1, recall)
            if recall >= recall_config.min_recall:
                groups = _assign_duplicate_groups(
                    deduped_df.select("vec_id"), partial_counts, link_counts, scratch
                )
                return DeduplicationResult(
                    output.settle("groups", groups), links, clusters, recall
                )
            search_config = replace(
                search_config,
                trees=2 * search_config.trees,
                neighbours=2 * search_config.neighbours,
            )
    raise RecallError(
        f"{recall_config.attempts} attempts did not reach a recall of {recall_config.min_recall}"
    )


def measure_recall(
    nodes: DataFrame,
    link_counts: DataFrame,
    threshold: float,
    num_queries: int,
    seed: int = 0,
) -> float:
    """Estimate recall by comparing a sample's ``n_links`` with brute-force counts.

    Returns 1 if the sample has no true links.
    """
    sample_df = (
        extend(nodes, {"turn": f"xxhash64(vec_id, {seed})"})
        .orderBy("turn")
        .limit(num_queries)
    )
    sample = (
        align(sample_df, link_counts, ["vec_id"], "left").toArrow().combine_chunks()
    )
    queries_by_space = {
        rows["space"][0].as_py(): (rows["vec_id"].to_numpy(), vectors)
        for batch in sample.to_batches()
        for rows, vectors in group_by_space(batch)
    }
    broadcast_queries = broadcast_by_value(nodes.sparkSession, queries_by_space)

    def count_true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, vectors in (
            space for batch in batches for space in group_by_space(batch)
        ):
            if queries := broadcast_queries.value.get(rows["space"][0].as_py()):
                (query_ids, query_vectors), candidate_ids = (
                    queries,
                    rows["vec_id"].to_numpy(),
                )
                for start in range(0, len(rows), BLOCK_VECTORS):
                    block = slice(start, start + BLOCK_VECTORS)
                    is_similar = query_vectors.cosines(vectors.take(block)) >= threshold
                    counts = (
                        is_similar & (query_ids[:, None] != candidate_ids[block])
                    ).sum(axis=1)
                    yield pa.record_batch(
                        {"vec_id": query_ids[counts > 0], "links": counts[counts > 0]}
                    )

    partial_counts = map_batches(
        nodes, count_true_links, {"vec_id": "bigint", "links": "bigint"}
    )
    true_counts = aggregate_by_key(
        partial_counts, ["vec_id"], {"links": "sum(links)"}
    ).collect()
    found_counts = dict(
        zip(sample["vec_id"].to_pylist(), sample["n_links"].fill_null(0).to_pylist())
    )
    recalls = [
        min(found_counts[vec_id] / true_count, 1)
        for vec_id, true_count in sorted(true_counts)
    ]
    return float(np.mean(recalls or [1]))


def _compute_link_counts(
    edges: DataFrame,
    nodes: SketchedVectors,
    threshold: float,
    scratch: Workspace,
    output: Workspace,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the explicit links, the dense clusters, and link counts for both (`LINK_COUNTS_SCHEMA`)."""
    lower_bound, _ = nodes.band(threshold)
    min_cluster_cosine = math.cos(_DENSE_CLUSTER_RADIUS_FACTOR * math.acos(lower_bound))
    edges = edges.filter(f"cosine >= {double_literal(min_cluster_cosine)}")
    if edges.filter("crowded").isEmpty():
        clusters = create_small_dataframe(
            scratch.spark, [], {"vec_id": "bigint", "crowd_id": "bigint"}
        )
        cluster_counts = create_small_dataframe(scratch.spark, [], LINK_COUNTS_SCHEMA)
    else:
        edges, clusters = _find_dense_clusters(edges, scratch, output)
        cluster_counts = scratch.settle(
            "tallies",
            count_dense_cluster_links(clusters, nodes.exact, threshold, scratch),
        )
    candidate_edges = _orient_edges(
        edges.filter(f"cosine >= {double_literal(lower_bound)}")
    )
    candidates = aggregate_by_key(
        candidate_edges, _ENDPOINT_COLUMNS, {"cosine": "max(cosine)"}
    )
    links = output.settle("links", nodes.confirm(candidates, threshold))
    bidirectional_expr = (
        "stack(2, vec_id, neighbour, neighbour, vec_id) AS (vec_id, neighbour)"
    )
    return (
        links,
        clusters,
        cluster_counts.unionByName(
            links.selectExpr(bidirectional_expr, "1L AS n_links")
        ),
    )


def _find_dense_clusters(
    edges: DataFrame, scratch: Workspace, output: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the edges that are not within a dense cluster, and the cluster assignments.

    Dense clusters are the connected components of the edges with a ``crowded`` endpoint.
    """
    dense_nodes = edges.filter("crowded").selectExpr(
        "vec_id AS neighbour", "true AS to_crowd"
    )
    joined = salted_join(edges, dense_nodes.distinct(), ["neighbour"], "vec_id", "left")
    flagged_edges = scratch.settle(
        "marked", extend(joined, {"crowded": f"crowded OR {is_true('to_crowd')}"})
    )
    parents = connected_components(
        _to_parent_links(flagged_edges.filter("crowded")), scratch, "crowds"
    )
    members = parents.selectExpr(
        "explode(array(node, parent)) AS vec_id", "parent AS crowd_id"
    )
    clusters = output.settle("crowds", members.distinct())

    # Neither endpoint of these edges is flagged as dense, so the joins have no hot keys.
    sparse_edges = flagged_edges.filter("NOT crowded")
    for endpoint in _ENDPOINT_COLUMNS:
        sparse_edges = align(
            sparse_edges,
            clusters.toDF(endpoint, f"crowd_of_{endpoint}"),
            [endpoint],
            "left",
        )
    return (
        sparse_edges.filter(f"NOT {is_true('crowd_of_vec_id = crowd_of_neighbour')}"),
        clusters,
    )


def _assign_duplicate_groups(
    ids: DataFrame,
    partial_counts: DataFrame,
    link_counts: DataFrame,
    scratch: Workspace,
) -> DataFrame:
    parents = connected_components(
        _to_parent_links(partial_counts), scratch, "groups"
    ).toDF("vec_id", "parent")
    output_columns = {
        "n_links": "coalesce(n_links, 0)",
        "component_id": "coalesce(parent, vec_id)",
        "kept": "component_id = vec_id",
    }
    joined = align(
        align(ids, link_counts, ["vec_id"], "left"), parents, ["vec_id"], "left"
    )
    return extend(joined, output_columns).select("vec_id", *output_columns)


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = {
        "vec_id": "greatest(vec_id, neighbour)",
        "neighbour": "least(vec_id, neighbour)",
    }
    return extend(edges, endpoints)


def _to_parent_links(edges: DataFrame) -> DataFrame:
    """Drop self-loops and convert edges to the input format of `connected_components`."""
    oriented_edges = _orient_edges(edges.filter("vec_id <> neighbour"))
    return oriented_edges.selectExpr("vec_id AS node", "neighbour AS parent")
