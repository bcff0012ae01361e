"""Exact link counts within dense clusters of vectors, without materializing the pairs.

Repeatedly doubling the neighbour lists would eventually store every pair in a large group of near
duplicates. Instead, connected vectors in dense regions and all vectors close to them share one
list: a *dense cluster*, identified by ``crowd_id``.

A cluster's *core* lies within half the threshold angle of its centroid. By the triangle inequality
all core vectors are pairwise linked, so a tight cluster of any size takes linear work. Only the
non-core members (the *rim*) are compared with the rest, in blocks of bounded size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yardcast.functions.sql import SqlExpr, double_literal
from yardcast.llm.vectors import Vectors
from yardcast.operators.frames import extend, get_shuffle_partitions, aggregate_by_key
from yardcast.operators.groups import align, salted_join
from yardcast.schema import to_ddl
from yardcast.sources.workspace import Workspace

BLOCK_VECTORS = 1024

# A partial count of a vector's links, and the smallest vector id reachable through them.
LINK_COUNTS_SCHEMA = dict.fromkeys(("vec_id", "n_links", "neighbour"), "bigint")

# Prevents rounding errors from misclassifying a vector as core.
_MARGIN = 1e-9
_NO_ID = np.iinfo(np.int64).max
_TILE_KEY = ("crowd_id", "low", "high")


def count_dense_cluster_links(
    clusters: DataFrame,
    nodes: DataFrame,
    threshold: float,
    workspace: Workspace,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return partial counts (`LINK_COUNTS_SCHEMA`) that cover all links within each cluster."""
    members = workspace.settle(
        "members", _mark_core_members(clusters, nodes, threshold, workspace)
    )
    min_core_id = "min(vec_id) FILTER (WHERE in_core)"
    cluster_aggs = {
        "count": "count(*)",
        "core": "count_if(in_core)",
        "neighbour": min_core_id,
    }
    block_count_exprs = {
        "rim_blocks": f"ceil((count - core) / {block_vectors})",
        "core_blocks": f"ceil(core / {block_vectors})",
    }
    sizes = workspace.settle(
        "sizes",
        extend(
            aggregate_by_key(members, ["crowd_id"], cluster_aggs), block_count_exprs
        ),
    )
    members_with_sizes = salted_join(
        members, sizes, ["crowd_id"], "vec_id", sizes=sizes
    )
    core_counts = members_with_sizes.filter("in_core").selectExpr(
        "vec_id", "core - 1 AS n_links", "neighbour"
    )

    # Rim blocks are numbered first and pair with every block; core blocks pair only with them.
    hash_bucket = "pmod(xxhash64(vec_id), if(in_core, core_blocks, rim_blocks))"
    bucketed = extend(
        members_with_sizes.filter("rim_blocks > 0"),
        {"block": f"if(in_core, rim_blocks, 0) + {hash_bucket}"},
    )
    paired_block_expr = (
        "explode(sequence(0, rim_blocks + if(in_core, 0, core_blocks) - 1)) AS facing"
    )
    tile_key_exprs = {"low": "least(block, facing)", "high": "greatest(block, facing)"}
    tiles = extend(
        bucketed.selectExpr("crowd_id", "block", "vec_id", "vector", paired_block_expr),
        tile_key_exprs,
    )
    grouped_tiles = tiles.repartition(
        get_shuffle_partitions(workspace.spark), *_TILE_KEY
    ).groupBy(*_TILE_KEY)
    tile_counts = grouped_tiles.applyInArrow(
        lambda tile: _count_tile_links(tile, threshold), to_ddl(LINK_COUNTS_SCHEMA)
    )
    return core_counts.unionByName(tile_counts)


def _mark_core_members(
    clusters: DataFrame, nodes: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    """Return each cluster member with its ``vector`` and an ``in_core`` flag."""
    with_norms = extend(
        align(clusters, nodes, ["vec_id"]), {"norm": _l2_norm("vector")}
    )
    members = workspace.settle("measured", with_norms)
    coordinates = members.selectExpr(
        "crowd_id", "norm", "posexplode(vector) AS (axis, x)"
    )
    means = aggregate_by_key(
        coordinates,
        ["crowd_id", "axis"],
        {"mean": "avg(x / norm)", "count": "count(*)"},
    )
    centroid_aggs = {
        "centre": "sort_array(collect_list(struct(axis, mean))).mean",
        "count": "max(count)",
    }
    centroids = workspace.settle(
        "centres", aggregate_by_key(means, ["crowd_id"], centroid_aggs)
    )

    dot_product = "aggregate(zip_with(vector, centre, (x, c) -> x / norm * c), 0D, (sum, x) -> sum + x)"
    cos_half_angle = double_literal(math.sqrt((1 + threshold) / 2) + _MARGIN)
    with_centroids = salted_join(
        members, centroids, ["crowd_id"], "vec_id", sizes=centroids
    )
    in_core_expr = f"{dot_product} > {cos_half_angle} * {_l2_norm('centre')} AS in_core"
    return with_centroids.selectExpr("crowd_id", "vec_id", "vector", in_core_expr)


def _count_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Count the links between two blocks, or within one, as `LINK_COUNTS_SCHEMA` rows."""
    vectors = Vectors.of(tile["vector"].combine_chunks())
    blocks = tile["block"].to_numpy()
    low = np.flatnonzero(blocks == blocks.min())
    high = np.flatnonzero(blocks == blocks.max())
    adjacency = vectors.take(low).cosines(vectors.take(high)) >= threshold
    if blocks.min() == blocks.max():
        adjacency = np.triu(adjacency, 1)
    counts = np.zeros(len(tile), np.int64)
    counts[low] += adjacency.sum(axis=1)
    counts[high] += adjacency.sum(axis=0)

    roots = tile["vec_id"].to_numpy().copy()
    previous_roots = None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots.copy()
        roots[low] = np.minimum(
            roots[low], np.where(adjacency, roots[high], _NO_ID).min(axis=1)
        )
        roots[high] = np.minimum(
            roots[high], np.where(adjacency.T, roots[low], _NO_ID).min(axis=1)
        )
    return pa.table([tile["vec_id"], counts, roots], list(LINK_COUNTS_SCHEMA)).filter(
        counts > 0
    )


def _l2_norm(vector: SqlExpr) -> SqlExpr:
    return f"aggregate({vector}, 0D, (length, x) -> hypot(length, x))"
