"""Near-duplicate document clustering using a multi-index Hamming join of MinHash signatures.

Exact duplicates are collapsed first. The remaining signatures are indexed under the keys of
`minhash.MinHashSimilarity`, and documents that share a key form a *bucket* of candidates.

Pages built from one template land in the same buckets without being near duplicates. To prune
them, the shingles unique to each candidate are counted first. That count bounds its overlap with
any other document, and therefore the maximum size of a match (the ``room`` column). Documents and
block pairs that fail this bound are dropped, which provably loses no edge.

Candidate pairs are never materialized, because a bucket may hold a third of the corpus. Instead,
documents are partitioned into *blocks* of bounded size, and two blocks with documents in the same
bucket are compared in one task. The task verifies their candidates on exact shingle sets, and emits
only edges that merge different components.

Blocks are compared in two passes. The first is a fast path: each document checks its closest
candidates in the leader blocks of a few of its buckets, which merges a cluster of near duplicates
with linear work. The second is exhaustive: it compares all blocks that still hold different
components of one bucket. Before it runs, the overlap bound is recomputed from the shingles shared
across components, so that revisions of a templated page do not make it look like a possible match
for every other page with that template.
"""

import functools
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yardcast.functions.arrays import to_matrix
from yardcast.functions.sql import SqlExpr
from yardcast.llm import ragged
from yardcast.llm.components import connected_components
from yardcast.llm.corpus import (
    Columns,
    map_texts,
    deduplicate_by_key,
    repartition_if_small,
)
from yardcast.llm.minhash import SKETCH_SCHEMA, MinHashSimilarity
from yardcast.operators.frames import extend, get_shuffle_partitions, aggregate_by_key
from yardcast.operators.groups import align, lookup_join, salted_join
from yardcast.sources.workspace import Workspace

BLOCK_BYTES = 2**19
# Minimum size counted for a document, which also bounds the number of documents per block.
_MIN_DOC_BYTES = 2048
# Each document hashes to one of 64 bits, so a bitmask can select a block's documents to compare.
_DOC_BITMASK = "shiftleft(1L, pmod(hash(doc_id), 64))"
# First-pass limits per document: buckets probed, and failed comparisons per block pair.
_FIRST_BUCKETS, _FIRST_MISSES = 8, 2
_CHUNK_KEY = ("chunk", "chunk_no")
_BLOCK_PAIR_KEY = ("block_a", "block_b")


class _ComparisonBudget(NamedTuple):
    """Limits on the candidates a document checks within a block pair, closest first."""

    # Maximum Hamming distance between the signatures of a checked pair.
    farthest: int
    # Stop after this many candidates fail verification.
    misses: float = math.inf


def near_duplicate_groups(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` and ``kept`` flag.

    The component ID is the smallest ``doc_id`` reachable over verified edges, and that document is
    the one kept. A text that is null or has no words matches nothing. Rows with a null or duplicate
    ID are handled by `deduplicate_by_key`. ``block_bytes`` controls task size and does not affect
    the result. A very long text is compared in full, in a block with few other documents.
    """
    spark = docs.sparkSession
    texts = deduplicate_by_key(
        docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    )
    digest_cols = {"digest": "unhex(sha2(text, 256))", "n_bytes": "octet_length(text)"}
    with_digest = extend(repartition_if_small(texts), digest_cols)
    with Workspace.scratch(spark) as workspace:
        sketched = map_texts(
            with_digest, similarity.sketch, SKETCH_SCHEMA, ["doc_id", *digest_cols]
        )
        sketches = workspace.settle("sketches", sketched)
        dedup_aggs = {"doc_id": "min(doc_id)", "count": "count(*)"}
        deduplicated = aggregate_by_key(
            sketches.filter("n_shingles > 0"),
            [*digest_cols, *SKETCH_SCHEMA],
            dedup_aggs,
        )
        distinct_docs = workspace.settle("originals", deduplicated)
        parents = _cluster_distinct_texts(
            distinct_docs, texts, similarity, block_bytes, workspace
        )

        with_parent = align(
            distinct_docs,
            parents.withColumnRenamed("node", "doc_id"),
            ["doc_id"],
            "left",
        )
        root_by_digest = with_parent.selectExpr(
            "digest", "coalesce(parent, doc_id) AS root"
        )
        joined = salted_join(
            sketches, root_by_digest, ["digest"], "doc_id", "left", sizes=distinct_docs
        )
        result_cols = {
            "component_id": "coalesce(root, doc_id)",
            "kept": "component_id = doc_id",
        }
        groups = extend(joined, result_cols).select(
            "doc_id", "n_shingles", *result_cols
        )
        return Workspace.open(spark).settle("near_duplicates", groups)


def find_shared_buckets(
    signatures: DataFrame, similarity: MinHashSimilarity, workspace: Workspace
) -> DataFrame:
    """Return the bucket ``keys`` and ``leader`` of each ``doc_id`` that has candidates.

    The leader is the smallest ID in any of those buckets. Chunks are deduplicated before their
    masked variants are enumerated, so a key has at most one entry per value of its masked symbols,
    which avoids hot keys.
    """
    chunks = signatures.selectExpr(
        "doc_id", "posexplode(signature) AS (chunk_no, chunk)"
    )
    distinct_chunks = aggregate_by_key(
        chunks, _CHUNK_KEY, {"first": "min(doc_id)", "count": "count(*)"}
    )
    masked_expr = f"posexplode({similarity.blanked('chunk')}) AS (choice, blanked)"
    bucket_window = "OVER (PARTITION BY blanked, chunk_no, choice)"
    bucket_cols = {
        "leader": f"min(first) {bucket_window}",
        "variants": f"count(*) {bucket_window}",
    }
    entries = extend(distinct_chunks.selectExpr("*", masked_expr), bucket_cols)
    # A chunk without variants has the same candidates under all its keys, so one key is enough.
    shared = entries.filter("variants > 1 OR (count > 1 AND choice = 0)")
    key_aggs = {
        "leader": "min(leader)",
        "keys": "collect_list(xxhash64(blanked, chunk_no, choice))",
    }
    chunk_buckets = workspace.settle(
        "company", aggregate_by_key(shared, [*_CHUNK_KEY, "count"], key_aggs)
    )
    joined = salted_join(
        chunks, chunk_buckets, _CHUNK_KEY, "doc_id", sizes=chunk_buckets
    )
    return aggregate_by_key(
        joined, ["doc_id"], {**key_aggs, "keys": "flatten(collect_list(keys))"}
    )


def _cluster_distinct_texts(
    distinct_docs: DataFrame,
    texts: DataFrame,
    similarity: MinHashSimilarity,
    block_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the `connected_components` of the verified edges between distinct texts."""
    candidates = workspace.settle(
        "candidates", find_shared_buckets(distinct_docs, similarity, workspace)
    )
    candidate_texts = lookup_join(
        texts, candidates.select("doc_id"), ["doc_id"], how="left_semi"
    )
    enriched = align(
        align(candidate_texts, candidates, ["doc_id"]), distinct_docs, ["doc_id"]
    )
    # Co-locate documents with the same leader, since they tend to be each other's candidates.
    blocking_cols = (
        "leader AS area",
        f"least(greatest(n_bytes, {_MIN_DOC_BYTES}), {block_bytes}) weight",
    )
    content_cols = ("doc_id", "signature", "text")
    members = workspace.settle(
        "members",
        enriched.selectExpr(*content_cols, *blocking_cols, "keys", "n_shingles"),
    )
    num_partitions = get_shuffle_partitions(workspace.spark)

    def find_edges(
        name: str,
        docs: DataFrame,
        select_targets: Callable[[DataFrame], DataFrame],
        budget: _ComparisonBudget,
    ) -> DataFrame:
        assignments = workspace.settle(
            f"{name}_homes", _assign_blocks(docs, block_bytes)
        )
        shares = workspace.settle(f"{name}_shares", _shares(assignments))
        block_pairs = workspace.settle(
            f"{name}_calls", _calls(shares, select_targets(shares))
        )
        block_docs = align(
            members.select(*content_cols), assignments.drop("keys"), ["doc_id"]
        )
        joined = salted_join(
            block_pairs, block_docs, ["block"], ", ".join(_BLOCK_PAIR_KEY)
        )
        pair_docs = joined.filter(f"(seats & {_DOC_BITMASK}) <> 0").repartition(
            num_partitions, *_BLOCK_PAIR_KEY
        )
        return pair_docs.groupBy(*_BLOCK_PAIR_KEY).applyInArrow(
            lambda group: _verify_candidates(group, similarity, budget),
            "node bigint, parent bigint",
        )

    pruned = workspace.settle("placed", _prune_by_shared_shingles(members, similarity))
    first_pass_cols = {
        "root": "doc_id",
        "keys": f"slice(sort_array(keys), 1, {_FIRST_BUCKETS})",
    }
    first_pass_budget = _ComparisonBudget(similarity.radius, _FIRST_MISSES)
    first_edges = find_edges(
        "leading",
        extend(pruned, first_pass_cols),
        _get_leader_bucket_blocks,
        first_pass_budget,
    )
    parents = connected_components(first_edges, workspace, "leading")

    regrouped = workspace.settle(
        "regrouped", _update_components(pruned, parents, block_bytes)
    )
    unresolved = workspace.settle(
        "contested", _filter_mixed_buckets(regrouped, workspace)
    )
    unresolved_texts = align(
        unresolved.select("doc_id", "root"),
        members.select("doc_id", "text"),
        ["doc_id"],
    )
    cross_counts = workspace.settle(
        "leaving", _count_cross_component_shingles(unresolved_texts, similarity)
    )
    with_counts = salted_join(unresolved, cross_counts, ["root"], "doc_id")
    remaining = workspace.settle(
        "rivals",
        _filter_by_overlap_bound(with_counts, "least(shared, leaving)", similarity),
    )
    if remaining.isEmpty():
        return parents
    new_edges = find_edges(
        "remaining",
        remaining,
        _get_unmerged_bucket_blocks,
        _ComparisonBudget(similarity.farthest),
    )
    return connected_components(parents.unionByName(new_edges), workspace, "remaining")


def _explode_shingles(
    docs: DataFrame, id_col: str, similarity: MinHashSimilarity
) -> DataFrame:
    """Return one row per distinct ``shingle`` of each text, with the text's ``id_col`` column."""

    def compute_shingles(texts: pa.Array) -> Columns:
        shingle_sets = list(similarity.shingle_hashes(texts))
        offsets = ragged.counts_to_offsets(list(map(len, shingle_sets)))
        return {
            "shingles": ragged.to_list_array(
                np.concatenate(shingle_sets).view(np.int64), offsets
            )
        }

    with_shingles = map_texts(
        docs, compute_shingles, {"shingles": "array<bigint>"}, [id_col]
    )
    return with_shingles.selectExpr(id_col, "explode(shingles) AS shingle")


def _prune_by_shared_shingles(
    members: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Apply `_filter_by_overlap_bound`, counting the shingles shared with any other member."""
    shingles = _explode_shingles(members, "doc_id", similarity)
    doc_freqs = aggregate_by_key(
        shingles, ["shingle"], {"doc_id": "min(doc_id)", "users": "count(*)"}
    )
    unshared = aggregate_by_key(
        doc_freqs.filter("users = 1"), ["doc_id"], {"unshared": "count(*)"}
    )
    with_counts = align(members.drop("signature", "text"), unshared, ["doc_id"], "left")
    return _filter_by_overlap_bound(
        with_counts, "n_shingles - coalesce(unshared, 0)", similarity
    ).drop("unshared")


def _count_cross_component_shingles(
    docs: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Count each ``root``'s shingles that also occur under another root, as ``leaving``."""
    shingles = _explode_shingles(docs, "root", similarity).distinct()
    # One aggregation counts both roots per shingle and, in null-shingle rows, shingles per root.
    stacked = shingles.selectExpr(
        "root", "stack(2, shingle, NULL, NULL, root) AS (shingle, whole)"
    )
    counts = aggregate_by_key(
        stacked, ["shingle", "whole"], {"root": "min(root)", "count": "count(*)"}
    )
    total_minus_unique = {"leaving": "sum(if(shingle IS NULL, count, -1))"}
    return aggregate_by_key(
        counts.filter("shingle IS NULL OR count = 1"), ["root"], total_minus_unique
    )


def _filter_by_overlap_bound(
    members: DataFrame, shared: SqlExpr, similarity: MinHashSimilarity
) -> DataFrame:
    """Keep members with enough ``shared`` shingles to match, and add the size bound ``room``."""
    with_shared = extend(members, {"shared": shared})
    eligible = with_shared.filter(f"100 * shared >= {similarity.percent} * n_shingles")
    return extend(eligible, {"room": similarity.room("n_shingles", "shared")})


def _filter_mixed_buckets(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep members that share a bucket with another ``root``, limiting ``keys`` to those buckets."""
    entries = members.selectExpr("doc_id", "root", "explode(keys) AS key")
    bucket_aggs = {"is_mixed": "min(root) < max(root)", "count": "count(*)"}
    mixed = workspace.settle(
        "mixed", aggregate_by_key(entries, ["key"], bucket_aggs).filter("is_mixed")
    )
    mixed_entries = lookup_join(
        entries, mixed.select("key"), ["key"], "doc_id", "left_semi", mixed
    )
    keys = aggregate_by_key(mixed_entries, ["doc_id"], {"keys": "collect_list(key)"})
    return align(members.drop("keys"), keys, ["doc_id"])


def _update_components(
    members: DataFrame, parents: DataFrame, block_bytes: int
) -> DataFrame:
    """Add each member's current ``root``, and give large components their own ``area`` key."""
    with_parent = align(
        members, parents.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    with_root = extend(with_parent, {"root": "coalesce(parent, doc_id)"}).drop("parent")
    sizes = parents.selectExpr("parent AS root").groupBy("root").count()
    large_components = sizes.filter(f"count * {_MIN_DOC_BYTES} >= {block_bytes}")
    joined = salted_join(with_root, large_components, ["root"], "doc_id", "left", sizes)
    return extend(joined, {"area": "if(count IS NULL, area, xxhash64(root))"}).drop(
        "count"
    )


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each ``area`` into as many blocks as its total ``weight`` requires."""
    area_aggs = {"blocks": f"ceil(sum(weight) / {block_bytes})", "count": "count(*)"}
    area_sizes = aggregate_by_key(members, ["area"], area_aggs)
    block_expr = "xxhash64(area, pmod(xxhash64(doc_id), blocks)) AS block"
    with_sizes = salted_join(members, area_sizes, ["area"], "doc_id", sizes=area_sizes)
    return with_sizes.selectExpr(
        "doc_id", "root", "keys", "n_shingles", "room", block_expr
    )


def _shares(assignments: DataFrame) -> DataFrame:
    """Summarize each (bucket, block): document bitmask and count, root range and size bounds."""
    root_aggs = {"low": "min(root)", "high": "max(root)"}
    size_aggs = {"smallest": "min(n_shingles)", "room": "max(room)"}
    aggs = {
        "seats": f"bit_or({_DOC_BITMASK})",
        "docs": "count(*)",
        **root_aggs,
        **size_aggs,
    }
    return aggregate_by_key(
        assignments.selectExpr("*", "explode(keys) AS key"), ["key", "block"], aggs
    )


def _get_leader_bucket_blocks(shares: DataFrame) -> DataFrame:
    """Select, for each bucket, the summary of the block that contains its leader."""
    leader_agg = {"share": f"min_by(struct({', '.join(shares.columns)}), low)"}
    return aggregate_by_key(shares, ["key"], leader_agg).select("share.*")


def _get_unmerged_bucket_blocks(shares: DataFrame) -> DataFrame:
    """Select summaries that pass the size bound and have a root other than the bucket's dominant one."""
    root_counts = aggregate_by_key(
        shares, ["key", "low"], {"votes": "sum(docs)", "least": "min(smallest)"}
    )
    bucket_aggs = {"prevailing": "max(struct(votes, low)).low", "least": "min(least)"}
    joined = salted_join(
        shares, aggregate_by_key(root_counts, ["key"], bucket_aggs), ["key"], "block"
    )
    return joined.filter(
        "room >= least AND (low <> prevailing OR high <> prevailing)"
    ).drop(*bucket_aggs)


def _calls(shares: DataFrame, targets: DataFrame) -> DataFrame:
    """Pair blocks with their buckets' ``targets``, and return each side's bitmask of documents to compare."""
    target_structs = targets.selectExpr(
        "key", "struct(block, seats, low, high, smallest, room) AS host"
    )
    pairs = salted_join(shares, target_structs, ["key"], "block")
    size_compatible = pairs.filter("room >= host.smallest AND host.room >= smallest")
    sides = size_compatible.filter(
        "least(low, host.low) < greatest(high, host.high)"
    ).selectExpr(
        "least(block, host.block) AS block_a",
        "greatest(block, host.block) AS block_b",
        "stack(2, block, seats, host.block, host.seats) AS (block, seats)",
    )
    return aggregate_by_key(
        sides, [*_BLOCK_PAIR_KEY, "block"], {"seats": "bit_or(seats)"}
    )


def _verify_candidates(
    group: pa.Table, similarity: MinHashSimilarity, budget: _ComparisonBudget
) -> pa.Table:
    """Verify a block pair's candidates on exact shingle sets, and merge the matches' components."""
    symbols = to_matrix(group["signature"].combine_chunks(), similarity.chunks).view(
        np.uint8
    )
    texts = group["text"].cast(pa.large_binary()).to_pylist()
    blocks = group["block"].to_numpy()
    get_shingles = functools.cache(lambda doc: similarity.shingles(texts[doc]))
    is_self_join = blocks.min() == blocks.max()
    initial_roots = group["root"].to_numpy()
    sizes = group["n_shingles"].to_numpy()
    max_sizes = group["room"].to_numpy()
    roots = initial_roots.copy()
    is_fully_checked = np.zeros(len(initial_roots), dtype=bool)
    for doc in range(len(roots)):
        block_mask = is_self_join | (blocks != blocks[doc])
        size_mask = (sizes <= max_sizes[doc]) & (sizes[doc] <= max_sizes)
        candidates = np.flatnonzero(
            block_mask & size_mask & (roots != roots[doc]) & ~is_fully_checked
        )
        errors = np.bitwise_count((symbols[candidates] != symbols[doc]).view(np.uint64))
        distance = errors.sum(axis=1)
        is_close = (errors.min(axis=1) <= similarity.chunk_errors) & (
            distance <= budget.farthest
        )
        misses = 0
        for candidate in candidates[is_close][distance[is_close].argsort()].tolist():
            if roots[candidate] == roots[doc]:
                continue
            if similarity.alike(get_shingles(doc), get_shingles(candidate)):
                min_root, max_root = sorted((roots[candidate], roots[doc]))
                roots[roots == max_root] = min_root
            elif (misses := misses + 1) >= budget.misses:
                break
        is_fully_checked[doc] = misses < budget.misses
    return pa.table(
        {
            "node": initial_roots[roots != initial_roots],
            "parent": roots[roots != initial_roots],
        }
    )
