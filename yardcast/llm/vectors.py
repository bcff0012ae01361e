"""Task-level embedding operations: cosine similarity, projection hashes and local joins."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from yardcast.llm import ragged

# Sentinel cosine for two crowded (high-degree) vectors in the same connected component.
TIED = np.inf

_CODE_BITS = 62


@dataclass(frozen=True)
class NNDescentConfig:
    """The similarity threshold for an edge and the search parameters for NN-Descent."""

    threshold: float = 0.93
    # Neighbour list size. It doubles whenever the list fills up with edges.
    neighbours: int = 8
    # Degree at which a vector is *crowded*: its edges are counted exactly but not listed.
    crowd_links: int = 64
    # Number of random projection orderings used to initialize the neighbour lists.
    trees: int = 8
    # Approximate maximum number of vectors compared in one local join group.
    meeting_size: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(f"the threshold is a cosine above 0, not {self.threshold}")
        if (
            min(self.neighbours, self.crowd_links, self.trees, self.meeting_size - 1)
            < 1
        ):
            raise ValueError(
                "a meeting needs two vectors, and all other sizes must be positive"
            )


class Vectors(NamedTuple):
    """Finite float64 vectors stored along the last axis, with their nonzero norms."""

    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Vectors:
        """Build vectors from a column of equal-length lists.

        Each vector is scaled by a power of two to avoid overflow and underflow when squaring.
        """
        values = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        scaled = np.ldexp(values, -exponents)
        return cls(scaled, np.sqrt(np.square(scaled).sum(axis=1)))

    def take(self, indices: np.ndarray | slice) -> Vectors:
        """Select vectors by index, preserving the shape of ``indices``."""
        return Vectors(self.values[indices], self.norms[indices])

    def cosines(self, others: Vectors) -> np.ndarray:
        """Return the cosine similarity matrix of these vectors (rows) and ``others`` (columns)."""
        dot_products = self.values @ others.values.swapaxes(-1, -2)
        return dot_products / (self.norms[..., :, None] * others.norms[..., None, :])

    def paired_cosines(self, others: Vectors) -> np.ndarray:
        """Return the row-wise cosine similarity with ``others``."""
        return (self.values * others.values).sum(axis=1) / (self.norms * others.norms)

    def rounded(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the int8-quantized vectors and each one's angular error bound, in radians."""
        scales = np.abs(self.values).max(axis=1, keepdims=True) / np.iinfo(np.int8).max
        quantized = np.rint(self.values / scales)
        errors = np.linalg.norm(quantized * scales - self.values, axis=1)
        return quantized.astype(np.int8), np.arcsin(errors / self.norms)

    def codes(self, seed: int) -> np.ndarray:
        """Hash each vector to one bit per random hyperplane. Similar vectors share leading bits."""
        planes = np.random.default_rng(seed).normal(
            size=(self.values.shape[1], _CODE_BITS)
        )
        return (self.values @ planes > 0) @ (1 << np.arange(_CODE_BITS))


def group_by_space(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Vectors]]:
    """Yield the rows of each ``space`` in input order, with their ``vector`` column as Vectors."""
    space_codes, _ = ragged.factorize(batch["space"])
    order = space_codes.argsort(kind="stable")
    for start, stop in pairwise(ragged.counts_to_offsets(np.bincount(space_codes))):
        space_rows = batch.take(order[start:stop])
        yield space_rows, Vectors.of(space_rows["vector"])


def run_local_joins(
    batches: Iterator[pa.RecordBatch], config: NNDescentConfig
) -> Iterator[pa.RecordBatch]:
    """Compare all candidate pairs in each ``meeting`` group and propose new ``neighbour`` edges.

    Input must be sorted by ``meeting``. Each row carries its ``known`` neighbours, the similarity
    ``floor`` a new neighbour must exceed, and a ``crowded`` flag. Crowded vectors get no proposals.
    Instead they get a `TIED` edge to the smallest id in their connected component, so a group of
    duplicates yields few rows.
    """
    for batch in _align_batches_to_groups(batches):
        for candidates, vectors in group_by_space(batch):
            starts = np.flatnonzero(
                ragged.run_start_mask(candidates["meeting"].to_numpy())
            )
            sizes = np.diff(starts, append=len(candidates))
            for size in np.unique(sizes[sizes > 1]):
                row_indices = starts[sizes == size, None] + np.arange(size)
                yield from _compare_candidates(
                    candidates, vectors.take(row_indices), row_indices, config
                )


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no ``meeting`` group spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()[0]
        last_group_start = np.flatnonzero(
            ragged.run_start_mask(rows["meeting"].to_numpy())
        )[-1]
        pending = [rows[last_group_start:]]
        yield rows[:last_group_start]
    yield from pending


def _compare_candidates(
    candidates: pa.RecordBatch,
    vectors: Vectors,
    row_indices: np.ndarray,
    config: NNDescentConfig,
) -> Iterator[pa.RecordBatch]:
    """Run the local joins of equal-sized groups at once. ``row_indices`` has one row per group."""
    columns = candidates.select(["vec_id", "floor", "crowded"]).columns
    ids, floors, was_crowded = (np.asarray(column)[row_indices] for column in columns)
    size = row_indices.shape[1]
    cosines = vectors.cosines(vectors)
    cosines[:, np.eye(size, dtype=bool)] = -np.inf
    adjacency = cosines >= config.threshold
    is_crowded = was_crowded | (adjacency.sum(axis=2) >= config.crowd_links)

    kth = max(size - config.neighbours, 0)
    is_top_k = cosines >= np.partition(cosines, kth, axis=2)[:, :, kth, None]
    is_proposed = (adjacency | is_top_k & (cosines > floors[:, :, None])) & ~is_crowded[
        :, :, None
    ]
    group, src, dst = np.nonzero(is_proposed)
    proposals = _build_edge_batch(
        ids[group, src], ids[group, dst], cosines[is_proposed]
    )
    known_neighbours = candidates["known"].take(row_indices.ravel())
    yield proposals.filter(
        ~_is_in_row_list(group * size + src, ids[group, dst], known_neighbours)
    )

    if is_crowded.any():
        roots = _label_connected_components(
            ids, adjacency & is_crowded[:, :, None] & is_crowded[:, None, :]
        )
        needs_root_edge = is_crowded & (~was_crowded | (roots != ids))
        yield _build_edge_batch(
            ids[needs_root_edge],
            roots[needs_root_edge],
            np.full(needs_root_edge.sum(), TIED),
        )


def _is_in_row_list(
    row_indices: np.ndarray, ids: np.ndarray, lists: pa.Array
) -> np.ndarray:
    """Return whether each id appears in the list at its row index."""
    codes, _ = ragged.factorize(np.concatenate([ids, lists.flatten().to_numpy()]))
    parent_rows = np.concatenate(
        [row_indices, ragged.parent_indices(lists.value_lengths().to_numpy())]
    )
    return np.isin(*np.split(parent_rows << 32 | codes, [len(ids)]), assume_unique=True)


def _label_connected_components(
    labels: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    while True:
        min_labels = np.where(adjacency, labels[:, None, :], labels[:, :, None]).min(
            axis=2
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels


def _build_edge_batch(
    ids: np.ndarray, neighbours: np.ndarray, cosines: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"vec_id": ids, "neighbour": neighbours, "cosine": cosines})
