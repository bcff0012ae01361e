"""Compressed sparse row (CSR) matrices and their product by Gustavson's algorithm (1978)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from yardcast.llm import ragged

# Approximate number of multiplications per block of rows in a matrix product.
BLOCK_WORK = 2**16


class SparseEntries(NamedTuple):
    """Matrix entries in coordinate (COO) format, sorted by row and column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class CsrMatrix(NamedTuple):
    """A binary CSR matrix. Row r has its ones in ``columns[offsets[r]:offsets[r + 1]]``."""

    offsets: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, run_lengths: np.ndarray) -> CsrMatrix:
        """Build a matrix in which row r has ones in the next ``run_lengths[r]`` columns."""
        offsets = ragged.counts_to_offsets(run_lengths)
        return cls(offsets, np.arange(offsets[-1]), offsets[-1])

    @classmethod
    def of_choices(cls, columns: np.ndarray, width: int) -> CsrMatrix:
        """Build a one-hot matrix in which row r has its one in ``columns[r]``."""
        return cls(np.arange(len(columns) + 1), columns, width)

    @property
    def row_sizes(self) -> np.ndarray:
        """The number of ones in each row."""
        return np.diff(self.offsets)

    @property
    def column_sizes(self) -> np.ndarray:
        """The number of ones in each column."""
        return np.bincount(self.columns, minlength=self.width)

    def transposed(self) -> CsrMatrix:
        """Return the transpose of this matrix."""
        rows = ragged.parent_indices(self.row_sizes).take(
            self.columns.argsort(kind="stable")
        )
        return CsrMatrix(
            ragged.counts_to_offsets(self.column_sizes), rows, len(self.offsets) - 1
        )

    def times(
        self, other: CsrMatrix, ops_per_block: int = BLOCK_WORK
    ) -> Iterator[SparseEntries]:
        """Yield the nonzero entries of the matrix product, one block of rows at a time.

        Row r of the product is the sum of the rows of ``other`` selected by row r of this matrix.
        """
        ops_per_entry = other.row_sizes.take(self.columns)
        cumulative_ops = ragged.counts_to_offsets(ops_per_entry).take(self.offsets)
        block_starts = np.flatnonzero(
            ragged.run_start_mask(cumulative_ops[:-1] // ops_per_block)
        )
        for start, stop in pairwise([*block_starts, len(self.offsets) - 1]):
            block_entries = slice(self.offsets[start], self.offsets[stop])
            sizes = ops_per_entry[block_entries]
            shifts = (
                other.offsets.take(self.columns[block_entries])
                - ragged.counts_to_offsets(sizes)[:-1]
            )
            gather_indices = shifts.repeat(sizes)
            gather_indices += np.arange(len(gather_indices))
            ops_per_row = np.diff(cumulative_ops[start : stop + 1])
            yield _sum_rows(other.columns.take(gather_indices), ops_per_row, start)


def _sum_rows(
    columns: np.ndarray, ops_per_row: np.ndarray, first_row: int
) -> SparseEntries:
    """Scatter each row's column indices into a dense accumulator and gather the nonzero counts.

    Each accumulator spans only its row's column range, so all those of a block fit in one array.
    """
    rows = np.flatnonzero(ops_per_row)
    starts = ragged.counts_to_offsets(ops_per_row)[rows]
    min_columns = np.minimum.reduceat(columns, starts)
    spans = np.maximum.reduceat(columns, starts) - min_columns + 1
    shifts = ragged.counts_to_offsets(spans)[:-1] - min_columns
    accumulators = np.bincount(columns + shifts.repeat(ops_per_row[rows]))
    nonzero = np.flatnonzero(accumulators)
    row_indices = ragged.parent_indices(spans).take(nonzero)
    return SparseEntries(
        first_row + rows[row_indices],
        nonzero - shifts[row_indices],
        accumulators[nonzero],
    )
