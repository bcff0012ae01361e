"""Helpers for processing fixed-length array columns as NumPy matrices in Arrow tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from yardcast.functions.distributions import NUM_BINS


def to_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Convert a list column without nulls to a matrix with one row per list."""
    return column.flatten().to_numpy().reshape(-1, width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy array to a list column, nested once for each axis after the first.

    Any innermost list that contains a NaN becomes null.
    """
    column = pa.array(matrix.ravel())
    null_mask = pa.array(np.isnan(matrix).any(axis=-1).ravel())
    for width in reversed(matrix.shape[1:]):
        offsets = np.arange(0, len(column) + 1, width, dtype=np.int32)
        column = pa.ListArray.from_arrays(offsets, column, mask=null_mask)
        null_mask = None
    return column


def capped_cumsum(pmfs: np.ndarray) -> np.ndarray:
    """Return the CDF of each PMF, capped at 1 and not renormalised."""
    return np.minimum(pmfs.cumsum(axis=-1, dtype=np.float64), 1.0)


def cdf_errors(pmfs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the forecast CDF minus the true CDF per bin. A row's mean square is its CRPS."""
    return capped_cumsum(pmfs) - (np.arange(NUM_BINS) >= labels[..., None])


def pmf_to_cdf(pmf: Column | str) -> Column:
    """Return the cumulative sum of a valid PMF, capped at 1.

    This is an Arrow UDF because Spark has no cumulative sum over an array, and building one from
    ``aggregate`` copies the partial result at every element.
    """

    @F.arrow_udf("array<double>")
    def running_sum(pmfs: pa.Array) -> pa.Array:
        return from_matrix(capped_cumsum(to_matrix(pmfs, NUM_BINS)))

    return running_sum(pmf)
