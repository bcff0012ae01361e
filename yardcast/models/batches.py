"""A batch of plays inside a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from yardcast.functions.arrays import to_matrix
from yardcast.operators.features import FEATURES_SCHEMA


class PlayBatch(NamedTuple):
    """The feature matrix and the packed tiles of some plays, with labels if they have any."""

    features: np.ndarray
    tile_starts: np.ndarray
    tile_index: np.ndarray
    tile_values: np.ndarray
    labels: np.ndarray | None

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch, dtype: type) -> PlayBatch:
        """Take the model inputs, and ``label_bin`` if it is there."""
        features = to_matrix(batch["features"], len(FEATURES_SCHEMA))
        values = batch["tile_values"].flatten().to_numpy()
        starts = batch["tile_index"].offsets.to_numpy()
        return cls(
            features.astype(dtype),
            starts - starts[0],
            batch["tile_index"].flatten().to_numpy(),
            values.astype(dtype),
            (
                batch["label_bin"].to_numpy()
                if "label_bin" in batch.schema.names
                else None
            ),
        )

    @property
    def plays(self) -> int:
        """The number of plays."""
        return len(self.features)

    @property
    def tile_play(self) -> np.ndarray:
        """For each tile value, the number of its play within the batch."""
        return np.repeat(np.arange(self.plays), np.diff(self.tile_starts))

    def split(self, size: int) -> list[PlayBatch]:
        """Consecutive batches of at most so many plays."""
        return [
            self.between(start, start + size) for start in range(0, self.plays, size)
        ]

    def between(self, start: int, stop: int) -> PlayBatch:
        """The plays from one number up to another, or to the end if that comes first."""
        starts = self.tile_starts[start : stop + 1]
        cells = slice(starts[0], starts[-1])
        return PlayBatch(
            self.features[start:stop],
            starts - starts[0],
            self.tile_index[cells],
            self.tile_values[cells],
            None if self.labels is None else self.labels[start:stop],
        )
