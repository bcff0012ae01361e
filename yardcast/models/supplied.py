"""Batch inference with a user-supplied model, such as a Keras, PyTorch or ONNX network.

A model is supplied as a *loader*: a zero-argument function that returns a *predictor*. The
predictor takes the features of n plays as an n x 44 array and their tiles as an n x 41 x 41 x 8
array, and returns n x 199 probabilities. This follows the convention of PySpark's
``predict_batch_udf``, so the same loader works with both. Here, however, tiles stay sparse until
they reach the task, at a hundredth of their dense size.
"""

import pkgutil
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yardcast.functions.arrays import from_matrix
from yardcast.functions.distributions import NUM_BINS, MAX_GAIN
from yardcast.models.batches import PlayBatch
from yardcast.operators.examples import INPUT_COLUMNS
from yardcast.operators.tasks import map_batches, broadcast_by_value
from yardcast.operators.tiles import NUM_CHANNELS, MODEL_GRID

Predictor = Callable[[np.ndarray, np.ndarray], Any]
PredictorLoader = Callable[[], Predictor]

# At this batch size, the dense tiles take 14 MB.
PLAYS_PER_BATCH = 128


def forecast_with_predictor(
    plays: DataFrame, loader: PredictorLoader | str, batch_size: int = PLAYS_PER_BATCH
) -> DataFrame:
    """Replace each play's model inputs with the predictor's unmodified output, as ``pmf``.

    ``loader`` may also be a ``package.module:function`` string. It runs once per Python worker
    and never on the driver. Inputs are passed as doubles, at most ``batch_size`` plays at a time.
    A prediction that is not 199 numbers between 0 and 1 fails the job with an error that lists
    the play's other columns.
    """
    if batch_size < 1:
        raise ValueError("a batch needs at least one play")
    loader = pkgutil.resolve_name(loader) if isinstance(loader, str) else loader
    broadcast_model = broadcast_by_value(plays.sparkSession, _LazyPredictor(loader))
    passthrough_schema = {
        name: dtype for name, dtype in plays.dtypes if name not in INPUT_COLUMNS
    }

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                chunk = batch.slice(start, batch_size)
                inputs = PlayBatch.from_arrow(chunk, np.float64)
                keys = chunk.select(list(passthrough_schema))
                predictions = broadcast_model.value.predictor(
                    inputs.features, _to_dense_tiles(inputs)
                )
                yield keys.append_column(
                    "pmf", from_matrix(_validate_predictions(predictions, keys))
                )

    return map_batches(
        plays, predict_batches, {**passthrough_schema, "pmf": "array<double>"}
    )


def harmonic_probe() -> Predictor:
    """Return a synthetic predictor. This example loader needs no files and suits smoke tests.

    Each input perturbs a fixed peak at three yards with a cosine of its own frequency, so the
    predictions change if a single feature or tile value is missing or misplaced.
    """
    bins = np.arange(NUM_BINS)
    base_logits = -np.abs(bins - (MAX_GAIN + 3)) / 3

    def predict(features: np.ndarray, tiles: np.ndarray) -> np.ndarray:
        logits = np.tile(base_logits, (len(features), 1))
        for play_logits, inputs in zip(
            logits, np.hstack([features, tiles.reshape(len(tiles), -1)])
        ):
            nonzero_indices = np.flatnonzero(inputs)
            harmonics = np.cos(np.outer(nonzero_indices, bins + 1))
            play_logits += (np.tanh(inputs[nonzero_indices, None]) * harmonics).sum(
                axis=0
            ) / 10
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    return predict


class _LazyPredictor:
    """Loads a model on first use. Workers cache broadcasts, so the model stays loaded."""

    def __init__(self, loader: PredictorLoader):
        self._loader, self._predictor = loader, None

    @property
    def predictor(self) -> Predictor:
        if self._predictor is None:
            self._predictor = self._loader()
        return self._predictor


def _to_dense_tiles(batch: PlayBatch) -> np.ndarray:
    tiles = np.zeros((batch.plays, MODEL_GRID.shape.size))
    tiles[batch.tile_play, batch.tile_index] = batch.tile_values
    return tiles.reshape(-1, *MODEL_GRID.shape, NUM_CHANNELS)


def _validate_predictions(predictions: Any, keys: pa.RecordBatch) -> np.ndarray:
    """Check that there is one valid prediction per play, and return them as a matrix."""
    rows = list(predictions) if np.iterable(predictions) else []
    if len(rows) != len(keys):
        detail = f"{len(rows)} answers for the {len(keys)} plays from {_format_play_key(keys, 0)} on"
        raise ValueError(f"the predictor gave {detail}")
    for index, prediction in enumerate(rows):
        if not _is_pmf(prediction):
            detail = f"is not {NUM_BINS} numbers from 0 to 1"
            raise ValueError(
                f"the predictor's answer for {_format_play_key(keys, index)} {detail}"
            )
    return np.array(rows, dtype=np.float64)


def _is_pmf(prediction: Any) -> bool:
    try:
        pmf = np.asarray(prediction)
    except ValueError:
        return False
    return (
        pmf.shape == (NUM_BINS,)
        and pmf.dtype.kind in "fiu"
        and ((pmf >= 0) & (pmf <= 1)).all()
    )


def _format_play_key(keys: pa.RecordBatch, index: int) -> str:
    return ", ".join(f"{name} {keys[name][index]}" for name in keys.column_names)
