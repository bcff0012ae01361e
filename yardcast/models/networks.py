"""Forecaster architectures: a feature branch and a tile branch merged into a softmax head."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from yardcast.functions.distributions import NUM_BINS
from yardcast.models.batches import PlayBatch
from yardcast.models.layers import (
    Dense,
    MaxPool,
    Patches,
    Step,
    ForwardTrace,
    Weights,
    run,
    slide_window,
    with_variants,
)
from yardcast.operators.examples import POOL_BLOCK_SIZE, POOLED_SHAPE
from yardcast.operators.features import FEATURES_SCHEMA
from yardcast.operators.tiles import NUM_CHANNELS, MODEL_GRID

# Two frozen linear layers exist only during training, before ``feat1`` and after ``head``.
# The first scales each feature independently, so its kernel is diagonal.
INPUT_SCALING = "scaling"
OUTPUT_CURVES = "curves"

_LENGTH, _WIDTH = MODEL_GRID.shape


class EncodedBatch(NamedTuple):
    """A batch preprocessed for one architecture, reusable by all models of that architecture."""

    features: np.ndarray
    tile: np.ndarray
    tile_steps: Sequence[Step]


class Network(ABC):
    """Base class for the network architectures."""

    # Input and output dimensions of every saved layer.
    shapes: Mapping[str, tuple[int, int]]
    feature_layers: tuple[str, ...]
    first_tile_layer: str
    mix_layers: tuple[str, ...]
    # Number of head outputs during training: one per bin, or one per basis curve.
    head_outputs: int
    # Number of plays processed at once, sized so that their activations fit the CPU cache.
    chunk_plays: int

    def feature_input(self, batch: PlayBatch) -> np.ndarray:
        """Return the input to the first feature layer."""
        return batch.features

    @abstractmethod
    def tile_branch(self, batch: PlayBatch) -> tuple[np.ndarray, Sequence[Step]]:
        """Return the tile branch's input and the steps that reduce it to one row per play."""

    def blanked_tile_branch(
        self, batch: PlayBatch
    ) -> tuple[np.ndarray, Sequence[Step]]:
        """Return `tile_branch` for the original plays, then with each channel zeroed in turn."""
        keep_mask = (
            batch.tile_index % NUM_CHANNELS != np.arange(-1, NUM_CHANNELS)[:, None]
        )
        sizes = np.tile(np.diff(batch.tile_starts), len(keep_mask))
        variants = PlayBatch(
            np.tile(batch.features, (len(keep_mask), 1)),
            np.append(0, sizes.cumsum()),
            np.tile(batch.tile_index, len(keep_mask)),
            (batch.tile_values * keep_mask).ravel(),
            None,
        )
        return self.tile_branch(variants)

    def encode(self, batch: PlayBatch) -> EncodedBatch:
        """Run the preprocessing that does not depend on the weights."""
        return EncodedBatch(self.feature_input(batch), *self.tile_branch(batch))

    def encoder(self, batch: PlayBatch) -> Callable[[slice], EncodedBatch]:
        """Return a function that encodes any contiguous slice of the batch's plays."""
        return lambda play_slice: self.encode(
            batch.between(play_slice.start, play_slice.stop)
        )

    def forecast(self, encoded: EncodedBatch, weights: Weights) -> np.ndarray:
        """Predict a PMF for each play."""
        tile = run(encoded.tile_steps, encoded.tile, weights)
        *_, mix = self._run(EncodedBatch(encoded.features, tile, []), weights)
        return _compute_pmfs(mix.output, weights)

    def gradients(self, batch: PlayBatch, weights: Weights) -> Weights:
        """Compute the gradients of the batch's summed cross-entropy loss."""
        return self.encoded_gradients(self.encode(batch), batch.labels, weights)

    def encoded_gradients(
        self, encoded: EncodedBatch, labels: np.ndarray, weights: Weights
    ) -> Weights:
        """Compute `gradients` for an already encoded batch. Frozen layers are excluded."""
        features, tile, mix = self._run(encoded, weights)
        grad = _compute_pmfs(mix.output, weights)
        grad[np.arange(len(labels)), labels] -= 1
        if OUTPUT_CURVES in weights:
            grad = grad @ weights[OUTPUT_CURVES][0].T
        gradients, grad = mix.backward(grad)
        grad = grad @ weights["mix1"][0].T
        feature_dim = features.output.shape[1]
        for branch, branch_grad in (
            (features, grad[:, :feature_dim]),
            (tile, grad[:, feature_dim:]),
        ):
            gradients |= branch.backward(branch_grad)[0]
        return gradients

    def _run(
        self, encoded: EncodedBatch, weights: Weights
    ) -> tuple[ForwardTrace, ForwardTrace, ForwardTrace]:
        feature_steps = [Dense(name) for name in self.feature_layers]
        mix_steps = [*map(Dense, self.mix_layers), Dense("head", relu=False)]
        inputs = encoded.features
        if INPUT_SCALING in weights:
            scale, shift = weights[INPUT_SCALING]
            inputs = inputs * scale.diagonal() + shift
        features = ForwardTrace(
            feature_steps, inputs.astype(encoded.tile.dtype, copy=False), weights
        )
        tile = ForwardTrace(encoded.tile_steps, encoded.tile, weights)
        return (
            features,
            tile,
            ForwardTrace(mix_steps, np.hstack([features.output, tile.output]), weights),
        )


class ConvolutionalNetwork(Network):
    """Processes the full tile with three blocks of two 3 x 3 convolutions and a 2 x 2 max pool."""

    shapes = {
        "conv1": (3 * 3 * NUM_CHANNELS, 16),
        "conv2": (3 * 3 * 16, 16),
        "conv3": (3 * 3 * 16, 32),
        "conv4": (3 * 3 * 32, 32),
        "conv5": (3 * 3 * 32, 64),
        "conv6": (3 * 3 * 64, 64),
        "feat1": (len(FEATURES_SCHEMA), 32),
        "feat2": (32, 32),
        "mix1": (32 + 64, 64),
        "mix2": (64, 64),
        "head": (64, NUM_BINS),
    }
    feature_layers = ("feat1", "feat2")
    first_tile_layer = "conv1"
    mix_layers = ("mix1", "mix2")
    head_outputs = NUM_BINS
    chunk_plays = 16

    _BLOCKS = (("conv1", "conv2"), ("conv3", "conv4"), ("conv5", "conv6"))
    # Each pool drops an odd last row and column, so cells from this index on never affect the output.
    _VISIBLE = 36

    def tile_branch(self, batch: PlayBatch) -> tuple[np.ndarray, Sequence[Step]]:
        pixels, steps = self._pixels_and_steps(batch)
        # The first step needs no weights, so all models can share its result.
        return steps[0].forward(pixels, {}), steps[1:]

    def blanked_tile_branch(
        self, batch: PlayBatch
    ) -> tuple[np.ndarray, Sequence[Step]]:
        pixels, steps = self._pixels_and_steps(batch)
        row, channel = np.nonzero(pixels)
        masked_pixels = pixels[row] * (np.arange(NUM_CHANNELS) != channel[:, None])
        rows = np.tile(np.arange(len(pixels)), (NUM_CHANNELS, 1))
        rows[channel, row] = len(pixels) + np.arange(len(masked_pixels))
        return np.vstack([pixels, masked_pixels]), with_variants(steps, rows)

    def _pixels_and_steps(self, batch: PlayBatch) -> tuple[np.ndarray, list[Step]]:
        cell, channel = np.divmod(batch.tile_index, NUM_CHANNELS)
        occupied, row = np.unique(
            batch.tile_play * _LENGTH * _WIDTH + cell, return_inverse=True
        )
        pixels = np.zeros(
            (1 + len(occupied), NUM_CHANNELS), dtype=batch.tile_values.dtype
        )
        pixels[1 + row, channel] = batch.tile_values
        index_map = np.zeros((batch.plays, _LENGTH, _WIDTH), dtype=np.int32)
        index_map.flat[occupied] = np.arange(1, len(pixels))
        index_map = index_map[:, : self._VISIBLE, : self._VISIBLE]

        steps: list[Step] = []
        for block in self._BLOCKS:
            for name in block:
                windows, index_map = slide_window(index_map, size=3, stride=1)
                steps += [Patches(windows), Dense(name)]
            windows, index_map = slide_window(index_map, size=2, stride=2)
            steps.append(MaxPool(windows))
        return pixels, [*steps, Patches(index_map.reshape(batch.plays, -1))]


def _compute_pooled_indices() -> np.ndarray:
    """Map each tile index to its pooled tile index, or to one past the end for partial blocks."""
    ix, iy, channel = np.indices((_LENGTH, _WIDTH, NUM_CHANNELS), np.int16).reshape(
        3, -1
    )
    block_x = ix // POOL_BLOCK_SIZE
    block_y = iy // POOL_BLOCK_SIZE
    length, width = POOLED_SHAPE
    indices = (block_x * width + block_y) * NUM_CHANNELS + channel
    return np.where((block_x < length) & (block_y < width), indices, POOLED_SHAPE.size)


class PooledNetwork(Network):
    """Max-pools the tile into coarse blocks, at a small fraction of the cost of convolutions."""

    shapes = {
        "feat1": (len(FEATURES_SCHEMA), 32),
        "tile1": (POOLED_SHAPE.size, 32),
        "mix1": (32 + 32, 32),
        "head": (32, NUM_BINS),
    }
    feature_layers = ("feat1",)
    first_tile_layer = "tile1"
    mix_layers = ("mix1",)
    head_outputs = 3
    chunk_plays = 256

    _PLACES = _compute_pooled_indices()

    def feature_input(self, batch: PlayBatch) -> np.ndarray:
        # Some features use 200 or -200 as a "none" sentinel, which would dominate on a linear scale.
        return np.arcsinh(batch.features)

    def tile_branch(self, batch: PlayBatch) -> tuple[np.ndarray, Sequence[Step]]:
        # An extra slot at the end of each row collects the cells of partial blocks and is dropped.
        row_size = POOLED_SHAPE.size + 1
        pooled = np.zeros(batch.plays * row_size, batch.tile_values.dtype)
        indices = batch.tile_play * row_size + self._PLACES.take(batch.tile_index)
        np.maximum.at(pooled, indices, batch.tile_values)
        return pooled.reshape(-1, row_size)[:, :-1], [Dense("tile1")]

    def encoder(self, batch: PlayBatch) -> Callable[[slice], EncodedBatch]:
        # Each play is one short row, so encoding them all at once is cheaper.
        features, tile, steps = self.encode(batch)
        return lambda play_slice: EncodedBatch(
            features[play_slice], tile[play_slice], steps
        )


CONVOLUTIONAL = ConvolutionalNetwork()
POOLED = PooledNetwork()


class Model(NamedTuple):
    """A forecaster ready for inference. If ``half`` is set, it takes inputs as 16-bit floats."""

    name: str
    network: Network
    weights: Weights
    half: bool = False


def _compute_pmfs(head_output: np.ndarray, weights: Weights) -> np.ndarray:
    """Apply the frozen output curves, if present, and then softmax to the head's output."""
    has_curves = OUTPUT_CURVES in weights
    scores = (
        Dense(OUTPUT_CURVES, relu=False).forward(head_output, weights)
        if has_curves
        else head_output.copy()
    )
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores
