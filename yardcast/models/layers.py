"""The three building blocks of the networks: dense layers, patch extraction and max pooling.

Tiles are mostly empty and stay sparse through the convolutions. A batch of images is stored as a
matrix with one row of channels per pixel influenced by a player, plus row 0 for the background
shared by all other pixels. An *index map* gives each pixel's row index.

ReLU often leaves a channel at zero in every pixel of a batch. Such an *inactive* channel adds
nothing to the next layer and propagates no gradient, so it is pruned from the matrix products.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Maps each layer name to its kernel (an inputs x outputs matrix) and bias.
Weights = dict[str, tuple[np.ndarray, np.ndarray]]

# Number of patch values that `run` materializes at once, sized to fit the CPU cache.
_PATCH_VALUES = 2**15
# Minimum number of windows that justifies a separate matrix multiplication.
_MIN_CROP_WINDOWS = 32
# Below this pixel count, pruning inactive channels costs more than it saves.
_FEW_PIXELS = 512
# Sampling every nth pixel is often enough to show that all channels are active.
_PROBE_SIZE = 16
# Channels are retained in multiples of this number to fill the SIMD registers.
_CHANNEL_GROUP_SIZE = 4

# Winograd kernel transform along one axis, used by `_winograd_conv_max_pool`.
_KERNEL_TRANSFORM = np.float32(
    [[1, 0, 0], [0.5, 0.5, 0.5], [0.5, -0.5, 0.5], [0, 0, 1]]
)
# Index of each pixel of a 4 x 4 Winograd tile among the 36 positions of its four windows.
_WINOGRAD_TILE_INDICES = np.add.outer([0, 3, 6, 24], [0, 1, 2, 11]).ravel()
# With fewer input channels than this, the transforms cost more than they save.
_WINOGRAD_MIN_CHANNELS = 32


@dataclass(frozen=True)
class Dense:
    """Computes ``x @ kernel + bias``, followed by ReLU by default."""

    name: str
    relu: bool = True

    def forward(self, x: np.ndarray, weights: Weights) -> np.ndarray:
        kernel, bias = weights[self.name]
        out = x @ kernel
        out += bias
        return self._activate(out)

    def convolve(
        self,
        x: np.ndarray,
        patches: Patches,
        weights: Weights,
        pool: MaxPool | None = None,
    ) -> np.ndarray:
        """Apply `forward` to the patches, materializing only one block of them at a time.

        If given, ``pool`` is applied before ReLU so that the activation runs on fewer pixels.
        """
        (kernel, bias), (num_windows, size) = weights[self.name], patches.windows.shape
        position_kernels = np.asarray(kernel, np.result_type(x, kernel)).reshape(
            size, -1, len(bias)
        )
        if (
            pool
            and (size, pool.windows.shape[1]) == (9, 4)
            and x.shape[1] >= _WINOGRAD_MIN_CHANNELS
        ):
            tile_rows = patches.windows.take(pool.windows, axis=0).reshape(
                len(pool.windows), -1
            )
            return self._activate(
                _winograd_conv_max_pool(
                    x, tile_rows.T[_WINOGRAD_TILE_INDICES], position_kernels
                )
                + bias
            )
        out = remaining = np.empty((num_windows, len(bias)), position_kernels.dtype)
        background = x[0] @ position_kernels
        for mask, windows in patches.crops or [
            Crop(np.ones(size, bool), patches.windows)
        ]:
            crop_out = remaining[: len(windows)]
            remaining = remaining[len(windows) :]
            crop_kernel = position_kernels[mask].reshape(-1, len(bias))
            block_size = _PATCH_VALUES // len(crop_kernel)
            for start in range(0, len(windows), block_size):
                patch_matrix = _gather_pixels(
                    x, windows[start : start + block_size]
                ).reshape(-1, len(crop_kernel))
                np.matmul(
                    patch_matrix, crop_kernel, out=crop_out[start : start + block_size]
                )
            crop_out += bias + ~mask @ background
        return self._activate(pool.forward(out, weights) if pool else out)

    def _activate(self, out: np.ndarray) -> np.ndarray:
        return np.maximum(out, 0, out=out) if self.relu else out


class Crop(NamedTuple):
    """Windows that are background outside the ``places`` mask, with their row indices inside it."""

    places: np.ndarray
    windows: np.ndarray


@dataclass(frozen=True)
class Patches:
    """Flattens each window into one row (im2col), so that a `Dense` step acts as a convolution."""

    windows: np.ndarray
    # The same windows in the same order, grouped into crops. Populated by `cropped`.
    crops: Sequence[Crop] = ()

    def forward(self, x: np.ndarray, weights: Weights) -> np.ndarray:
        return _gather_pixels(x, self.windows).reshape(len(self.windows), -1)

    def backward(self, x: np.ndarray, out: np.ndarray, grad: np.ndarray) -> np.ndarray:
        position_grads = grad.reshape(*self.windows.shape, -1).swapaxes(0, 1)
        return _accumulate_input_gradients(
            map(np.copy, position_grads), self.windows, x
        )

    def backward_through(
        self, x: np.ndarray, kernel: np.ndarray, grad: np.ndarray
    ) -> np.ndarray:
        """Compute `backward` of ``grad @ kernel.T`` per window position, to fit the CPU cache."""
        position_kernels = kernel.reshape(self.windows.shape[1], x.shape[1], -1)
        return _accumulate_input_gradients(
            (grad @ subkernel.T for subkernel in position_kernels), self.windows, x
        )


@dataclass(frozen=True)
class MaxPool:
    """Takes the maximum of each channel in each window."""

    windows: np.ndarray

    def forward(self, x: np.ndarray, weights: Weights) -> np.ndarray:
        first, *others = self.windows.T
        out = _gather_pixels(x, first)
        for rows in others:
            np.maximum(out, _gather_pixels(x, rows), out=out)
        return out

    def backward(self, x: np.ndarray, out: np.ndarray, grad: np.ndarray) -> np.ndarray:
        max_mask = (x.take(self.windows.T, axis=0) == out).astype(grad.dtype)
        return _accumulate_input_gradients(
            max_mask * (grad / max_mask.sum(axis=0)), self.windows, x
        )


Step = Dense | Patches | MaxPool


def slide_window(
    index_map: np.ndarray, size: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Slide an unpadded square window over an index map of shape (plays, length, width).

    Returns the input row indices of each window and the output index map. Window 0 is all
    background; every other window contains at least one non-background pixel.
    """
    _, length, width = index_map.shape
    offsets = [dx * width + dy for dx in range(size) for dy in range(size)]
    # Shifting the map as one flat array is several times faster than shifting it row by row.
    flat = index_map.ravel()
    occupied = flat != 0
    corner_mask = np.zeros(index_map.size, dtype=bool)
    for offset in offsets:
        corner_mask[: index_map.size - offset] |= occupied[offset:]
    valid_corners = np.s_[:, : length - size + 1 : stride, : width - size + 1 : stride]
    output_mask = corner_mask.reshape(index_map.shape)[valid_corners].copy()
    corner_mask[:] = False
    corner_mask.reshape(index_map.shape)[valid_corners] = output_mask
    corners = np.flatnonzero(corner_mask)
    windows = np.zeros((1 + len(corners), size * size), dtype=np.intp)
    for position, offset in enumerate(offsets):
        windows[1:, position] = flat[offset:].take(corners)
    output_map = np.zeros(output_mask.shape, dtype=index_map.dtype)
    output_map[output_mask] = np.arange(1, len(windows))
    return windows, output_map


def with_variants(steps: Sequence[Step], rows: np.ndarray) -> list[Step]:
    """Return steps that compute the output for the original images, followed by each variant.

    ``rows[variant, i]`` is the input row that replaces original row ``i`` in that variant.
    A window is recomputed only if it contains a replaced row.
    """
    result: list[Step] = []
    for step in steps:
        if not isinstance(step, Dense):
            replaced = rows != np.arange(rows.shape[1])
            num_windows = len(step.windows)
            window, variant = np.nonzero(
                replaced.T.copy().take(step.windows.T, axis=0).any(axis=0)
            )
            variant_windows = rows.take(
                step.windows.take(window, axis=0) + rows.shape[1] * variant[:, None]
            )
            rows = np.tile(np.arange(num_windows), (len(rows), 1))
            rows[variant, window] = num_windows + np.arange(len(variant_windows))
            step = type(step)(np.vstack([step.windows, variant_windows]))
        result.append(step)
    return [*result, Patches(np.append(np.arange(rows.shape[1]), rows)[:, None])]


def cropped(steps: Sequence[Step]) -> list[Step]:
    """Return equivalent steps that let `run` skip redundant background multiplications.

    Windows are grouped by which positions hold background, and each group shares one background
    contribution. The sorting cost pays off when several models reuse the same steps.
    """
    result, new_indices = [], None
    for step, next_step in zip(steps, [*steps[1:], None]):
        if new_indices is not None and not isinstance(step, Dense):
            step = type(step)(new_indices.take(step.windows))
            new_indices = None
        if isinstance(step, Patches) and isinstance(next_step, Dense):
            step, new_indices = _group_windows_by_crop(step.windows)
        result.append(step)
    return result if new_indices is None else [*result, Patches(new_indices[:, None])]


def run(steps: Sequence[Step], x: np.ndarray, weights: Weights) -> np.ndarray:
    """Run a forward pass without storing the activations that `ForwardTrace` keeps."""
    pending = list(steps)
    pruner = _ChannelPruner(weights)
    while pending:
        step = pending.pop(0)
        if isinstance(step, Patches) and pending and isinstance(pending[0], Dense):
            patches, step = step, pending.pop(0)
            pool = (
                pending.pop(0) if pending and isinstance(pending[0], MaxPool) else None
            )
            x = step.convolve(x, patches, pruner.weights_for(step), pool)
        else:
            x = step.forward(x, pruner.weights_for(step))
        x = pruner.narrow(step, x, pending)
    return x


class ForwardTrace:
    """A forward pass that stores activations for backpropagation. Must start with a `Dense`."""

    def __init__(self, steps: Sequence[Step], x: np.ndarray, weights: Weights):
        self._steps = steps
        self._weights = weights
        self._values = [x]
        self._channels = _ChannelPruner(weights)
        for next_index, step in enumerate(steps, 1):
            out = step.forward(self.output, self._channels.weights_for(step))
            self._values.append(self._channels.narrow(step, out, steps[next_index:]))

    @property
    def output(self) -> np.ndarray:
        """The output of the last step."""
        return self._values[-1]

    def backward(self, grad: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the weights and first pre-activations, given the output's."""
        gradients = {}
        pending = list(zip(self._steps, self._values, self._values[1:]))
        while pending:
            step, x, out = pending.pop()
            if isinstance(step, MaxPool) and not grad.any():
                names = (
                    earlier_step.name
                    for earlier_step, *_ in pending
                    if isinstance(earlier_step, Dense)
                )
                zero_grads = {
                    name: tuple(map(np.zeros_like, self._weights[name]))
                    for name in names
                }
                return gradients | zero_grads, np.zeros_like(self._values[1])
            if not isinstance(step, Dense):
                grad = step.backward(x, out, grad)
                continue
            grad = grad * (out > 0) if step.relu else grad
            kernel = self._channels.kernel(step)
            gradients[step.name] = self._channels.widen(
                step, (grad.T @ x).T, grad.sum(axis=0)
            )
            if pending and isinstance(pending[-1][0], Patches):
                patches, pixels, _ = pending.pop()
                grad = patches.backward_through(pixels, kernel, grad)
            elif pending:
                grad = grad @ kernel.T
        return gradients, grad


class _ChannelPruner:
    """Prunes inactive channels during a forward pass and slices the weights to match."""

    def __init__(self, weights: Weights):
        self._weights = weights
        # Mask of the channels retained from the previous layer, or None if none were pruned.
        self._kept: np.ndarray | None = None
        # Masks of the retained rows and columns of each pruned kernel.
        self._rows: dict[str, np.ndarray] = {}
        self._columns: dict[str, np.ndarray] = {}

    def weights_for(self, step: Step) -> Weights:
        """Return the weights for the next step, restricted to the retained input channels."""
        if self._kept is None or not isinstance(step, Dense):
            return self._weights
        kernel, bias = self._weights[step.name]
        rows = np.tile(self._kept, len(kernel) // len(self._kept))
        self._rows[step.name], self._kept = rows, None
        return {step.name: (kernel[rows], bias)}

    def narrow(
        self, step: Step, out: np.ndarray, remaining_steps: Sequence[Step]
    ) -> np.ndarray:
        """Prune inactive channels from a step's output if it is an image fed to a later layer."""
        if len(out) < _FEW_PIXELS or not (isinstance(step, Dense) and step.relu):
            return out
        is_dense = [isinstance(other, Dense) for other in remaining_steps]
        if not any(is_dense) or is_dense[0]:
            return out
        # ReLU outputs are non-negative, so only an inactive channel sums to zero.
        ones = np.ones(len(out), out.dtype)
        if (ones[::_PROBE_SIZE] @ out[::_PROBE_SIZE]).all():
            return out
        keep_mask = ones @ out != 0
        padding = (
            -np.count_nonzero(keep_mask) % _CHANNEL_GROUP_SIZE
            if keep_mask.any()
            else _CHANNEL_GROUP_SIZE
        )
        keep_mask[np.flatnonzero(~keep_mask)[:padding]] = True
        if keep_mask.all():
            return out
        self._kept = self._columns[step.name] = keep_mask
        return out.compress(keep_mask, axis=1)

    def kernel(self, step: Dense) -> np.ndarray:
        """Return a layer's kernel, restricted to the retained input and output channels."""
        kernel = self._weights[step.name][0][self._rows.get(step.name, slice(None))]
        columns = self._columns.get(step.name)
        return kernel if columns is None else kernel.compress(columns, axis=1)

    def widen(
        self, step: Dense, kernel_grad: np.ndarray, bias_grad: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Zero-fill pruned kernel and bias gradients to the layer's full shape."""
        if (columns := self._columns.get(step.name)) is not None:
            kernel_grad = _restore_pruned_channels(kernel_grad.T, columns).T
            bias_grad = _restore_pruned_channels(bias_grad, columns)
        rows = self._rows.get(step.name)
        return (
            kernel_grad if rows is None else _restore_pruned_channels(kernel_grad, rows)
        ), bias_grad


def _winograd_conv_max_pool(
    x: np.ndarray, tile_rows: np.ndarray, position_kernels: np.ndarray
) -> np.ndarray:
    """Max-pool the four convolutions in each Winograd tile, using 16 products instead of 36.

    ``tile_rows`` has one column per tile, holding the row indices of its 4 x 4 pixels. Uses
    Winograd's F(2 x 2, 3 x 3) (Lavin and Gray, 2016), in which no sum includes a pixel outside
    its window.
    """
    (size, num_tiles), (_, in_channels, out_channels) = (
        tile_rows.shape,
        position_kernels.shape,
    )
    kernels = np.tensordot(
        np.kron(_KERNEL_TRANSFORM, _KERNEL_TRANSFORM), position_kernels, 1
    )
    out = np.empty((num_tiles, out_channels), position_kernels.dtype)
    block_size = _PATCH_VALUES // (size * in_channels)
    for start in range(0, num_tiles, block_size):
        pixels = _gather_pixels(x, tile_rows[:, start : start + block_size]).reshape(
            4, 4, -1
        )
        intermediate = np.empty_like(pixels)
        _winograd_input_transform(pixels, intermediate)
        for row, out_row in zip(intermediate, pixels):
            _winograd_input_transform(row, out_row)
        products = np.matmul(pixels.reshape(size, -1, in_channels), kernels).reshape(
            4, 4, -1, out_channels
        )
        upper, lower = (
            np.maximum(*_winograd_output_transform(row))
            for row in _winograd_output_transform(products)
        )
        np.maximum(upper, lower, out=out[start : start + block_size])
    return out


def _winograd_input_transform(pixels: np.ndarray, out: np.ndarray) -> None:
    first, second, third, fourth = pixels
    np.subtract(first, third, out=out[0])
    np.add(second, third, out=out[1])
    np.subtract(third, second, out=out[2])
    np.subtract(second, fourth, out=out[3])


def _winograd_output_transform(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine four products into the outputs of two adjacent windows. Overwrites ``products``."""
    first, second, third, fourth = products
    first += second
    first += third
    second -= third
    second -= fourth
    return first, second


def _group_windows_by_crop(windows: np.ndarray) -> tuple[Patches, np.ndarray]:
    """Group windows into crops and return each window's new index. Window 0 stays first."""
    bits = 1 << np.arange(windows.shape[1], dtype=np.uint16)
    patterns = (windows != 0) @ bits
    # Pattern 0 marks the windows that are left uncropped.
    patterns[np.bincount(patterns).take(patterns) < _MIN_CROP_WINDOWS] = 0
    order = patterns.argsort(kind="stable")
    counts = np.bincount(patterns)
    sorted_windows = windows.take(order, axis=0)
    new_indices = np.empty_like(order)
    crops = []
    new_indices[order] = np.arange(len(order))
    for pattern, group in zip(
        np.flatnonzero(counts), np.split(sorted_windows, counts[counts > 0].cumsum())
    ):
        mask = (bits & pattern != 0) | (pattern == 0)
        crops.append(Crop(mask, group.compress(mask, axis=1)))
    return Patches(sorted_windows, crops), new_indices


def _gather_pixels(x: np.ndarray, rows: np.ndarray) -> np.ndarray:
    # Indices are always in range; "clip" only avoids NumPy's slower bounds check.
    return x.take(rows, axis=0, mode="clip")


def _restore_pruned_channels(rows: np.ndarray, kept: np.ndarray) -> np.ndarray:
    restored = np.zeros((len(kept), *rows.shape[1:]), rows.dtype)
    restored[kept] = rows
    return restored


def _accumulate_input_gradients(
    position_grads: Iterable[np.ndarray], windows: np.ndarray, x: np.ndarray
) -> np.ndarray:
    """Sum the gradients at each window position into the rows of ``x`` that they came from.

    Uses a gather, which is much faster than a scatter-add. May overwrite ``position_grads``.
    """
    input_grad = np.zeros_like(x)
    background_grad = 0
    window_indices = np.arange(len(windows))
    # At any given window position, only the background row occurs more than once.
    for rows, grads in zip(windows.T.copy(), position_grads):
        background_grad += (rows == 0).astype(x.dtype) @ grads
        # Rows that no window contains at this position gather from a spare slot set to zero.
        grads, zero_index = (
            (np.vstack([grads, grads[0]]), len(rows)) if rows[0] else (grads, 0)
        )
        grads[zero_index] = 0
        gather_indices = np.full(len(x), zero_index)
        gather_indices[rows] = window_indices
        input_grad += grads.take(gather_indices, axis=0)
    input_grad[0] = background_grad
    return input_grad
