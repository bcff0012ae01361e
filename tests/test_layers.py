"""Correctness and performance tests for the sparse network layers against reference implementations."""

import time
import timeit
import tracemalloc
from functools import reduce

import numpy as np
import pytest

from yardcast.models import layers
from yardcast.models.batches import PlayBatch
from yardcast.models.layers import Patches, ForwardTrace, cropped, run, slide_window
from yardcast.models.networks import CONVOLUTIONAL, POOLED


def make_occupancy_mask(density, side=36):
    """Return 16 images with randomly occupied pixels numbered from 1 and empty pixels set to 0."""
    occupied = np.random.default_rng(1).random((16, side, side)) < density
    return np.where(occupied, occupied.cumsum().reshape(occupied.shape), 0).astype(
        np.int32
    )


def measure_speedup(func, baseline):
    """Return the speedup of `func` over `baseline`, using the best CPU time of each."""
    timers = [timeit.Timer(call, timer=time.thread_time) for call in (func, baseline)]
    func_time, baseline_time = np.min(
        [[timer.timeit(2) for timer in timers] for _ in range(15)], axis=0
    )
    return baseline_time / func_time


def measure_peak_memory(func):
    """Call `func` and return its result and peak memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def reference_pool_backward(x, windows, grad_output):
    """Compute the input gradient by accumulating window gradients one kernel offset at a time."""
    grad_input, background_grad = np.zeros_like(x), 0
    for rows, offset_grad in zip(
        windows.T, grad_output.reshape(*windows.shape, -1).swapaxes(0, 1)
    ):
        grad_input[rows] = grad_input.take(rows, axis=0) + offset_grad
        background_grad += (rows == 0).astype(x.dtype) @ offset_grad
    grad_input[0] = background_grad
    return grad_input


def make_pixels_and_gradient(windows):
    grad_output = np.random.default_rng(2).normal(
        size=(len(windows), windows.shape[1] * 16)
    )
    return np.zeros((windows.max() + 1, 16), np.float32), grad_output.astype(np.float32)


@pytest.mark.parametrize("share, first", [(0, 0), (0.05, 0), (1, 0), (1, 1)])
def test_patches_backward_matches_reference_exactly(share, first):
    windows = slide_window(make_occupancy_mask(share, side=12), 3, 1)[0][first:]
    x, grad_output = make_pixels_and_gradient(windows)
    expected = reference_pool_backward(x, windows, grad_output)
    np.testing.assert_array_equal(
        Patches(windows).backward(x, None, grad_output), expected
    )


def test_convolution_backward_does_not_materialize_all_patches():
    step = Patches(slide_window(make_occupancy_mask(0.03), 3, 1)[0])
    rng = np.random.default_rng(3)
    x = np.zeros((step.windows.max() + 1, 16))
    kernel = rng.normal(size=(144, 32))
    grad_output = rng.normal(size=(len(step.windows), 32))
    patch_grads = grad_output @ kernel.T
    actual, peak_bytes = measure_peak_memory(
        lambda: step.backward_through(x, kernel, grad_output)
    )
    np.testing.assert_allclose(
        actual, reference_pool_backward(x, step.windows, patch_grads), atol=1e-10
    )
    assert peak_bytes < patch_grads.nbytes / 2


def reference_slide(sites, size, stride):
    """Compute the result of `slide_window` using one shifted view of the images per kernel offset."""
    views = np.lib.stride_tricks.sliding_window_view(sites, (size, size), axis=(1, 2))
    shifted = [
        views[:, ::stride, ::stride, row, col] for row, col in np.ndindex(size, size)
    ]
    active_mask = reduce(np.bitwise_or, shifted) != 0
    windows = np.zeros((1 + np.count_nonzero(active_mask), size * size), dtype=np.intp)
    for offset, view in enumerate(shifted):
        windows[1:, offset] = view[active_mask]
    output_sites = np.zeros(active_mask.shape, dtype=sites.dtype)
    output_sites[active_mask] = np.arange(1, len(windows))
    return windows, output_sites


@pytest.mark.parametrize("size, stride", [(3, 1), (2, 2)])
@pytest.mark.parametrize("share, side", [(0, 6), (0.05, 7), (0.05, 36), (1, 3)])
def test_windows_do_not_cross_row_or_play_boundaries(share, side, size, stride):
    sites = make_occupancy_mask(share, side)
    np.testing.assert_equal(
        slide_window(sites, size, stride), reference_slide(sites, size, stride)
    )


def test_slide_window_is_faster_than_reference():
    sites = make_occupancy_mask(0.015)
    assert (
        measure_speedup(
            lambda: slide_window(sites, 3, 1), lambda: reference_slide(sites, 3, 1)
        )
        > 1.4
    )


def make_synthetic_plays(player_counts):
    """Build a batch with one play per player count, placing players in random cells on alternating teams."""
    rng = np.random.default_rng(4)
    tiles = np.zeros((len(player_counts), 41 * 41, 2, 4))
    for tile, count in zip(tiles, player_counts):
        cells = rng.choice(41 * 41, count)
        tile[cells, np.arange(count) % 2] = rng.normal(size=(count, 4)).round(1)
    play_index, tile_index = np.nonzero(tiles.reshape(len(player_counts), -1))
    starts = np.searchsorted(play_index, np.arange(len(player_counts) + 1))
    return PlayBatch(
        rng.normal(size=(len(player_counts), 44)),
        starts,
        tile_index,
        tiles[tiles != 0],
        None,
    )


def make_random_weights(network):
    rng = np.random.default_rng(5)
    return {
        name: (
            rng.normal(0, fan_in**-0.5, (fan_in, fan_out)),
            rng.normal(0, 0.1, fan_out),
        )
        for name, (fan_in, fan_out) in network.shapes.items()
    }


@pytest.mark.parametrize("network", [POOLED, CONVOLUTIONAL], ids=["pooled", "full"])
@pytest.mark.parametrize("players", [[0], [22, 0, 1, 400, 22]])
def test_batched_channel_ablation_matches_separate_passes(network, players):
    batch = make_synthetic_plays(players)
    weights = make_random_weights(network)
    expected = []
    for channel in range(-1, 8):
        values = batch.tile_values * (batch.tile_index % 8 != channel)
        tile, steps = network.tile_branch(batch._replace(tile_values=values))
        expected.append(ForwardTrace(steps, tile, weights).output)
    tiles, steps = network.blanked_tile_branch(batch)
    np.testing.assert_allclose(
        run(steps, tiles, weights), np.vstack(expected), rtol=0, atol=1e-12
    )


def test_channel_ablation_recomputes_only_affected_windows():
    batch = make_synthetic_plays([22] * 4)
    baseline_windows, ablated_windows = (
        sum(
            len(step.windows)
            for step in branch(batch)[1][-15:]
            if isinstance(step, Patches)
        )
        for branch in (CONVOLUTIONAL.tile_branch, CONVOLUTIONAL.blanked_tile_branch)
    )
    assert ablated_windows < 7 * baseline_windows


def test_forecast_does_not_materialize_all_patches_of_a_layer():
    encoded = CONVOLUTIONAL.encode(make_synthetic_plays([22] * 16))
    weights = make_random_weights(CONVOLUTIONAL)
    traced_output = ForwardTrace(encoded.tile_steps, encoded.tile, weights).output
    expected = CONVOLUTIONAL.forecast(
        encoded._replace(tile=traced_output, tile_steps=[]), weights
    )
    pmfs, peak_bytes = measure_peak_memory(
        lambda: CONVOLUTIONAL.forecast(encoded, weights)
    )
    np.testing.assert_allclose(pmfs, expected, rtol=1e-12)
    assert peak_bytes < encoded.tile_steps[1].windows.size * 16 * 8


def deactivate_channels(weights, active_counts):
    """Return weights with biases lowered so only the given number of channels per convolution can activate."""
    result = dict(weights)
    for name, count in zip(CONVOLUTIONAL.shapes, active_counts):
        kernel, bias = weights[name]
        is_active = np.random.default_rng(6).permutation(len(bias)) < count
        result[name] = (kernel, np.where(is_active, bias, -1000))
    return result


@pytest.mark.parametrize(
    "left", [(5, 3, 9, 6, 20, 20), (16, 16, 8, 0), (0,), (1, 16, 1, 32)]
)
def test_pruning_inactive_channels_preserves_forecasts_and_gradients(monkeypatch, left):
    batch = make_synthetic_plays([22] * 40)._replace(labels=np.arange(40))
    weights = deactivate_channels(make_random_weights(CONVOLUTIONAL), left)
    results = []
    for pixel_threshold in (0, np.inf):
        monkeypatch.setattr(layers, "_FEW_PIXELS", pixel_threshold)
        gradients = CONVOLUTIONAL.gradients(batch, weights)
        grad_arrays = [grad for name in weights for grad in gradients[name]]
        results.append(
            [CONVOLUTIONAL.forecast(CONVOLUTIONAL.encode(batch), weights), *grad_arrays]
        )
    for pruned, unpruned in zip(*results):
        np.testing.assert_allclose(pruned, unpruned, rtol=0, atol=1e-12, strict=True)


def test_inactive_channels_reduce_training_step_memory():
    batch = make_synthetic_plays([22] * 16)._replace(labels=np.arange(16))
    weights = make_random_weights(CONVOLUTIONAL)
    deactivated_weights = deactivate_channels(weights, (4, 4, 8, 8))
    _, baseline_peak = measure_peak_memory(
        lambda: CONVOLUTIONAL.gradients(batch, weights)
    )
    _, pruned_peak = measure_peak_memory(
        lambda: CONVOLUTIONAL.gradients(batch, deactivated_weights)
    )
    assert pruned_peak < baseline_peak / 2


@pytest.mark.parametrize("players", [[0], [22] * 40, [22, 0, 1, 400, 2000] * 3])
@pytest.mark.parametrize("depth", [3, 4, None])
def test_cropped_steps_match_uncropped_output(players, depth):
    tile, steps = CONVOLUTIONAL.tile_branch(make_synthetic_plays(players))
    weights = make_random_weights(CONVOLUTIONAL)
    steps = steps[:depth]
    expected = ForwardTrace(steps, tile, weights).output
    np.testing.assert_allclose(
        run(cropped(steps), tile, weights), expected, rtol=0, atol=1e-12
    )


def count_multiplications(func):
    """Call `func` and return its result and the number of multiplications in its convolutions."""
    counts, original_matmul = [], np.matmul

    def counting_matmul(left, right, **kwargs):
        product = original_matmul(left, right, **kwargs)
        counts.append(product.size * left.shape[-1])
        return product

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(np, "matmul", counting_matmul)
        return func(), sum(counts)


def test_pooled_convolution_reuses_products_across_ablated_tiles():
    tiles, steps = CONVOLUTIONAL.blanked_tile_branch(make_synthetic_plays([22] * 4))
    weights = make_random_weights(CONVOLUTIONAL)
    naive_count = sum(
        len(step.windows) * weights[layer.name][0].size
        for step, layer in zip(steps, steps[1:])
        if isinstance(layer, layers.Dense)
    )
    output, actual_count = count_multiplications(lambda: run(steps, tiles, weights))
    expected = reduce(lambda x, step: step.forward(x, weights), steps, tiles)
    np.testing.assert_allclose(output, expected, rtol=0, atol=1e-12)
    assert 0 < actual_count < 0.92 * naive_count


def test_extreme_outlier_does_not_affect_other_tiles():
    batch = make_synthetic_plays([22] * 4)
    weights = make_random_weights(CONVOLUTIONAL)
    batch.tile_values[10] = 1e40
    tiles, steps = CONVOLUTIONAL.blanked_tile_branch(batch)
    expected = reduce(lambda x, step: step.forward(x, weights), steps, tiles)
    assert expected.max() > 1e30
    np.testing.assert_allclose(
        run(cropped(steps), tiles, weights), expected, rtol=1e-9, atol=1e-12
    )
