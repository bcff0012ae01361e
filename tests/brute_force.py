"""Brute-force reference implementations of model inference and scoring."""

from pathlib import Path
from typing import Any

import numpy as np
import pyarrow.parquet as pq

from tests.support import run_reference_query
from yardcast.operators.features import FEATURES_SCHEMA


def crps(pmf: np.ndarray, label_bin: int) -> float:
    """Compute the continuous ranked probability score (CRPS) of one forecast."""
    return float(
        np.mean((np.minimum(np.cumsum(pmf), 1) - (np.arange(199) >= label_bin)) ** 2)
    )


def predict_tile_pmf(
    model: dict[str, Any], features: np.ndarray, tile: np.ndarray
) -> np.ndarray:
    """Run the forward pass of a saved CNN on one dense 41 x 41 x 8 tile."""

    def linear(x: np.ndarray, name: str) -> np.ndarray:
        return x @ np.reshape(model[name]["kernel"], (len(x), -1)) + model[name]["bias"]

    for layer_num in range(1, 7):
        layer, size = model[f"conv{layer_num}"], len(tile) - 2
        kernel = np.reshape(layer["kernel"], (3, 3, tile.shape[2], -1))
        conv = sum(
            tile[p : p + size, q : q + size] @ kernel[p, q] for p, q in np.ndindex(3, 3)
        )
        tile = np.maximum(conv + layer["bias"], 0)
        if layer_num % 2 == 0:
            half = size // 2
            tile = (
                tile[: 2 * half, : 2 * half]
                .reshape(half, 2, half, 2, -1)
                .max(axis=(1, 3))
            )
    for name in ("feat1", "feat2"):
        features = np.maximum(linear(features, name), 0)
    hidden = np.concatenate([features, tile.ravel()])
    for name in ("mix1", "mix2"):
        hidden = np.maximum(linear(hidden, name), 0)
    logits = linear(hidden, "head")
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def load_models(path: str | Path) -> dict[str, dict[str, Any]]:
    """Load the rows of a models table, keyed by model name."""
    return pq.read_table(path).to_pandas().set_index("model_name").to_dict("index")


def predict_example_pmf(model: dict[str, Any], example: dict[str, Any]) -> np.ndarray:
    """Run a saved model on an example whose tile is stored in sparse form."""
    tile = np.zeros(41 * 41 * 8)
    tile[example["tile_index"]] = example["tile_values"]
    return predict_tile_pmf(
        model, np.array(example["features"]), tile.reshape(41, 41, 8)
    )


def predict_feed_pmfs(data_dir: str) -> dict[int, dict[str, np.ndarray]]:
    """Return each saved model's PMF for every delivery with exactly one ball carrier."""
    tiles = {}
    for delivery in pq.read_table(Path(data_dir, "play_feed.parquet")).to_pylist():
        players = filter(None, delivery["players"] or [])
        if sum(player["player_id"] == player["rusher_id"] for player in players) == 1:
            tiles[delivery["delivery_id"]] = np.zeros((41, 41, 8))
    for cell in run_reference_query("stream_tiles", data_dir).to_pylist():
        tile = tiles[cell["delivery_id"]]
        tile[cell["ix"], cell["iy"], cell["channel"]] = cell["cell_value"]
    features = {
        row["delivery_id"]: np.array([row[name] for name in FEATURES_SCHEMA], float)
        for row in run_reference_query("stream_features", data_dir).to_pylist()
    }
    models = load_models(Path(data_dir, "saved_models.parquet")).items()
    return {
        delivery: {
            name: predict_tile_pmf(model, features[delivery], tile)
            for name, model in models
        }
        for delivery, tile in tiles.items()
    }
