"""Tests for trainer components: gradients, layer folding, sharding and aggregation."""

import subprocess
import sys
from dataclasses import replace

import numpy as np
import pytest

from tests.support import run_reference_query
from yardcast.models.batches import PlayBatch
from yardcast.models.networks import CONVOLUTIONAL, POOLED
from yardcast.operators.frames import extend
from yardcast.sources.workspace import Workspace

parametrize_networks = pytest.mark.parametrize(
    "network", [POOLED, CONVOLUTIONAL], ids=["pooled", "full"]
)


@pytest.fixture(scope="module")
def example_table(sample_dir):
    return (
        run_reference_query("assemble_examples", sample_dir)
        .sort_by("play_id")
        .combine_chunks()
    )


@pytest.fixture(scope="module")
def examples(spark, example_table):
    replicated_df = spark.createDataFrame(example_table).selectExpr(
        "explode(array(0, 1)) AS model_no", "*"
    )
    return Workspace.open(spark).save("examples", replicated_df)


@pytest.fixture(scope="module")
def batch(example_table):
    return PlayBatch.from_arrow(example_table.slice(3, 6).to_batches()[0], np.float64)


def test_pooled_network_input_matches_exported_vectors(
    sample_dir, example_table, batch
):
    vectors = run_reference_query("model_input_vectors", sample_dir).to_pandas()
    expected = example_table.slice(3, 6).to_pandas().merge(vectors).model_input
    pooled, _ = POOLED.tile_branch(batch)
    np.testing.assert_array_equal(
        np.hstack([batch.features, pooled]), np.stack(expected)
    )


def inject_outlier_play(examples_df, outlier_speed):
    """Overwrite the speeds of one training play and return the examples and a description of that play."""
    game_id, play_id = (
        examples_df.where("side = 'train'").select("game_id", "play_id").first()
    )
    is_target_play = f"game_id = {game_id} AND play_id = {play_id}"
    tile_speed_lambda = (
        f"(i, x) -> if({is_target_play} AND i % 8 = 1, {outlier_speed}, x)"
    )
    speed_overrides = {
        "features": f"transform(features, (x, i) -> if({is_target_play} AND i = 12, {outlier_speed}, x))",
        "tile_values": f"zip_with(tile_index, tile_values, {tile_speed_lambda})",
    }
    return extend(examples_df, speed_overrides), f"play {play_id} of game {game_id}"
