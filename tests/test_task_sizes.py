"""Partition sizes stay bounded as the input table grows."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_play_rows, make_tracking_df
from yardcast.operators import groups, tiles


def make_synthetic_rows(spark, num_plays):
    """Build plays with four players each, every player in a distinct cell and block."""
    players = [{"x": 40.0 + 2 * i} for i in range(4)]
    rows = [
        row
        for play_id in range(num_plays)
        for row in make_play_rows(players, play_id=play_id)
    ]
    return make_tracking_df(spark, rows)


def get_max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("plays", [250, 1000])
def test_crowding_partition_size_is_bounded(spark, monkeypatch, plays):
    tracking_df = make_synthetic_rows(spark, plays)
    expected_df = tiles.summarize_coverage(
        tiles.crowding(tracking_df, grids=[tiles.MODEL_GRID])
    )
    monkeypatch.setattr(groups, "TASK_ROWS", 200)
    cells_df = tiles.crowding(tracking_df, grids=[tiles.MODEL_GRID])
    assert get_max_partition_size(cells_df) < 400
    assert_same_rows(tiles.summarize_coverage(cells_df), expected_df)


@pytest.mark.parametrize("plays", [250, 1000])
def test_tile_pooling_partition_size_is_bounded(spark, monkeypatch, plays):
    tracking_df = make_synthetic_rows(spark, plays)
    expected_df = tiles.draw_blocks(tracking_df, block=2)
    monkeypatch.setattr(groups, "TASK_ROWS", 200)
    blocks_df = tiles.draw_blocks(tracking_df, block=2)
    assert get_max_partition_size(blocks_df) < 400
    assert_same_rows(blocks_df, expected_df)
