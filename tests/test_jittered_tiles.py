"""Test that jittered tiles match the jittered player positions without a sort per ensemble member."""

import pytest

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    make_play_rows,
    make_tracking_df,
)
from yardcast.operators import cleaning, examples, sampling, tiles
from yardcast.operators.groups import SkewAwareGroups


@pytest.fixture(scope="module")
def rows(spark):
    players = [{"x": 40 + i / 3, "speed": 1.0 + i} for i in range(6)] + [{"y": None}]
    plays = [make_play_rows(players, game_id=game_id) for game_id in range(20)]
    two_carrier_play = make_play_rows([{}, {"player_id": 0}], game_id=20)
    return make_tracking_df(spark, sum(plays, two_carrier_play))


@pytest.mark.parametrize(
    "rounds, cumulative", [((0, 1, 2, 3, 4), True), ((1, 3), False)]
)
def test_plays_are_sorted_before_replication(rows, rounds, cumulative):
    jittered_df = sampling.with_jitter(cleaning.standardize(rows), rounds, cumulative)
    round_groups = SkewAwareGroups().split_by("round_no")
    offsets_df = tiles.with_carrier_offsets(
        jittered_df, round_groups, "x_moved", "y_moved"
    )
    expected = tiles.pack(
        tiles.assign_cells(offsets_df, round_groups.key), round_groups.key
    )
    actual = examples.jittered_tiles(
        rows, SkewAwareGroups(), rounds, sampling.AugmentationConfig(cumulative)
    )
    assert "Generate" not in get_physical_plan(actual).split("Window", 1)[1]
    assert_same_rows(actual, expected, tolerance=0)
