"""Test that cleaning keeps rows narrow by deriving columns after the join and shuffle."""

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    make_play_rows,
    make_tracking_df,
)
from yardcast.operators import cleaning, pressure
from yardcast.operators.groups import SkewAwareGroups


def test_derives_columns_after_join_and_shuffle(spark):
    players = [
        {},
        {"team": "away", "x": 42.0, "wind_speed": "4-8 mph"},
        {"turf": None, "y": None},
    ]
    tracking_df = make_tracking_df(
        spark, make_play_rows(players) + make_play_rows(players, play_id=2, rusher_id=9)
    )
    cleaned_df = pressure.clean_rows(tracking_df)
    plan = get_physical_plan(cleaned_df)
    assert (
        "Project" not in plan.split("Exchange hashpartitioning")[1].split("FileScan")[0]
    )
    assert plan.split("HashJoin")[1].split("Window")[0].count("Project") <= 5
    offsets_df = pressure.with_carrier_offsets(
        cleaning.standardize(tracking_df), SkewAwareGroups()
    )
    assert_same_rows(cleaned_df, cleaning.with_row_features(offsets_df), tolerance=0)
