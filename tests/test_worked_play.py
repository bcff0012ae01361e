"""Hand-computed checks on a synthetic play, to catch bugs shared by the code and reference SQL."""

import numpy as np
import pytest

from tests.support import assert_same_rows, make_play_rows, make_tracking_df
from yardcast.operators import cleaning, examples, features, pressure, tiles

PLAYERS = [
    {},
    {"team": "home", "x": 34.5, "y": 20.0},  # exactly on the crop boundary
    {"team": "home", "x": 34.75, "y": 10.0},  # near corner
    {"team": "away", "x": 41.0, "y": 20.0},  # exactly one yard ahead
    {
        "team": "away",
        "x": 40.0,
        "y": 22.0,
    },  # exactly two yards away, same x as the carrier
    {
        "team": "away",
        "x": 43.25,
        "y": 21.25,
        "speed": 9.0,
    },  # same cell as next row, overwritten
    {"team": "away", "x": 43.5, "y": 21.5, "speed": None},
    {"team": "away", "x": 39.5, "y": 20.0},  # close, but behind the carrier
    {"team": "away", "x": 55.0, "y": 30.0},  # far corner
    {"team": "away", "x": 55.25, "y": 20.0},  # in the lane, outside the bounding box
]


def compute_features(spark, players, **options):
    return features.play_features(
        make_tracking_df(spark, make_play_rows(players)), **options
    ).first()


def get_occupied_cells(cells_df):
    occupancy_df = tiles.to_sparse_entries(cells_df).filter("channel IN (0, 4)")
    return {(row.channel, row.ix, row.iy) for row in occupancy_df.collect()}


def test_lane_gaps(spark):
    df = pressure.clean_rows(make_tracking_df(spark, make_play_rows(PLAYERS))).orderBy(
        "row_order"
    )
    gaps, in_front = zip(*df.select("lane_gap", "in_front").collect())
    assert gaps == (200, 200, 200, 1, 0, 3.25, 3.5, 200, 200, 15.25)
    assert in_front == (0, 0, 0, 1, 0, 1, 1, 0, 0, 1)


def test_features(spark):
    expected = {
        "quarter_clock": 0.7,
        "game_time": 0.28,
        "yards_to_touchdown": 65,
        "carrier_to_touchdown": 70,
        "carrier_to_yard_line": 0.4,
        "carrier_to_sideline": 0.75,
        "distance": 0.22,
        "offense_score": 0.12,
        "offense_lead": -0.05,
        "carrier_speed": 0.4,
        "carrier_accel": 0.2,
        "carrier_dir": 0.25,
        "carrier_age": 0.16,
        "carrier_forward_1": 4.92,
        "carrier_forward_2": 12.52,
        "carrier_forward_3": 22.8,
        "is_home": 1,
        "within_1": 2,
        "within_2": 3,
        "in_lane": 4,
        "nearest_gap": 0,
        "yards": 3,
    }
    actual = compute_features(spark, PLAYERS)
    assert {name: actual[name] for name in expected} == expected


def test_convert_degrees_gives_physical_displacement(spark):
    actual = compute_features(spark, PLAYERS, convert_degrees=True)
    assert [actual[f"carrier_forward_{seconds}"] for seconds in (1, 2, 3)] == [
        5.5,
        14,
        25.5,
    ]


def test_null_carrier_heading_falls_back_to_lower_bound(spark):
    actual = compute_features(spark, [{"dir": None}, *PLAYERS[1:]])
    assert (actual.carrier_forward_1, actual.carrier_dir) == (-200, 0)


def test_pressure_features_use_defaults_without_defenders(spark):
    actual = compute_features(spark, PLAYERS[:3])
    assert (actual.within_1, actual.within_2, actual.in_lane, actual.nearest_gap) == (
        0,
        0,
        0,
        200,
    )


@pytest.mark.parametrize("operator", [features.play_features, pressure.clean_rows])
def test_label_column_is_optional(spark, operator):
    df = make_tracking_df(spark, make_play_rows(PLAYERS))
    assert_same_rows(operator(df.drop("yards")), operator(df).drop("yards"))


def test_tile_boundaries_and_cell_collision(spark):
    cells_df = tiles.draw_cells(make_tracking_df(spark, make_play_rows(PLAYERS)))
    defense_cells = {(4, 12, 20), (4, 10, 24), (4, 17, 23), (4, 9, 20), (4, 40, 40)}
    assert get_occupied_cells(cells_df) == {(0, 10, 20), (0, 0, 0)} | defense_cells
    collision_df = (
        tiles.to_sparse_entries(cells_df)
        .filter("ix = 17")
        .select("channel", "cell_value")
    )
    assert dict(collision_df.collect()) == {4: 1, 6: 0.2, 7: 0.2}


def test_mirroring_flips_cells_and_round_trips(spark):
    cells_df = tiles.draw_cells(make_tracking_df(spark, make_play_rows(PLAYERS)))
    assert (4, 17, 17) in get_occupied_cells(tiles.mirror_cells(cells_df))
    mirrored_df = tiles.mirror_packed_tiles(tiles.pack(cells_df), "true")
    assert_same_rows(mirrored_df, tiles.pack(tiles.mirror_cells(cells_df)))
    assert_same_rows(
        tiles.mirror_packed_tiles(mirrored_df, "true"), tiles.pack(cells_df)
    )


def test_dense_tile_matches_sparse_entries(spark):
    cells_df = tiles.draw_cells(make_tracking_df(spark, make_play_rows(PLAYERS)))
    expected = np.zeros((41, 41, 8), np.float32)
    for entry in tiles.to_sparse_entries(cells_df).collect():
        expected[entry.ix, entry.iy, entry.channel] = entry.cell_value
    (tensor,) = tiles.pack(cells_df).selectExpr(tiles.dense_array_expr()).first()
    np.testing.assert_array_equal(tensor, expected.ravel())


@pytest.mark.parametrize("carriers", [[], [{"player_id": 0}] * 2], ids=["none", "two"])
def test_tile_requires_exactly_one_carrier(spark, carriers):
    df = make_tracking_df(spark, make_play_rows([*carriers, {"player_id": 7}]))
    assert examples.build_model_inputs(df).isEmpty()
    reason = examples.find_invalid_plays(df).first().verdict
    assert reason == ("many_carriers" if carriers else "no_carrier")


def test_standardizes_leftward_plays_and_2017_orientation(spark):
    cases = [(2017, "right"), (2017, "left"), (2018, "left")]
    players = [
        {"season": season, "play_direction": direction} for season, direction in cases
    ]
    df = cleaning.standardize(
        make_tracking_df(spark, make_play_rows(players, orientation=300.0))
    )
    actual = (
        df.orderBy("row_order").select("x_std", "y_std", "orientation_std").collect()
    )
    np.testing.assert_allclose(
        actual, [(30, 20, 30), (70, 100 / 3, 210), (70, 100 / 3, 120)]
    )


def test_numeric_overflow_returns_null(spark):
    extreme_values = dict.fromkeys(
        ["yard_line", "quarter_no", "home_score_before_play"], -(2**31)
    )
    extreme_values |= {
        "distance": -(2**31),
        "speed": 1e308,
        "accel": -1.7e308,
        "dir": 0.0,
    }
    df = make_tracking_df(spark, make_play_rows([extreme_values])).repartition(1)
    cleaned = pressure.clean_rows(df).first()
    assert (cleaned.game_time, cleaned.offense_lead, cleaned.displacement_3) == (
        None,
        None,
        None,
    )
    assert not np.isnan(examples.flat_inputs(df).first().model_input).any()


def test_grid_settings():
    assert tiles.MODEL_GRID.shape.size == 13_448
    wide_grid = tiles.TileGrid(reach_x=20, reach_y=15, cells_per_yard=1)
    assert (wide_grid.shape, wide_grid.origin) == ((31, 31), (10, 15))
    with pytest.raises(ValueError):
        tiles.TileGrid(cells_per_yard=0)
