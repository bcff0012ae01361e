"""Hand-computed checks on three synthetic plays and their forecasts.

These catch report bugs that the implementation and its reference SQL might share.
"""

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests import datasets
from tests.support import DEFAULT_CARRIER_ROW, add_sequential_ids, make_play_rows
from yardcast.plans import evaluation, features, insights, quality, tiles
from yardcast.schema import PLAY_SCHEMA, PLAYER_SCHEMA

# Players are stationary unless a row overrides it. A heading of 0 points across the field.
STATIONARY = {"speed": 0.0, "accel": 0.0, "dis": 0.0, "dir": 0.0}
PLAYS = [
    *make_play_rows(
        [
            {"speed": 2.0},
            {"team": "away", "x": 41.0, "speed": 1.0},  # one yard ahead, cell (12, 20)
            {"team": "away", "x": 41.5, "y": 20.5, "speed": 5.0},  # cell (13, 21)
        ],
        **STATIONARY,
        yards=0,
    ),
    *make_play_rows(
        [
            {"speed": 4.0, "player_height": "tall"},
            {
                "team": "away",
                "x": 43.1,
                "player_height": "tall",
            },  # overwritten in cell (17, 20)
            {"team": "away", "x": 43.4, "wind_speed": "calm"},
            {"x": 33.0},  # cropped
            {"x": 60.0},  # outside the bounding box
            {"x": None},
        ],
        **STATIONARY,
        play_id=2,
        down=2,
        yards=4,
    ),
    *make_play_rows(
        [{"player_id": 7, "player_height": "tall"}],
        **STATIONARY,
        game_id=2,
        rusher_id=7,
        yards=10,
    ),
]


def forecast(forecaster, game_id, play_id, probabilities):
    pmf = [probabilities.get(gain, 0.0) for gain in range(-99, 100)]
    return {
        "forecaster": forecaster,
        "game_id": game_id,
        "play_id": play_id,
        "pmf": pmf,
    }


# A point-mass forecast that is n yards from the actual gain has a CRPS of n / 199.
FORECASTS = [
    forecast("a", 1, 1, {50: 1.0}),  # superseded by the next row
    forecast("a", 1, 1, {0: 1.0}),
    forecast("b", 1, 1, {2: 1.0}),
    forecast("b", 1, 1, {9: 1.5}),  # invalid, so it does not supersede the previous row
    forecast("a", 1, 2, {1: 1.0}),
    forecast("b", 2, 1, {9: 0.25, 10: 0.75}),
]


def make_delivery(temperature):
    players = [{name: DEFAULT_CARRIER_ROW[name] for name in PLAYER_SCHEMA}]
    return {name: DEFAULT_CARRIER_ROW[name] for name in PLAY_SCHEMA} | {
        "temperature": temperature,
        "players": players,
    }


@pytest.fixture(scope="module")
def report(spark, tiny_dir, tmp_path_factory):
    tables = {
        "tracking": add_sequential_ids(PLAYS, "row_order"),
        "stored_forecasts": add_sequential_ids(FORECASTS, "forecast_id"),
        "game_lists": [{"game_id": 2, "list_name": "b"}] * 2,
        "play_feed": add_sequential_ids(
            [make_delivery(70.0), make_delivery(90.0)], "delivery_id"
        )
        * 2,
    }
    transforms = {
        name: lambda table, rows=rows: pa.Table.from_pylist(rows, table.schema)
        for name, rows in tables.items()
    }
    data_dir = datasets.write_dataset_variant(
        tiny_dir, tmp_path_factory.mktemp("worked"), transforms
    )

    def collect_rows_by_key(job, num_key_columns):
        rows = job(spark, data_dir).collect()
        return {
            tuple(row[:num_key_columns]): tuple(row[num_key_columns:]) for row in rows
        }

    return collect_rows_by_key


def test_ensemble_forecast(report):
    num_members, pmf, cdf = report(evaluation.ensemble_forecast, 2)[1, 1]
    assert num_members == 2
    assert pmf == forecast("", 1, 1, {0: 0.5, 2: 0.5})["pmf"]
    assert cdf == [0.0] * 99 + [0.5, 0.5] + [1.0] * 98


def test_forecast_summaries(report):
    assert report(evaluation.forecast_summaries, 2) == {
        (1, 1): (0, 0.5, 1.0, 0, 0, 2),
        (1, 2): (1, 1.0, 1.0, 1, 1, 1),
        (2, 1): (10, 0.75, 9.75, 9, 10, 10),
    }


def test_holdout_report(report):
    assert report(evaluation.holdout_report, 2) == {
        ("a", "train"): approx((1, 2, 1.5 / 199, 1.75 / 199)),
        ("b", "train"): approx((1, 1, 2 / 199, 1.75 / 199)),
        ("b", "valid"): approx((1, 1, 0.0625 / 199, 0.0625 / 199)),
    }


def test_ensemble_gain(report):
    assert report(evaluation.ensemble_gain, 1) == {
        ("a",): approx((1, 0, 0.5 / 199, 2 / 199)),
        ("b",): approx((1, 2 / 199, 0.5 / 199, 0)),
    }


def test_forecast_calibration(report):
    rows = report(evaluation.forecast_calibration, 2)
    assert len(rows) == 2 * 199
    assert rows["a", 0] == (2, 0.5, 0.5, 0)
    assert rows["a", 3] == (2, 1, 0.5, 0.5)
    assert rows["b", 9] == (2, 0.625, 0.5, 0.03125)


def test_crps_by_situation(report):
    rows = report(evaluation.crps_by_situation, 2)
    assert len(rows) == 7
    assert rows["season", 2018] == approx((3, 3.5625 / 3 / 199, 14 / 3, 11.75 / 3))
    assert rows["down", 2] == approx((1, 3 / 199, 4, 1))
    assert rows["within_2", 2] == approx((1, 0.5 / 199, 0, 1))
    assert rows["in_lane", 2] == approx((2, 1.75 / 199, 2, 1))


def test_rusher_summary(report):
    # The expected gain is 0 yards with two nearby defenders, and 7 with none.
    assert report(insights.rusher_summary, 1) == {
        (0,): (2, 1, 4, 2.0, 3.0, 7.0),
        (7,): (1, 1, 10, 10.0, 0.0, 7.0),
    }


def test_occupancy_heatmap(report):
    assert report(insights.occupancy_heatmap, 3) == {
        (True, 10, 20): approx((3, 1, 14 / 3, 0.2)),
        (False, 12, 20): approx((1, 1 / 3, 0, 0.1)),
        (False, 13, 21): approx((1, 1 / 3, 0, 0.5)),
        (False, 17, 20): approx((1, 1 / 3, 4, 0)),
    }


def test_tile_coverage(report):
    offense = {(resolution, True): (1, 1, 1, 0, 3) for resolution in (1, 2, 4)}
    defense = {(resolution, False): (0, 0, 0, 1, 3) for resolution in (1, 2)}
    assert report(tiles.tile_coverage, 2) == offense | defense | {
        (4, False): (0, 0, 0, 0, 4)
    }


def test_feature_drift(report):
    rows = report(insights.feature_drift, 1)
    assert rows["temperature",] == approx((0.7, 0.7, 0.7, 0, 0.8, 0.1, 1))
    assert rows["carrier_speed",] == approx((0, 0.4, 0.2, np.sqrt(0.08 / 3), 0.4, 0, 0))


def test_pooled_tiles(report):
    first_play = {
        key[2:]: value
        for key, value in report(tiles.pooled_tiles, 5).items()
        if key < (1, 2)
    }
    assert first_play == {
        (5, 10, 0): (1,),
        (5, 10, 1): (0.2,),
        (6, 10, 4): (1,),
        (6, 10, 5): (0.5,),
    }


def test_projected_pressure(report):
    rows = report(features.projected_pressure, 3)
    # The slow defender falls a yard behind each second; the fast one leaves the lane immediately.
    assert rows[1, 1, 1] == approx((np.sqrt(2), 1, 1))
    assert rows[1, 1, 2] == approx((np.sqrt(5), 1, 1))
    assert rows[2, 1, 2] == (200, 0, 200)


def test_projected_tile_channels(report):
    moving = {(1, 1, 12, 22, 9), (1, 1, 13, 31, 9), (1, 1, 12, 24, 11)}
    stationary = {(1, 2, 17, 20, 9), (1, 2, 17, 20, 11)}
    assert report(tiles.projected_tile_channels, 5) == dict.fromkeys(
        moving | stationary, (1,)
    )


def test_unparsed_values(report):
    assert report(quality.unparsed_values, 2) == {
        ("player_height", "tall"): (3, 2, 3),
        ("wind_speed", "calm"): (1, 1, 5),
    }
