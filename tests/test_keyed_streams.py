"""Test that keyed streams store partial aggregates, so hot-key cost depends only on the current batch."""

import random

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, add_sequential_ids, make_play_rows
from yardcast.operators.features import play_features
from yardcast.operators.frames import create_small_dataframe
from yardcast.schema import PLAY_KEY, SNAPSHOT_SCHEMA, TABLE_SCHEMAS, key_schema
from yardcast.session import overriding
from yardcast.sources.workspace import Workspace
from yardcast.streaming import sinks
from yardcast.streaming.play_totals import PlayTotals
from yardcast.streaming.scoreboard import Scoreboard

ROWS = {"row_order": "bigint", **SNAPSHOT_SCHEMA}


@pytest.fixture
def recalled(monkeypatch):
    """Record the number of rows returned by each state store lookup, keyed by table name."""
    counts = {}
    original_recall = sinks.SegmentedStateStore.recall

    def counting_recall(store, *args):
        df = original_recall(store, *args)
        counts.setdefault(store.name, []).append(df.count())
        return df

    monkeypatch.setattr(sinks.SegmentedStateStore, "recall", counting_recall)
    return counts


def defenders(seed, count):
    """Generate defenders around the carrier on a grid that hits every boundary. Some have null coordinates."""
    rng = random.Random(seed)
    xs, ys = (
        rng.choices([None, *range(center - 4, center + 5)], k=count)
        for center in (40, 20)
    )
    return [{"player_id": 9, "team": "away", "x": x, "y": y} for x, y in zip(xs, ys)]


def assert_incremental_matches_batch(spark, batches):
    """Process the batches incrementally and assert the final result matches a full recomputation."""
    totals = PlayTotals(Workspace.open(spark))
    all_rows = []
    for batch_id, batch in enumerate(batches):
        all_rows += (
            batch_rows := add_sequential_ids(batch, "row_order", len(all_rows))
        )
        actual = totals.add(create_small_dataframe(spark, batch_rows, ROWS), batch_id)
    expected = play_features(
        create_small_dataframe(spark, all_rows, ROWS), also={"row_count": "count(*)"}
    )
    assert_same_rows(actual.select(expected.columns), expected)


def test_hot_play_is_not_reread_when_carrier_is_unchanged(spark, recalled):
    batches = [make_play_rows([{}, *defenders(seed, 2000)]) for seed in range(3)]
    assert_incremental_matches_batch(spark, batches)
    assert recalled == {"defenders": [0, 0, 0], "play_totals": [0, 1, 2]}


def test_handles_late_updated_and_null_carrier_positions(spark, recalled):
    rng = random.Random(1)

    def make_partial_play(play_id):
        position = {
            "x": rng.choice([None, 39, 40, 42]),
            "y": rng.choice([None, 19, 21]),
        }
        carrier = {"player_id": 0, "team": rng.choice(["home", "away"]), **position}
        distant_defender = {"player_id": 9, "team": "away", "x": 500.0}
        candidates = [carrier, carrier, distant_defender, *defenders(rng.random(), 5)]
        return make_play_rows(
            rng.sample(candidates, rng.randint(1, 3)), play_id=play_id
        )

    assert_incremental_matches_batch(
        spark,
        [
            [row for play_id in range(300) for row in make_partial_play(play_id)]
            for _ in range(3)
        ],
    )
    assert 0 < recalled["defenders"][2] < 2 * 300


def test_forecast_revision_reads_one_score_from_hot_game(spark, recalled):
    plays_df = spark.range(500).selectExpr(
        "1L AS game_id", "id AS play_id", "0 AS label_bin"
    )
    scoreboard = Scoreboard(Workspace.open(spark), plays_df)

    def submit_forecasts(batch_id, forecast_ids, predicted_bin):
        pmf = [float(i == predicted_bin) for i in range(199)]
        base_row = {"game_id": 1, "forecaster": "a", "pmf": pmf}
        rows = (
            {**base_row, "play_id": play_id, "forecast_id": forecast_id}
            for play_id, forecast_id in forecast_ids.items()
        )
        scoreboard.handle(
            create_small_dataframe(spark, rows, TABLE_SCHEMAS["stored_forecasts"]),
            batch_id,
        )

    submit_forecasts(
        0, {play_id: 1000 + play_id for play_id in range(499)}, predicted_bin=10
    )
    # One revision, one stale forecast (older than the stored one), and one new play.
    submit_forecasts(1, {7: 2000, 8: 1, 499: 2}, predicted_bin=110)
    assert recalled == {"forecast_scores": [0, 2]}
    assert scoreboard.result().collect() == [
        ("a", 1, 500, pytest.approx((498 * 10 + 220) / 199 / 500))
    ]


def test_hot_key_state_stays_small_over_thirty_batches(spark, recalled):
    schema = {**key_schema(PLAY_KEY), "delivery_id": "bigint", "versions": "bigint"}
    workspace = Workspace.open(spark)
    table = sinks.KeyedTable(
        workspace, "plays", schema, PLAY_KEY, "delivery_id", ["versions"]
    )
    for batch_id in range(30):
        partial_df = create_small_dataframe(
            spark, [dict(zip(schema, (1, 1, batch_id * 7 % 30, 1000)))], schema
        )
        table.merge(partial_df, batch_id)
    assert (
        table.before(partial_df, 30).collect()
        == table.read().collect()
        == [(1, 1, 29, 30_000)]
    )
    assert recalled == {"plays": [9]}


def test_compaction_distributes_hot_play_across_tasks(spark, tmp_path):
    store = PlayTotals(Workspace.open(spark, tmp_path)).defenders
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for batch_id in range(sinks.FAN_IN):
            rows = add_sequential_ids(
                [{"game_id": 1, "play_id": 1}] * 500, "row_order", 500 * batch_id
            )
            store.append(create_small_dataframe(spark, rows, store.schema), batch_id)
    (compacted_segment,) = store.segments(sinks.FAN_IN)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / compacted_segment).glob("*.parquet")
    ]
    assert sum(row_counts) == 4000 and max(row_counts) < 1400
