"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import os
import shutil
import time
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, run_reference_query, run_cases_concurrently
from yardcast.operators.frames import create_small_dataframe
from yardcast.plans import sql, streams
from yardcast.sources.tables import stream_table
from yardcast.sources.workspace import Workspace
from yardcast.streaming import sinks
from yardcast.streaming.play_feed import TileConsumer

FEEDS = {
    "stream_features": "play_feed",
    "stream_tiles": "play_feed",
    "stream_upsert_features": "play_feed",
    "forecast_feed": "play_feed",
    "stream_split_plays": "player_feed",
    "stream_csv_load": "tracking_csv",
    "stream_running_crps": "stored_forecasts",
}

INVALID_DELIVERIES_SQL = """
    SELECT DISTINCT delivery_id,
        if(list_count(players) > 0, 'not_one_carrier', 'no_players') AS reason
    FROM play_feed
    WHERE len([1 FOR p IN players IF p.player_id = p.rusher_id]) IS DISTINCT FROM 1"""
LATE_ROWS_SQL = """
    SELECT DISTINCT row_order FROM player_feed
    WHERE epoch_us(arrived_at) - epoch_us(sent_at) > 600 * 1000000"""
REJECTED_LINES_SQL = f"SELECT line_id FROM ({sql.load_statement('csv_fields')}) WHERE outcome = 'rejected'"


class LandingZone:
    """An input directory that receives one table as three files, with rows in random order."""

    def __init__(self, source_dir: str, name: str, landing_dir: Path):
        source_table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        shuffled_indices = np.random.default_rng(3).permutation(len(source_table))
        self._pending = [
            source_table.take(chunk) for chunk in np.array_split(shuffled_indices, 3)
        ]
        self._table = landing_dir / f"{name}.parquet"
        self._table.mkdir(parents=True)
        for static_file in ("tracking.parquet", "saved_models.parquet"):
            shutil.copyfile(Path(source_dir, static_file), landing_dir / static_file)
        self.data_dir = str(landing_dir)

    def land(self, num_files: int, age_days: int = 0) -> None:
        """Publish the next `num_files` files, each with an atomic rename."""
        for _ in range(num_files):
            staging_path = self._table.with_name("in-transit")
            pq.write_table(self._pending.pop(), staging_path)
            mtime = time.time() - age_days * 24 * 3600
            os.utime(staging_path, (mtime, mtime))
            staging_path.rename(self._table / f"part-{len(self._pending)}.parquet")


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_case(name):
        landing = LandingZone(awkward_dir, FEEDS[name], root / name / "in")
        output_dir = root / name / "out"
        job = partial(
            getattr(streams, name),
            spark,
            landing.data_dir,
            str(output_dir),
            files_per_batch=1,
        )
        landing.land(2)
        job()
        # Simulate a crash after the second batch is written but before it is committed.
        (commits_dir,) = output_dir.glob("checkpoint/*/commits")
        for commit_file in ("1", ".1.crc"):
            (commits_dir / commit_file).unlink()
        landing.land(1, age_days=30)
        return job(), lambda table: spark.read.parquet(str(output_dir / table)).drop(
            "batch_id"
        )

    yield from run_cases_concurrently(request, run_case)


def test_partially_failed_batch_is_recovered_on_restart(spark, awkward_dir, tmp_path):
    class FailingConsumer(TileConsumer):
        def store(self, derived, batch_id):
            raise InterruptedError("made-up failure")

    stream_df = stream_table(spark, awkward_dir, "play_feed")
    workspace = Workspace.open(spark, tmp_path)
    with pytest.raises(StreamingQueryException, match="made-up"):
        FailingConsumer(workspace).run(stream_df)
    assert_same_rows(
        TileConsumer(workspace).run(stream_df),
        run_reference_query("stream_tiles", awkward_dir),
    )


def test_stream_jobs_cannot_share_output_dir(spark, tiny_dir, tmp_path):
    streams.stream_tiles(spark, tiny_dir, str(tmp_path))
    with pytest.raises(ValueError, match="another stream job"):
        streams.stream_features(spark, tiny_dir, str(tmp_path))


@pytest.mark.parametrize("name", FEEDS)
def test_stream_without_input_files_returns_no_rows(spark, tiny_dir, tmp_path, name):
    landing = LandingZone(tiny_dir, FEEDS[name], tmp_path / "in")
    assert getattr(streams, name)(spark, landing.data_dir).isEmpty()


def test_running_stream_picks_up_new_files(spark, awkward_dir, tmp_path):
    landing = LandingZone(awkward_dir, "play_feed", tmp_path / "in")
    workspace = Workspace.open(spark)
    consumer = TileConsumer(workspace)
    landing.land(1)
    stream_df = stream_table(spark, landing.data_dir, "play_feed")
    query = consumer.start(stream_df, interval="1 second")
    try:
        query.processAllAvailable()
        landing.land(2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        consumer.table.read(), run_reference_query("stream_tiles", awkward_dir)
    )


GAME_VERSION_SCHEMA = {"game_id": "bigint", "version": "int"}


def merge_games(spark, output_dir, game_ids, batch_id):
    """Upsert the games with the batch ID as their version and return the table's sorted rows."""
    table = sinks.KeyedTable(
        Workspace.open(spark, output_dir), "games", GAME_VERSION_SCHEMA, ("game_id",)
    )
    rows = ({"game_id": game_id, "version": batch_id} for game_id in game_ids)
    table.merge(create_small_dataframe(spark, rows, GAME_VERSION_SCHEMA), batch_id)
    return sorted(table.read().collect())


def list_table_files(output_dir):
    return set((output_dir / "games").rglob("*.parquet"))


def test_merge_does_not_rewrite_existing_rows(spark, tmp_path):
    merge_games(spark, tmp_path, range(40), batch_id=0)
    files_before = list_table_files(tmp_path)
    assert merge_games(spark, tmp_path, [7], batch_id=1) == [
        (n, int(n == 7)) for n in range(40)
    ]
    assert files_before < list_table_files(tmp_path)
    assert (
        sum(
            len(pq.read_table(path))
            for path in list_table_files(tmp_path) - files_before
        )
        == 1
    )


def test_uncommitted_merge_is_invisible_until_replayed(spark, tmp_path):
    initial_rows = merge_games(spark, tmp_path, range(40), batch_id=0)
    merged_rows = merge_games(spark, tmp_path, [7], batch_id=1)
    (tmp_path / "games/batches=1-1/_SUCCESS").unlink()
    table = sinks.KeyedTable(
        Workspace.open(spark, tmp_path), "games", GAME_VERSION_SCHEMA, ("game_id",)
    )
    assert sorted(table.read().collect()) == initial_rows
    assert merge_games(spark, tmp_path, [7], batch_id=1) == merged_rows


def test_batch_cost_does_not_grow_with_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "FAN_IN", 4)
    workspace = Workspace.open(spark, tmp_path)
    rows_written = []
    seen_ids = sinks.SeenIds(workspace, "game_id")
    table = sinks.KeyedTable(workspace, "games", GAME_VERSION_SCHEMA, ("game_id",))
    for batch_id in range(30):
        # Each batch contains ten new games plus game 0.
        games_df = spark.range(10 * batch_id, 10 * batch_id + 11, numPartitions=1)
        batch_df = games_df.selectExpr(
            f"if(id = {10 * batch_id}, 0, id) game_id", f"{batch_id} version"
        )
        files_before = list_table_files(tmp_path)
        table.merge(batch_df, batch_id)
        rows_written.append(
            sum(
                len(pq.read_table(p)) for p in list_table_files(tmp_path) - files_before
            )
        )
        assert seen_ids.append(
            seen_ids.unseen(batch_df, batch_id), batch_id
        ).count() == 10 + (batch_id == 0)
        assert (
            len(seen_ids.segments(batch_id)) <= 6 and len(workspace.list("games")) <= 12
        )

    assert {row_count for n, row_count in enumerate(rows_written, 1) if n % 4} == {11}
    assert sum(rows_written) < 3 * 30 * 11
    expected = [(0, 29), *((game_id, (game_id - 1) // 10) for game_id in range(1, 301))]
    assert sorted(table.read().collect()) == expected


def test_id_range_filter_stays_selective_with_one_old_id(spark):
    batch_df = spark.range(10**6, 10**6 + 500).union(spark.range(17, 18))
    assert (
        spark.range(2 * 10**6)
        .filter(sinks.build_id_range_filter(batch_df, "id"))
        .count()
        == 501
    )


def test_empty_batches_leave_keyed_table_unchanged(spark, tmp_path):
    assert merge_games(spark, tmp_path, [], batch_id=0) == []
    assert merge_games(spark, tmp_path, [7], batch_id=1) == [(7, 1)]
    assert merge_games(spark, tmp_path, [], batch_id=2) == [(7, 1)]


def test_merge_handles_changed_shuffle_partition_count(spark, tmp_path):
    merge_games(spark, tmp_path, range(40), batch_id=0)
    resized_session = spark.newSession()
    resized_session.conf.set("spark.sql.shuffle.partitions", "7")
    merged_rows = merge_games(resized_session, tmp_path, range(9), batch_id=1)
    assert merged_rows == [(n, int(n < 9)) for n in range(40)]
