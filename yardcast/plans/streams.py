"""Jobs that read a table as a stream.

Each job processes the available files and returns its result or, given a trigger ``interval`` such
as ``"5 seconds"``, runs until stopped. When restarted with the same ``out_dir``, it resumes without
losing or duplicating rows. ``files_per_batch`` limits the micro-batch size and never affects the
result. Upserted tables are stored as deltas; read them through the job's result or
`sinks.KeyedTable`.
"""

from pyspark.sql import DataFrame, SparkSession

from yardcast.models.store import load_ensemble
from yardcast.operators.examples import get_valid_labels
from yardcast.sources.submission import template_columns
from yardcast.sources.tables import read_table, stream_table, table_path
from yardcast.sources.workspace import Workspace
from yardcast.streaming.csv_feed import CsvLoader
from yardcast.streaming.play_feed import (
    CurrentFeatureConsumer,
    FeatureConsumer,
    ForecastConsumer,
    TileConsumer,
)
from yardcast.streaming.player_feed import PlayAssembler
from yardcast.streaming.scoreboard import Scoreboard


def stream_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute the model features of each unlabelled play as it arrives.

    Writes ``features``, and quarantines deliveries without players in ``set_aside``.
    """
    stream_df = stream_table(spark, data_dir, "play_feed", files_per_batch)
    return FeatureConsumer(Workspace.open(spark, out_dir)).run(stream_df, interval)


def stream_tiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Rasterize each unlabelled play into a tile as it arrives.

    Writes ``tiles``, and quarantines deliveries without exactly one carrier in ``set_aside``.
    """
    stream_df = stream_table(spark, data_dir, "play_feed", files_per_batch)
    return TileConsumer(Workspace.open(spark, out_dir)).run(stream_df, interval)


def stream_upsert_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain one feature row per play as corrections arrive, possibly out of order.

    Upserts into ``current_features``; ``feature_versions`` retains the row of every delivery.
    """
    stream_df = stream_table(spark, data_dir, "play_feed", files_per_batch)
    return CurrentFeatureConsumer(Workspace.open(spark, out_dir)).run(
        stream_df, interval
    )


def stream_split_plays(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Reassemble plays from player rows that arrive individually, and compute their features.

    Upserts into ``features``. Rows delayed by more than ten minutes go to ``late_rows`` instead.
    """
    stream_df = stream_table(spark, data_dir, "player_feed", files_per_batch)
    return PlayAssembler(Workspace.open(spark, out_dir)).run(stream_df, interval)


def stream_csv_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest CSV exports as they arrive, and report line counts for each file.

    Appends to ``tracking`` and ``quarantine``.
    """
    stream_df = stream_table(spark, data_dir, "tracking_csv", files_per_batch)
    return CsvLoader(Workspace.open(spark, out_dir)).run(stream_df, interval)


def stream_running_crps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each forecaster's CRPS per game as forecasts and revisions arrive.

    Upserts into ``game_scores``. Labels are read from the tracking table once, at startup.
    """
    workspace = Workspace.open(spark, out_dir)
    labels_df = get_valid_labels(
        read_table(spark, data_dir, "tracking")
    ).sortWithinPartitions("game_id")
    stream_df = stream_table(spark, data_dir, "stored_forecasts", files_per_batch)
    return Scoreboard(workspace, workspace.save("labels", labels_df)).run(
        stream_df, interval
    )


def forecast_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    models: str | None = None,
    template: str | None = None,
) -> DataFrame:
    """Forecast each incoming play with a saved ensemble, loaded from ``saved_models`` by default.

    Writes ``forecasts`` and ``set_aside`` as plays arrive, and the ``submission`` CSV when the job
    finishes or is stopped. If given, ``template`` provides the submission's column names.
    """
    ensemble = load_ensemble(spark, models or table_path(data_dir, "saved_models"))
    stream_df = stream_table(spark, data_dir, "play_feed", files_per_batch)
    header = template_columns(spark, template)
    consumer = ForecastConsumer(Workspace.open(spark, out_dir), ensemble, header)
    return consumer.run(stream_df, interval).drop("members")
