"""Tests for CSV exports, output directories and the CLI."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from tests.support import assert_same_rows, connect_duckdb, run_reference_query
from yardcast import cli
from yardcast.plans import cleaning, evaluation, quality, sql, tiles, training_sets
from yardcast.plans.catalog import discover_jobs
from yardcast.schema import TRACKING_SCHEMA
from yardcast.sources.tables import read_table
from yardcast.sources.workspace import Workspace, get_checkpoint_dir

SIDE_TABLES = {
    "plays_without_tile": (
        tiles.play_tiles,
        "SELECT game_id, play_id, carrier_rows FROM plays WHERE carrier_rows <> 1",
    ),
    "left_out": (
        training_sets.assemble_examples,
        "SELECT game_id, play_id, verdict FROM plays WHERE verdict <> 'ok'",
    ),
    "quarantine": (
        quality.validate_plays,
        "SELECT row_order, verdict FROM tracking JOIN plays USING (game_id, play_id)"
        " WHERE verdict <> 'ok'",
    ),
    "invalid_forecasts": (
        evaluation.ensemble_forecast,
        "SELECT forecast_id FROM stored_forecasts WHERE pmf IS NULL OR len(pmf) <> 199"
        " OR len([p FOR p IN pmf IF p BETWEEN 0 AND 1]) <> 199",
    ),
}


@pytest.mark.parametrize("name", SIDE_TABLES)
def test_rejected_records_are_written_to_side_tables(spark, skewed_dir, tmp_path, name):
    job, query = SIDE_TABLES[name]
    job(spark, skewed_dir, str(tmp_path))
    conn = connect_duckdb(skewed_dir)
    expected = conn.sql(
        f"WITH plays AS ({sql.load_statement('validate_plays')}) {query}"
    )
    actual = spark.read.parquet(str(tmp_path / name)).select(expected.columns)
    assert_same_rows(actual, expected.to_arrow_table())


def test_cleaned_table_preserves_input_columns(spark, awkward_dir, tmp_path):
    cleaning.clean_tracking(spark, awkward_dir, str(tmp_path))
    cleaned_df = spark.read.parquet(f"{tmp_path}/cleaned").select(*TRACKING_SCHEMA)
    assert read_table(spark, awkward_dir, "tracking").exceptAll(cleaned_df).isEmpty()


def test_default_workspaces_are_unique_and_under_checkpoint_dir(spark):
    first = Workspace.open(spark)
    second = Workspace.open(spark)
    assert first.root != second.root
    assert first.root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_workspace_is_deleted_on_exit(spark):
    with Workspace.scratch(spark) as workspace:
        assert workspace.settle("numbers", spark.range(3)).count() == 3
    assert Path(workspace.root).parent.exists() and not Path(workspace.root).exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_cli_runs_job_with_options(spark, tiny_dir, tmp_path, capsys):
    cli.main(
        ["worst_forecasts", tiny_dir, "--count", "3", "--result-dir", str(tmp_path)]
    )
    assert "modal_yards" in capsys.readouterr().out
    expected = run_reference_query("worst_forecasts", tiny_dir).sort_by("place")[:3]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/worst_forecasts"), expected)


def test_cli_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())
