"""Tests for splits, jitter and augmentation: statistical properties and results for fixed random draws."""

from itertools import combinations

import numpy as np
import pytest

from tests import datasets
from tests.support import assert_same_rows, connect_duckdb, run_reference_query
from yardcast.operators import sampling
from yardcast.plans import sql, training_sets


def with_jittered_positions(query: str, round_no: int) -> str:
    """Rewrite a query to read one round's jittered positions instead of the standardized positions."""
    columns = "row_order, x_moved AS x_std, y_moved AS y_std"
    jittered_query = f"SELECT {columns} FROM moved WHERE round_no = {round_no}"
    return query.replace(sql.load_statement("standardize_tracking"), jittered_query)


def test_splits_are_uniform_and_independent(spark):
    games_df = spark.range(20_000).toDF("game_id")
    round_splits = sampling.with_round_split(
        sampling.replicate_per_round(games_df)
    ).toPandas()
    outer_split = sampling.with_outer_split(games_df).toPandas().set_index("game_id")
    assert ((round_splits.draw < 0.8) == (round_splits.side == "train")).all()
    assert ((outer_split.draw >= 0.9) == (outer_split.side == "test")).all()

    draws = round_splits.pivot(index="game_id", columns="round_no", values="draw")
    draws["outer"] = outer_split.draw
    tolerance = 1 / np.sqrt(len(draws))
    for column in draws:
        assert (
            np.abs(np.sort(draws[column]) - np.linspace(0, 1, len(draws))).max()
            < 2 * tolerance
        )
    for first, second in combinations(draws, 2):
        assert abs(draws[first].corr(draws[second])) < 4 * tolerance


def test_split_jobs_count_every_game(spark, awkward_dir):
    counts_query = "SELECT game_id, count(DISTINCT play_id) AS plays, count(*) AS row_count FROM tracking"
    expected = (
        connect_duckdb(awkward_dir).sql(f"{counts_query} GROUP BY ALL").to_arrow_table()
    )
    assert_same_rows(
        training_sets.outer_holdout(spark, awkward_dir).drop("draw", "side"), expected
    )
    splits_df = training_sets.split_games(spark, awkward_dir)
    for round_no in sampling.ROUNDS:
        games_df = splits_df.where(f"round_no = {round_no}").select("game_id", "plays")
        assert_same_rows(games_df, expected.drop("row_count"))


@pytest.mark.parametrize("job", ["split_games", "outer_holdout", "jitter_positions"])
def test_draws_do_not_depend_on_row_order(spark, awkward_dir, tmp_path, job):
    reversed_dir = datasets.write_dataset_variant(
        awkward_dir, tmp_path, {"tracking": lambda rows: rows[::-1]}
    )
    run_job = getattr(training_sets, job)
    assert_same_rows(
        run_job(spark, reversed_dir), run_job(spark, awkward_dir), tolerance=0
    )


def test_cumulative_jitter_has_uniform_independent_increments(spark, sample_dir):
    original = (
        run_reference_query("standardize_tracking", sample_dir)
        .sort_by("row_order")
        .to_pandas()
    )
    original = original[["x_std", "y_std"]].to_numpy()

    def get_jittered_positions(cumulative):
        jittered = (
            training_sets.jitter_positions(spark, sample_dir, cumulative)
            .toArrow()
            .to_pandas()
        )
        jittered = jittered.sort_values(["round_no", "row_order"])[
            ["x_moved", "y_moved"]
        ]
        return jittered.to_numpy().reshape(5, -1, 2)

    increments = np.diff(
        get_jittered_positions(cumulative=True), axis=0, prepend=original[None]
    )
    assert (np.isnan(increments) == np.isnan(original)).all()
    np.testing.assert_allclose(
        get_jittered_positions(cumulative=False) - original, increments, atol=1e-12
    )

    series = (
        increments[:, ~np.isnan(original).any(axis=1)]
        .transpose(0, 2, 1)
        .reshape(10, -1)
    )
    tolerance = 1 / np.sqrt(series.shape[1])
    assert np.abs(series).max() <= 0.5
    assert np.abs(series.mean(axis=1)).max() < 1.5 * tolerance
    assert np.abs(np.square(series).mean(axis=1) - 1 / 12).max() < 0.4 * tolerance
    assert np.abs(np.corrcoef(series) - np.eye(10)).max() < 5 * tolerance


@pytest.mark.parametrize("data", ["awkward_dir", "skewed_dir"])
def test_jittered_cells_match_jittered_positions(spark, request, data):
    data_dir = request.getfixturevalue(data)
    conn = connect_duckdb(data_dir)
    conn.register("moved", training_sets.jitter_positions(spark, data_dir).toArrow())
    in_tile_bounds = "dx > -5.5 AND dx <= 15 AND abs(dy) <= 10"
    query = f"""
        SELECT row_order, game_id, play_id, x_std AS x_moved, y_std AS y_moved,
            if({in_tile_bounds}, ceil(2 * dx) + 10, NULL)::INT AS ix,
            if({in_tile_bounds}, ceil(2 * dy) + 20, NULL)::INT AS iy,
            wins IS TRUE AS drawn
        FROM ({sql.load_statement("rows_around_carrier")})
        LEFT JOIN (SELECT row_order, true AS wins FROM ({sql.load_statement("drawn_rows")}))
        USING (row_order)"""
    expected = conn.sql(with_jittered_positions(query, 0)).to_arrow_table()
    assert_same_rows(training_sets.jittered_cells(spark, data_dir), expected)


@pytest.mark.parametrize("data", ["awkward_dir", "skewed_dir"])
def test_training_sets_match_splits_and_jittered_positions(
    spark, request, data, tmp_path
):
    data_dir = request.getfixturevalue(data)
    conn = connect_duckdb(data_dir)
    conn.register("moved", training_sets.jitter_positions(spark, data_dir).toArrow())
    conn.register("splits", training_sets.split_games(spark, data_dir).toArrow())
    conn.register("plain", run_reference_query("assemble_examples", data_dir))
    tiles_query = sql.load_statement("play_tiles")
    round_tiles_query = " UNION ALL ".join(
        f"SELECT {round_no} AS round_no, * FROM ({with_jittered_positions(tiles_query, round_no)})"
        for round_no in sampling.ROUNDS
    )
    conn.execute(f"""
        CREATE TABLE wanted AS
        WITH originals AS (
            SELECT round_no, game_id, play_id, splits.side, label_bin, features
            FROM plain JOIN splits USING (game_id)
        ), versions AS (
            SELECT *, false AS is_mirrored FROM originals
            UNION ALL
            SELECT *, true FROM originals WHERE side = 'train'
        ), placed AS (
            SELECT *, (ix * 41 + if(is_mirrored, 40 - iy, iy)) * 8 + channel AS place
            FROM versions LEFT JOIN ({round_tiles_query}) USING (round_no, game_id, play_id)
        )
        SELECT round_no, game_id, play_id, is_mirrored, side, label_bin, features,
            coalesce(list(place ORDER BY place) FILTER (place >= 0), []) AS tile_index,
            coalesce(list(cell_value ORDER BY place) FILTER (place >= 0), []) AS tile_values,
            coalesce(list(place ORDER BY place) FILTER (channel IN (0, 4)), []) AS occupied
        FROM placed GROUP BY ALL""")
    expected = conn.table("wanted").to_arrow_table()

    actual = training_sets.round_training_sets(spark, data_dir, str(tmp_path))
    assert_same_rows(actual, expected.select(actual.columns))
    expected = expected.drop("occupied")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/examples").select(expected.column_names),
        expected,
    )
    size_columns = "round_no, side, count(*) AS examples, count(*) FILTER (is_mirrored) AS mirrored"
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/side_sizes"),
        conn.sql(f"SELECT {size_columns} FROM wanted GROUP BY ALL").to_arrow_table(),
    )


def test_only_first_training_plays_per_split_are_mirrored(spark, awkward_dir):
    examples = training_sets.round_training_sets(
        spark, awkward_dir, mirrored_plays=30
    ).toPandas()
    for _, split in examples.sort_values(["game_id", "play_id"]).groupby("round_no"):
        originals = split[(split.side == "train") & ~split.is_mirrored][
            ["game_id", "play_id"]
        ]
        mirrored = split[split.is_mirrored][["game_id", "play_id"]]
        assert len(originals) > 30
        np.testing.assert_array_equal(mirrored, originals[:30])


def test_jitter_can_be_disabled_for_validation_set(spark, awkward_dir, tmp_path):
    training_sets.round_training_sets(
        spark, awkward_dir, str(tmp_path), jitter_validation=False
    )
    original_df = spark.createDataFrame(
        run_reference_query("assemble_examples", awkward_dir).drop("side")
    )
    changed_df = spark.read.parquet(f"{tmp_path}/examples").join(
        original_df, original_df.columns, "left_anti"
    )
    assert changed_df.select("side").distinct().collect() == [("train",)]


def test_split_sizes_count_usable_plays(spark, awkward_dir):
    conn = connect_duckdb(awkward_dir)
    conn.register("splits", training_sets.split_games(spark, awkward_dir).toArrow())
    expected = conn.sql(
        f"""
        SELECT round_no, splits.side, count(DISTINCT game_id) AS games, count(*) AS plays
        FROM ({sql.load_statement("usable_plays")}) JOIN splits USING (game_id) GROUP BY ALL"""
    )
    assert_same_rows(
        training_sets.split_sizes(spark, awkward_dir), expected.to_arrow_table()
    )


def test_append_mirrored_respects_limit(spark, awkward_dir):
    query = sql.load_statement("append_mirrored").replace("LIMIT 5000", "LIMIT 30")
    expected = connect_duckdb(awkward_dir).sql(query).to_arrow_table()
    assert_same_rows(
        training_sets.append_mirrored(spark, awkward_dir, mirrored_plays=30), expected
    )
