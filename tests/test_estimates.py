"""Test approximate jobs (sketches, bootstrap intervals and blending) against exact computations."""

import numpy as np
import pytest

from tests.support import connect_duckdb, run_reference_query
from yardcast.operators.blending import (
    MAX_FORECASTERS,
    fit_blend_weights,
    minimize_on_simplex,
)
from yardcast.operators.evaluation import bootstrap_intervals
from yardcast.operators.features import FEATURES_SCHEMA
from yardcast.operators.profiling import count_by_season
from yardcast.plans import evaluation, insights


def assert_is_quantile(estimate, percentile, values):
    assert estimate in set(values)
    assert (values < estimate).sum() <= (percentile / 100 + 0.002) * len(values) + 1
    assert (values <= estimate).sum() >= (percentile / 100 - 0.002) * len(values) - 1


def test_feature_quantiles(spark, sample_dir):
    plays = run_reference_query("play_features", sample_dir).to_pandas()
    rows = insights.approx_feature_quantiles(spark, sample_dir).collect()
    assert (
        len({(row.feature, row.pct) for row in rows})
        == len(rows)
        == 5 * len(FEATURES_SCHEMA)
    )
    for row in rows:
        assert row.plays == len(plays)
        assert_is_quantile(row.estimate, row.pct, plays[row.feature])


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_motion_quantiles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    players = (
        run_reference_query("standard_rows", data_dir).to_pandas().fillna({"season": 0})
    )
    readings = players.melt(
        ["season", "on_offense"], ["speed", "accel", "dis"]
    ).dropna()
    groups = readings.groupby(["season", "on_offense", "variable"]).value
    rows = insights.approx_motion_quantiles(spark, data_dir).collect()
    assert len(rows) == 4 * groups.ngroups
    for row in rows:
        values = groups.get_group((row.season or 0, row.on_offense, row.reading))
        assert row.value_count == len(values)
        assert_is_quantile(row.estimate, row.pct, values)


@pytest.mark.parametrize("data", ["large_dir", "skewed_dir"])
def test_season_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT season, count(*), count(DISTINCT game_id), count(DISTINCT (game_id, play_id)),
            count(DISTINCT player_id), count(DISTINCT rusher_id)
        FROM tracking GROUP BY ALL""")
    expected = {season: counts for season, *counts in exact_counts.fetchall()}
    approx_counts = insights.approx_season_counts(spark, data_dir).collect()
    actual = {season: counts for season, *counts in approx_counts}
    assert actual.keys() == expected.keys()
    for season, (row_count, *estimates) in actual.items():
        assert row_count == expected[season][0]
        assert estimates == pytest.approx(expected[season][1:], rel=0.03)


def test_high_cardinality_estimates_ignore_duplicates_and_partitioning(spark):
    df = spark.range(100_000, numPartitions=1).selectExpr(
        "2018 AS season",
        "id div 4 AS game_id",
        "id % 4 AS play_id",
        "id div 3 AS player_id",
        "bigint(NULL) AS rusher_id",
    )
    counts_df = count_by_season(df)
    duplicated_counts_df = count_by_season(df.union(df).repartition(5))
    estimates = counts_df.drop("season", "row_count").first()
    assert estimates == duplicated_counts_df.drop("season", "row_count").first()
    assert tuple(estimates) == pytest.approx((25_000, 100_000, 33_334, 0), rel=0.03)


def test_bootstrap_interval_matches_normal_approximation_for_many_games(spark):
    scored_df = spark.range(6000).selectExpr(
        "'only' AS forecaster",
        "id div 6 AS game_id",
        "pmod(hash(id div 6), 100) / 1000 AS score",
    )
    game_means = scored_df.toPandas().groupby("game_id").score.mean()
    std_error = game_means.std(ddof=0) / np.sqrt(len(game_means))
    interval = bootstrap_intervals(scored_df).first()
    expected = (
        game_means.mean() - 1.96 * std_error,
        game_means.mean() + 1.96 * std_error,
    )
    assert (interval.crps_low, interval.crps_high) == pytest.approx(
        expected, abs=0.4 * std_error
    )


def test_fitted_blend_minimizes_crps(spark, sample_dir):
    bins = (
        run_reference_query("scored_bins", sample_dir)
        .to_pandas()
        .eval("error = forecast - observed")
    )
    errors = bins.pivot(
        index=["game_id", "play_id", "gain"], columns="forecaster", values="error"
    )
    errors = errors.dropna()
    blend = (
        evaluation.fit_ensemble_weights(spark, sample_dir)
        .toPandas()
        .set_index("forecaster")
    )
    assert set(blend.plays) == {len(errors) // 199}
    assert blend.weight.min() >= 0 and blend.weight.sum() == pytest.approx(1, abs=1e-12)

    blended_errors = errors @ blend.weight
    np.testing.assert_allclose(blend.blend_crps, np.mean(blended_errors**2))
    np.testing.assert_allclose(blend.equal_crps, np.mean(errors.mean(axis=1) ** 2))
    # CRPS is convex, so the blend is optimal if shifting weight to any one forecaster does not lower it.
    assert (
        errors.mul(blended_errors, axis=0).mean()
        >= np.mean(blended_errors**2) * (1 - 1e-8)
    ).all()


@pytest.mark.parametrize("common_plays", [0, 1])
def test_blend_supports_hundreds_of_forecasters(spark, common_plays):
    # Each forecaster puts all probability on one yardage bin, and only the first is correct.
    scored_df = spark.range(300).selectExpr(
        "1L AS game_id",
        f"if({common_plays} = 1, 0, id) AS play_id",
        "format_string('model %03d', id) AS forecaster",
        "0 AS label_bin",
        "transform(sequence(0, 198), bin -> float(bin = least(id, 198))) AS pmf",
    )
    blend = fit_blend_weights(scored_df).orderBy("forecaster").collect()
    assert len(blend) == 300 * common_plays
    for row in blend:
        assert row.weight == pytest.approx(
            float(row.forecaster == "model 000"), abs=1e-6
        )
        assert row.plays == 1 and row.blend_crps < 1e-12 < row.equal_crps


@pytest.mark.parametrize(
    "errors, weights",
    [
        ([[1, 0], [0, 2]], [0.8, 0.2]),
        ([[1, 1], [2, 2], [3, 3]], [1, 0, 0]),
        ([[1, 2], [1, 2]], [0.5, 0.5]),
        ([[1, 0], [-3, 0]], [0.75, 0.25]),
        ([[0, 0]], [1]),
    ],
    ids=["independent", "dominated", "identical", "cancelling", "perfect"],
)
def test_blend_weights_match_known_solutions(errors, weights):
    errors = np.array(errors, float)
    np.testing.assert_allclose(
        minimize_on_simplex(errors @ errors.T), weights, atol=1e-9
    )


def test_blend_rejects_too_many_forecasters(spark):
    play_exprs = (
        "1L AS game_id",
        "1L AS play_id",
        "0 AS label_bin",
        "array_repeat(0F, 199) AS pmf",
    )
    scored_df = spark.range(MAX_FORECASTERS + 1).selectExpr(
        "string(id) AS forecaster", *play_exprs
    )
    with pytest.raises(ValueError, match="at most"):
        fit_blend_weights(scored_df)
