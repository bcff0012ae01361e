"""Jobs that ensemble and evaluate forecasts submitted by external models."""

from pyspark.sql import DataFrame, SparkSession

from yardcast.operators import blending, evaluation, examples, forecasts, sampling
from yardcast.operators.features import LABEL_AGG
from yardcast.operators.pressure import defender_pressure
from yardcast.sources.play_table import read_plays
from yardcast.sources.tables import read_table
from yardcast.sources.workspace import Workspace


def ensemble_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average each play's forecasts and convert the mean to a cumulative distribution.

    Writes invalid submissions and their rejection reasons to ``invalid_forecasts``.
    """
    invalid_df = forecasts.invalid_forecasts(_read_stored_forecasts(spark, data_dir))
    Workspace.open(spark, out_dir).write("invalid_forecasts", invalid_df)
    return forecasts.with_cdf(
        forecasts.ensemble_mean(_read_stored_forecasts(spark, data_dir))
    )


def forecast_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each play's mean forecast: mode, expected gain, median and 80% interval."""
    return forecasts.summarise_forecasts(
        forecasts.ensemble_mean(_read_stored_forecasts(spark, data_dir))
    )


def forecaster_crps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each forecaster by its mean continuous ranked probability score (CRPS)."""
    return evaluation.mean_crps(_score_forecasts(spark, data_dir))


def forecaster_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each forecaster by cross-entropy, unweighted and weighted by the error of its mode."""
    return evaluation.mean_log_loss(_score_forecasts(spark, data_dir))


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each forecaster's CRPS on its training games and on its held-out games."""
    game_lists_df = read_table(spark, data_dir, "game_lists")
    return evaluation.crps_by_split(_score_forecasts(spark, data_dir), game_lists_df)


def ensemble_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ensemble's gain over each forecaster, and each one's leave-one-out impact."""
    return evaluation.evaluate_ensemble_gain(
        _read_stored_forecasts(spark, data_dir), _labels(spark, data_dir)
    )


def histogram_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the no-skill baseline (the training set's histogram of gains) on held-out games."""
    labels_df = examples.get_play_labels(
        read_table(spark, data_dir, "tracking")
    ).filter(examples.IS_VALID_EXAMPLE)
    split_df = sampling.with_holdout_split(
        labels_df, read_table(spark, data_dir, "game_lists")
    )
    return evaluation.evaluate_histogram_baseline(split_df)


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forecaster's cumulative probabilities with observed frequencies at each gain."""
    return evaluation.calibration(_score_forecasts(spark, data_dir))


def crps_by_situation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean forecast's CRPS and bias by season, down and defensive pressure."""
    situation_aggs = {"season": "max(season)", "down": "max(down)", **LABEL_AGG}
    plays_df = read_plays(spark, data_dir).apply(defender_pressure, also=situation_aggs)
    ensemble_df = forecasts.ensemble_mean(_read_stored_forecasts(spark, data_dir))
    return evaluation.crps_by_factor(
        evaluation.with_scores(ensemble_df, examples.filter_labelled_plays(plays_df))
    )


def worst_forecasts(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """List the plays on which the mean forecast scored worst, for review."""
    ensemble_df = forecasts.ensemble_mean(_read_stored_forecasts(spark, data_dir))
    return evaluation.worst_plays(
        evaluation.with_scores(ensemble_df, _labels(spark, data_dir)), count
    )


def fit_ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit forecaster weights that minimize CRPS, and compare the blend with the unweighted mean."""
    return blending.fit_blend_weights(_score_forecasts(spark, data_dir))


def bootstrap_crps(
    spark: SparkSession, data_dir: str, resamples: int = 1000
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each forecaster's CRPS by resampling whole games."""
    return evaluation.bootstrap_intervals(_score_forecasts(spark, data_dir), resamples)


def _read_stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_forecasts")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples.get_valid_labels(read_table(spark, data_dir, "tracking"))


def _score_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_df = forecasts.get_latest_valid_forecasts(
        _read_stored_forecasts(spark, data_dir)
    )
    return evaluation.with_scores(latest_df, _labels(spark, data_dir))
