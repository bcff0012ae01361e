"""Validation, deduplication, ensembling and summary statistics for submitted forecasts."""

from pyspark.sql import DataFrame

from yardcast.functions import distributions
from yardcast.functions.arrays import pmf_to_cdf
from yardcast.functions.sql import to_select_exprs
from yardcast.operators.frames import extend, aggregate_by_key
from yardcast.operators.groups import SkewAwareGroups
from yardcast.operators.tasks import limit_arrow_batch_size
from yardcast.schema import PLAY_KEY

FORECAST_KEY = (*PLAY_KEY, "forecaster")
SUMMARY_PERCENTILES = (10, 50, 90)


def invalid_forecasts(submissions: DataFrame) -> DataFrame:
    """Return the submissions whose PMF fails validation, with the ``reason``."""
    return extend(
        submissions, {"reason": distributions.pmf_validation_error("pmf")}
    ).filter("reason IS NOT NULL")


def measure_submission_groups(submissions: DataFrame) -> SkewAwareGroups:
    """Count the submissions per play to detect hot keys."""
    return SkewAwareGroups.of(submissions)


def get_latest_valid_forecasts(
    submissions: DataFrame, groups: SkewAwareGroups | None = None
) -> DataFrame:
    """Return the latest valid forecast per play and forecaster.

    An invalid submission never supersedes an earlier valid one.
    """
    groups = groups or measure_submission_groups(submissions)
    valid_forecasts = submissions.filter(
        f"{distributions.pmf_validation_error('pmf')} IS NULL"
    )
    latest_aggs = {"forecast_id": "max(forecast_id)", "pmf": "max_by(pmf, forecast_id)"}
    return aggregate_by_key(groups.gather(valid_forecasts), FORECAST_KEY, latest_aggs)


def pool_forecasts(latest_forecasts: DataFrame, groups: SkewAwareGroups) -> DataFrame:
    """Aggregate each play's forecasts into a ``members`` count, ``pmf_total`` and mean ``pmf``.

    Missing forecasters are excluded from the mean rather than treated as zeros.
    """
    sum_pmfs = (
        distributions.sum_per_bin_of_few if groups.small else distributions.sum_per_bin
    )
    totals = aggregate_by_key(
        latest_forecasts,
        PLAY_KEY,
        {"members": "int(count(*))", "pmf_total": sum_pmfs("pmf")},
    )
    return extend(totals, {"pmf": "transform(pmf_total, total -> total / members)"})


def ensemble_mean(submissions: DataFrame) -> DataFrame:
    """Compute each play's number of ensemble ``members`` and their unweighted mean ``pmf``."""
    groups = measure_submission_groups(submissions)
    return pool_forecasts(get_latest_valid_forecasts(submissions, groups), groups).drop(
        "pmf_total"
    )


def with_cdf(forecasts: DataFrame) -> DataFrame:
    """Add a ``cdf`` column computed from ``pmf``."""
    limit_arrow_batch_size(forecasts.sparkSession)
    return forecasts.withColumn("cdf", pmf_to_cdf("pmf"))


def summarise_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the mode, mean, median and 80% prediction interval of each play's forecast."""
    summary_exprs = {
        "modal_yards": distributions.modal_yards("pmf"),
        "modal_chance": "array_max(pmf)",
        "expected_yards": distributions.expected_yards("pmf"),
        **{
            f"p{percentile}_yards": distributions.quantile_yards(
                "cdf", percentile / 100
            )
            for percentile in SUMMARY_PERCENTILES
        },
    }
    return with_cdf(forecasts).selectExpr(*PLAY_KEY, *to_select_exprs(summary_exprs))
