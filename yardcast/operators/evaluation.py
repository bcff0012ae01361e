"""Evaluation of forecasts against the actual yards gained.

Most functions take *scored* forecasts, as returned by `with_scores`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardcast.functions import distributions
from yardcast.functions.distributions import NUM_BINS, MAX_GAIN, crps
from yardcast.functions.draws import poisson_count, uniform
from yardcast.functions.sql import double_literal, indicator
from yardcast.operators import forecasts
from yardcast.operators.frames import extend, repartition_for_compute, aggregate_by_key
from yardcast.operators.groups import align
from yardcast.schema import PLAY_KEY

MEAN_SCORE_AGGS = {"plays": "count(*)", "crps": "avg(score)"}
SITUATION_FACTORS = ("season", "down", "within_2", "in_lane")

_FORECASTER_GAME_KEY = ("forecaster", "game_id")
_GAME_ROLLUP_AGGS = {
    "games": "count(*)",
    "plays": "sum(plays)",
    "crps": "sum(total) / sum(plays)",
}


def with_scores(pmfs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join forecasts to their labels and add the CRPS as ``score``."""
    return extend(align(pmfs, labels, PLAY_KEY), {"score": crps("pmf", "label_bin")})


def mean_crps(scored: DataFrame) -> DataFrame:
    """Compute the mean CRPS per forecaster."""
    return aggregate_by_key(scored, ["forecaster"], MEAN_SCORE_AGGS)


def mean_log_loss(scored: DataFrame) -> DataFrame:
    """Compute each forecaster's mean standard and ordinal log loss, and count its correct modes."""
    loss_aggs = {
        "plays": "count(*)",
        "log_loss": f"avg({distributions.log_loss('pmf', 'label_bin')})",
        "ordinal_log_loss": f"avg({distributions.ordinal_log_loss('pmf', 'label_bin')})",
        "modal_hits": f"count_if({distributions.modal_bin('pmf')} = label_bin)",
    }
    return aggregate_by_key(scored, ["forecaster"], loss_aggs)


def crps_by_split(scored: DataFrame, game_lists: DataFrame) -> DataFrame:
    """Compute each forecaster's CRPS on its training and validation games.

    A forecaster's validation games are those listed under its name in ``game_lists``.
    ``side_mean_crps`` weights all forecasters equally, regardless of their play counts.
    """
    holdout_games = game_lists.selectExpr(
        "list_name AS forecaster", "game_id", "'valid' AS side"
    )
    game_scores = align(
        _sum_scores_by_game(scored),
        holdout_games.distinct(),
        _FORECASTER_GAME_KEY,
        "left",
    )
    with_split = extend(game_scores, {"side": "coalesce(side, 'train')"})
    report = aggregate_by_key(with_split, ["forecaster", "side"], _GAME_ROLLUP_AGGS)
    return extend(report, {"side_mean_crps": "avg(crps) OVER (PARTITION BY side)"})


def evaluate_ensemble_gain(submissions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare each forecaster's CRPS with that of the full and the leave-one-out ensemble.

    Only plays with more than one ensemble member are included.
    """
    groups = forecasts.measure_submission_groups(submissions)
    latest_forecasts = forecasts.get_latest_valid_forecasts(submissions, groups)
    ensemble = forecasts.pool_forecasts(latest_forecasts, groups).filter("members > 1")
    ensemble_scores = (
        with_scores(ensemble, labels)
        .withColumnRenamed("score", "ensemble_score")
        .drop("pmf")
    )
    leave_one_out_pmf = (
        "zip_with(pmf_total, pmf, (total, own) -> (total - own) / (members - 1))"
    )
    comparison = extend(
        align(latest_forecasts, ensemble_scores, PLAY_KEY),
        {"others_pmf": leave_one_out_pmf},
    )
    score_aggs = {
        "plays": "count(*)",
        "own_crps": f"avg({crps('pmf', 'label_bin')})",
        "ensemble_crps": "avg(ensemble_score)",
        "others_crps": f"avg({crps('others_pmf', 'label_bin')})",
    }
    return aggregate_by_key(comparison, ["forecaster"], score_aggs)


def calibration(scored: DataFrame) -> DataFrame:
    """Compute the mean forecast CDF, empirical CDF and Brier score per forecaster and gain."""
    bins = forecasts.with_cdf(scored).selectExpr(
        "*", "posexplode(cdf) AS (bin, chance)"
    )
    outcomes = extend(
        bins, {"gain": f"bin - {MAX_GAIN}", "observed": indicator("label_bin <= bin")}
    )
    calibration_aggs = {
        "plays": "count(*)",
        "forecast_share": "avg(chance)",
        "observed_share": "avg(observed)",
        "bin_error": "avg((chance - observed) * (chance - observed))",
    }
    return aggregate_by_key(outcomes, ["forecaster", "gain"], calibration_aggs)


def crps_by_factor(scored: DataFrame) -> DataFrame:
    """Compute the CRPS and mean actual and expected yards per value of each of `SITUATION_FACTORS`."""
    stack_args = ", ".join(f"'{name}', bigint({name})" for name in SITUATION_FACTORS)
    unpivoted = extend(
        scored, {"expected": distributions.expected_yards("pmf")}
    ).selectExpr(
        "*", f"stack({len(SITUATION_FACTORS)}, {stack_args}) AS (factor, factor_value)"
    )
    mean_aggs = {
        **MEAN_SCORE_AGGS,
        "mean_yards": "avg(yards)",
        "mean_expected": "avg(expected)",
    }
    return aggregate_by_key(unpivoted, ["factor", "factor_value"], mean_aggs)


def worst_plays(scored: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` plays with the highest CRPS, with their rank as ``place``.

    The limit is applied before the ranking window, so only those rows are ranked.
    """
    rounded = extend(scored, {"rank_score": "round(score, 12)"})
    plays = extend(rounded, {"modal_yards": distributions.modal_yards("pmf")}).drop(
        "pmf"
    )
    worst = plays.orderBy(F.desc("rank_score"), *PLAY_KEY).limit(limit)
    rank_expr = (
        f"row_number() OVER (ORDER BY rank_score DESC, {', '.join(PLAY_KEY)}) AS place"
    )
    return worst.selectExpr(
        rank_expr, *PLAY_KEY, "yards", "members", "modal_yards", "score"
    )


def evaluate_histogram_baseline(plays: DataFrame) -> DataFrame:
    """Use the training label histogram as a forecast and compute its validation error per gain.

    Both depend only on the label counts, so the unpartitioned windows process just 199 rows.
    """
    all_bins = plays.sparkSession.range(NUM_BINS, numPartitions=1).selectExpr(
        "int(id) AS label_bin"
    )
    labels = plays.select("label_bin", "side").unionByName(
        all_bins, allowMissingColumns=True
    )
    count_aggs = {
        f"{split}_plays": f"count_if(side = '{split}')" for split in ("train", "valid")
    }

    def empirical_cdf_expr(column: str) -> str:
        return f"try_divide(sum({column}) OVER (ORDER BY label_bin), sum({column}) OVER ())"

    cdfs = extend(
        aggregate_by_key(labels, ["label_bin"], count_aggs),
        {
            "cdf": empirical_cdf_expr("train_plays"),
            "observed": empirical_cdf_expr("valid_plays"),
        },
    )
    bin_error_expr = "observed * pow(1 - cdf, 2) + (1 - observed) * pow(cdf, 2)"
    return extend(cdfs, {"bin_error": bin_error_expr}).selectExpr(
        f"label_bin - {MAX_GAIN} AS gain",
        *count_aggs,
        "cdf",
        "bin_error",
        "avg(bin_error) OVER () AS valid_crps",
    )


def bootstrap_intervals(
    scored: DataFrame,
    num_resamples: int = 1000,
    confidence_level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute a confidence interval for each forecaster's CRPS by resampling whole games.

    Uses the Poisson bootstrap: each game gets an independent Poisson(1) weight in each resample,
    so no task needs the full list of games and one aggregation computes all resamples.
    Resample 0 gives every game a weight of 1 and provides the point estimate.
    """
    game_scores = repartition_for_compute(
        _sum_scores_by_game(scored), _FORECASTER_GAME_KEY
    )
    replicated = game_scores.selectExpr(
        "*", f"explode(sequence(0, {num_resamples})) AS resample"
    )
    weighted = extend(
        replicated,
        {
            "draw": uniform("bootstrap", seed, "game_id", "resample"),
            "times": f"if(resample = 0, 1, {poisson_count('draw')})",
        },
    ).filter("times > 0")
    resample_scores = aggregate_by_key(
        weighted,
        ["forecaster", "resample"],
        {
            **_GAME_ROLLUP_AGGS,
            "crps": "sum(times * total) / sum(times * plays)",
            "best": "min(total / plays)",
            "worst": "max(total / plays)",
        },
    )

    def bound_expr(probability: float) -> str:
        quantile = (
            f"percentile(if(resample > 0, crps, NULL), {double_literal(probability)})"
        )
        return f"least(greatest({quantile}, min(best)), max(worst))"

    estimate_aggs = {name: f"min_by({name}, resample)" for name in _GAME_ROLLUP_AGGS}
    interval_aggs = {
        "crps_low": bound_expr((1 - confidence_level) / 2),
        "crps_high": bound_expr((1 + confidence_level) / 2),
    }
    return aggregate_by_key(
        resample_scores, ["forecaster"], estimate_aggs | interval_aggs
    )


def _sum_scores_by_game(scored: DataFrame) -> DataFrame:
    return aggregate_by_key(
        scored, _FORECASTER_GAME_KEY, {"plays": "count(*)", "total": "sum(score)"}
    )
