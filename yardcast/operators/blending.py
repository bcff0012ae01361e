"""Fit the weighted blend of forecasters that minimizes CRPS.

When the weights sum to 1, a blend's error is the weighted sum of the forecasters' errors. Its CRPS
is therefore the quadratic form ``w' G w``, where the Gram matrix ``G`` holds the mean products of
those errors. Spark aggregates all plays into this small matrix in one pass, and the weights are
solved from it alone.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yardcast.functions.arrays import cdf_errors, from_matrix, to_matrix
from yardcast.functions.distributions import NUM_BINS
from yardcast.operators.frames import cached, create_small_dataframe, aggregate_by_key
from yardcast.operators.groups import salted_join
from yardcast.operators.tasks import map_batches
from yardcast.schema import PLAY_KEY

BLEND_SCHEMA = {
    "forecaster": "string",
    "weight": "double",
    "plays": "bigint",
    "equal_crps": "double",
    "blend_crps": "double",
}

# At this limit, the Gram matrix takes 8 MB and the forecasts for one play take under 2 MB.
MAX_FORECASTERS = 1024

_RELATIVE_TOLERANCE = 1e-10
_MAX_ITERATIONS = 200_000


def fit_blend_weights(scored: DataFrame) -> DataFrame:
    """Fit each forecaster's weight on the plays covered by all forecasters.

    Raises ``ValueError``, before collecting any names to the driver, if there is such a play and
    there are more than `MAX_FORECASTERS` forecasters.
    """
    with cached(
        scored.select(*PLAY_KEY, "forecaster", "label_bin", "pmf")
    ) as forecasts:
        num_forecasters = forecasts.select("forecaster").distinct().count()
        counts_per_play = forecasts.groupBy(*PLAY_KEY).count()
        complete_plays = counts_per_play.filter(f"count = {num_forecasters}")
        if not (num_plays := complete_plays.count()):
            return create_small_dataframe(scored.sparkSession, [], BLEND_SCHEMA)
        if num_forecasters > MAX_FORECASTERS:
            raise ValueError(
                f"a blend has at most {MAX_FORECASTERS} forecasters, not {num_forecasters}"
            )
        common_forecasts = salted_join(
            forecasts,
            complete_plays,
            PLAY_KEY,
            "forecaster",
            "left_semi",
            counts_per_play,
        )
        sorted_forecasters = (
            forecasts.select("forecaster").distinct().orderBy("forecaster")
        )
        names = [row.forecaster for row in sorted_forecasters.collect()]
        gram = _compute_error_gram_matrix(common_forecasts, num_forecasters) / (
            NUM_BINS * num_plays
        )

    weights = minimize_on_simplex(gram)
    equal_crps = float(gram.mean())
    metrics = {
        "plays": num_plays,
        "equal_crps": equal_crps,
        "blend_crps": min(equal_crps, float(weights @ gram @ weights)),
    }
    records = (
        {"forecaster": name, "weight": weight, **metrics}
        for name, weight in zip(names, weights)
    )
    return create_small_dataframe(scored.sparkSession, records, BLEND_SCHEMA)


def minimize_on_simplex(gram: np.ndarray) -> np.ndarray:
    """Return the non-negative weights that sum to 1 and minimize ``w' gram w``.

    Uses pairwise coordinate descent from equal weights. Each step moves the optimal amount from
    the nonzero weight with the largest gradient to the weight with the smallest. The gap between
    those gradients bounds the remaining improvement.
    """
    weights = np.full(len(gram), 1 / len(gram))
    for _ in range(_MAX_ITERATIONS):
        grad = gram @ weights
        target = grad.argmin()
        source = np.where(weights > 0, grad, -np.inf).argmax()
        gap = grad[source] - grad[target]
        if gap <= _RELATIVE_TOLERANCE * (weights @ grad):
            break
        curvature = (
            gram[target, target] + gram[source, source] - 2 * gram[target, source]
        )
        step_size = (
            min(weights[source], gap / curvature) if curvature > 0 else weights[source]
        )
        weights[source] -= step_size
        weights[target] += step_size
    return weights


def _compute_error_gram_matrix(
    forecasts: DataFrame, num_forecasters: int
) -> np.ndarray:
    """Sum the error products of each pair of forecasters. Each must cover every play."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_forecasters, num_forecasters))
        for batch in batches:
            pmfs = to_matrix(batch["pmfs"].flatten(), NUM_BINS).reshape(
                batch.num_rows, num_forecasters, NUM_BINS
            )
            errors = cdf_errors(pmfs, batch["label_bin"].to_numpy()[:, None])
            totals += np.tensordot(errors, errors, axes=([0, 2], [0, 2]))
        yield pa.record_batch({"totals": from_matrix(totals.reshape(1, -1))})

    # The collected list is bounded: each play has one entry per forecaster.
    sorted_pmfs_agg = {"pmfs": "sort_array(collect_list(struct(forecaster, pmf))).pmf"}
    pmfs_per_play = aggregate_by_key(
        forecasts, [*PLAY_KEY, "label_bin"], sorted_pmfs_agg
    ).drop(*PLAY_KEY)
    partial_sums = map_batches(
        pmfs_per_play, compute_partial_gram, {"totals": "array<double>"}
    )
    entries = partial_sums.selectExpr("posexplode(totals) AS (entry, total)")
    sums = aggregate_by_key(entries, ["entry"], {"total": "sum(total)"}).toArrow()
    return (
        sums.sort_by("entry")["total"]
        .to_numpy()
        .reshape(num_forecasters, num_forecasters)
    )
