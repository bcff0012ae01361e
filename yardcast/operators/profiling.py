"""Profiling of sensor readings and features, to detect sensor changes and drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardcast.functions.field import angle_difference
from yardcast.functions.numeric import finite_or_null
from yardcast.functions.sql import array_of, double_literal
from yardcast.operators import cleaning
from yardcast.operators.features import FEATURES_SCHEMA, unpivot_features
from yardcast.operators.frames import create_small_dataframe, aggregate_by_key
from yardcast.operators.tiles import MEASUREMENT_DIVISORS

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# The theta sketch retains the 2 ** 14 smallest hashes, for a standard error of 0.8%. Unlike
# ``hll_sketch_agg``, its distinct count estimate does not depend on row order or partitioning.
SKETCH_BITS = 14

_TRAIN_PROFILE_AGGS = {
    "train_min": "min(value)",
    "train_max": "max(value)",
    "train_mean": "avg(value)",
    "train_sd": "stddev_pop(value)",
}
_FEED_PROFILE_AGGS = {
    "feed_mean": "avg(value)",
    "feed_sd": "stddev_pop(value)",
    "feed_outside": "count_if(value < train_min OR value > train_max)",
}


def approximate_quantiles(
    df: DataFrame, key_cols: Sequence[str], percentiles: Sequence[int], count_col: str
) -> DataFrame:
    """Return a sketch-based ``estimate`` of each percentile (``pct``) of ``value`` per key."""
    fractions = array_of(double_literal(percentile / 100) for percentile in percentiles)
    estimates_expr = f"percentile_approx(value, {fractions}, {QUANTILE_ACCURACY})"
    estimates_df = aggregate_by_key(
        df, key_cols, {count_col: "count(*)", "estimates": estimates_expr}
    )
    percentile_map = f"map_from_arrays({array_of(map(str, percentiles))}, estimates)"
    quantiles_df = estimates_df.selectExpr(
        "*", f"explode({percentile_map}) AS (pct, estimate)"
    )
    return quantiles_df.selectExpr(*key_cols, "pct", count_col, "estimate")


def unpivot_motion_readings(rows: DataFrame) -> DataFrame:
    """Unpivot finite readings to rows of ``season``, ``on_offense``, ``reading`` and ``value``."""
    stack_args = ", ".join(
        f"'{name}', {finite_or_null(name)}" for name in MEASUREMENT_DIVISORS
    )
    readings_df = cleaning.with_roles(rows).selectExpr(
        "season",
        "on_offense",
        f"stack({len(MEASUREMENT_DIVISORS)}, {stack_args}) AS (reading, value)",
    )
    return readings_df.filter("value IS NOT NULL")


def count_by_season(rows: DataFrame) -> DataFrame:
    """Count rows per season, and estimate its distinct games, plays, players and rushers."""
    id_exprs = {
        "games": "game_id",
        "plays": "xxhash64(game_id, play_id)",
        "players": "player_id",
        "rushers": "rusher_id",
    }
    distinct_count_aggs = {
        name: f"theta_sketch_estimate(theta_sketch_agg({expr}, {SKETCH_BITS}))"
        for name, expr in id_exprs.items()
    }
    return aggregate_by_key(
        rows, ["season"], {"row_count": "count(*)", **distinct_count_aggs}
    )


def compute_orientation_errors(rows: DataFrame) -> DataFrame:
    """Compute the mean angle between orientation and heading per season, raw and corrected."""
    angles_df = cleaning.with_standardized_coordinates(rows).dropna(
        subset=["orientation_std", "dir_std"]
    )
    error_aggs = {
        "row_count": "count(*)",
        "raw_gap": f"avg({angle_difference('orientation', 'dir')})",
        "corrected_gap": f"avg({angle_difference('orientation_std', 'dir_std')})",
    }
    return aggregate_by_key(angles_df, ["season"], error_aggs)


def compute_feature_drift(training_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Compare feature statistics between two tables, always returning one row per feature."""
    # The training profile has only one row per feature and is used twice, so collect it once.
    profile_rows = aggregate_by_key(
        unpivot_features(training_df), ["feature"], _TRAIN_PROFILE_AGGS
    ).collect()
    stats_by_feature = {row.feature: row.asDict() for row in profile_rows}
    profile_df = create_small_dataframe(
        training_df.sparkSession,
        (stats_by_feature.get(name, {"feature": name}) for name in FEATURES_SCHEMA),
        {"feature": "string", **dict.fromkeys(_TRAIN_PROFILE_AGGS, "double")},
    )
    joined_df = unpivot_features(feed_df).join(F.broadcast(profile_df), "feature")
    drift_df = profile_df.join(
        aggregate_by_key(joined_df, ["feature"], _FEED_PROFILE_AGGS), "feature", "left"
    )
    return drift_df.fillna({"feed_outside": 0})
