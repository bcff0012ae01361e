"""Analytics jobs: rushing yardage, and distributions of tracking readings and features."""

from pyspark.sql import DataFrame, SparkSession

from yardcast.operators import deliveries, insights, profiling
from yardcast.operators.features import unpivot_features, play_features
from yardcast.sources.play_table import read_plays
from yardcast.sources.tables import read_table
from yardcast.sources.workspace import Workspace

_FEATURE_PERCENTILES = (1, 25, 50, 75, 99)
_MOTION_PERCENTILES = (1, 50, 90, 99)


def yards_by_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize yards gained by the number of defenders within two yards of the ball carrier."""
    return insights.gains_by_pressure(
        read_plays(spark, data_dir).apply(insights.labelled_pressure)
    )


def rusher_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate ball carriers by yards gained, both raw and relative to runs under the same pressure."""
    carries_df = read_plays(spark, data_dir).apply(insights.carries)
    return insights.compute_rusher_ratings(
        Workspace.open(spark).save("carries", carries_df)
    )


def occupancy_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each side's occupancy of the cells around the carrier, and those plays' gains."""
    return insights.compute_cell_occupancy(
        read_plays(spark, data_dir).apply(insights.occupied_cells)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature between the labelled plays and the feed to detect drift."""
    feed_df = deliveries.deduplicate_deliveries(
        read_table(spark, data_dir, "play_feed")
    )
    return profiling.compute_feature_drift(
        read_plays(spark, data_dir).apply(play_features),
        play_features(deliveries.explode_players(feed_df), deliveries.DELIVERY_GROUPS),
    )


def orientation_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the 2017 orientation correction by comparing players' orientation and heading."""
    return profiling.compute_orientation_errors(read_table(spark, data_dir, "tracking"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of all features, to check how well the fixed scaling fits the data."""
    values_df = unpivot_features(read_plays(spark, data_dir).apply(play_features))
    return profiling.approximate_quantiles(
        values_df, ["feature"], _FEATURE_PERCENTILES, "plays"
    )


def approx_motion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of speed, acceleration and distance moved, by season and side."""
    readings_df = profiling.unpivot_motion_readings(
        read_table(spark, data_dir, "tracking")
    )
    group_cols = ["season", "on_offense", "reading"]
    return profiling.approximate_quantiles(
        readings_df, group_cols, _MOTION_PERCENTILES, "value_count"
    )


def approx_season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate game, play, player and carrier counts per season, to size splits and training."""
    return profiling.count_by_season(read_table(spark, data_dir, "tracking"))
