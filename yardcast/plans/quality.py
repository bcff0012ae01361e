"""Jobs that report on the quality of the tracking data."""

from pyspark.sql import DataFrame, SparkSession

from yardcast.operators import cleaning, quality
from yardcast.sources.tables import read_table
from yardcast.sources.workspace import Workspace


def surface_and_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw turf and weather pair with its grass and precipitation flags and counts."""
    tracking_df = read_table(spark, data_dir, "tracking")
    value_counts_df = quality.count_text_values(tracking_df, ["turf", "game_weather"])
    return cleaning.with_surface_and_weather(value_counts_df).selectExpr(
        "turf", "game_weather", "grass", "precipitation", "row_count", "games"
    )


def venue_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw stadium type with its normalized value, open-air flag and counts."""
    value_counts_df = quality.count_text_values(
        read_table(spark, data_dir, "tracking"), ["stadium_type"]
    )
    return cleaning.with_venue(value_counts_df).selectExpr(
        "stadium_type", "venue_text", "open_air", "row_count", "games"
    )


def wind_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw wind speed with its parsed value in mph and counts."""
    value_counts_df = quality.count_text_values(
        read_table(spark, data_dir, "tracking"), ["wind_speed"]
    )
    return cleaning.with_wind(value_counts_df).selectExpr(
        "wind_speed", "wind_mph", "row_count", "games"
    )


def validate_plays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check that every play has exactly one ball carrier, a valid label and an unambiguous id.

    Writes ``plays``, and writes the rows of invalid plays, with their verdict, to ``quarantine``.
    """
    workspace = Workspace.open(spark, out_dir)
    tracking_df = read_table(spark, data_dir, "tracking")
    plays_df = workspace.save("plays", quality.profile_plays(tracking_df))
    workspace.write("quarantine", quality.get_invalid_play_rows(tracking_df, plays_df))
    profile_cols = [name for name in plays_df.columns if name != "verdict"]
    return quality.with_shared_id_flag(plays_df).selectExpr(
        *profile_cols, "shared_play_id", "verdict"
    )


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the game clock, height, date, venue and wind speed values that cannot be parsed."""
    return quality.find_unparseable_values(read_table(spark, data_dir, "tracking"))
