"""Cleaning jobs that return one output row per tracking row."""

from pyspark.sql import DataFrame, SparkSession

from yardcast.functions import field
from yardcast.functions.sql import to_select_exprs
from yardcast.operators import cleaning, pressure
from yardcast.schema import PLAY_KEY
from yardcast.session import limit_codegen_method_size
from yardcast.sources.play_table import read_plays
from yardcast.sources.tables import read_table
from yardcast.sources.workspace import Workspace

_ROLE_COLUMNS = (
    "home_abbr",
    "visitor_abbr",
    "offense_side",
    "on_offense",
    "is_carrier",
)
_STANDARDIZED_COLUMNS = ("to_left", "x_std", "y_std", "dir_std", "orientation_std")
_SITUATION_COLUMNS = (
    "yards_from_own_goal",
    "yards_to_touchdown",
    "quarter_clock",
    "game_time",
    "is_home",
    "offense_score",
    "offense_lead",
    *(f"quarter_{quarter}" for quarter in cleaning.QUARTERS),
    *(f"down_{down}" for down in cleaning.DOWNS),
)
_PROFILE_COLUMNS = (
    "height_inches",
    "age",
    *(f"jersey_{role}" for role in cleaning.JERSEY_BANDS),
    *(f"pos_{group}" for group in cleaning.POSITION_GROUPS),
)
_CONDITION_COLUMNS = cleaning.CONDITION_COLUMNS
_DISPLACEMENT_COLUMNS = tuple(
    f"displacement_{seconds}" for seconds in cleaning.DISPLACEMENT_HORIZONS
)
_POSITION_COLUMNS = tuple(
    f"{axis}_{seconds}" for seconds in cleaning.POSITION_HORIZONS for axis in "xy"
)
_OFFSET_COLUMNS = (
    "carrier_x",
    "carrier_y",
    "dx",
    "dy",
    "carrier_dist",
    "lane_gap",
    "in_front",
)


def clean_tracking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean every player row: roles, standardized coordinates, parsed text and carrier offsets.

    Writes ``cleaned``, with both input and derived columns. Values that cannot be derived stay
    null; nothing is imputed, scaled or rounded.
    """
    rows = read_plays(spark, data_dir).apply(pressure.clean_rows)
    with limit_codegen_method_size(spark):
        cleaned_df = Workspace.open(spark, out_dir).save("cleaned", rows)
    derived_cols = (
        _ROLE_COLUMNS
        + _STANDARDIZED_COLUMNS
        + _SITUATION_COLUMNS
        + _PROFILE_COLUMNS
        + _CONDITION_COLUMNS
        + _DISPLACEMENT_COLUMNS
        + _POSITION_COLUMNS
    )
    return cleaned_df.selectExpr(
        "row_order", *PLAY_KEY, "player_id", *derived_cols, *_OFFSET_COLUMNS
    )


def player_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize team codes, and flag each row as offense, defense or ball carrier."""
    rows = cleaning.with_roles(read_table(spark, data_dir, "tracking"))
    return rows.selectExpr("row_order", *_ROLE_COLUMNS)


def standardize_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize positions and angles so the offense moves right from its own goal line."""
    rows = cleaning.with_standardized_coordinates(
        read_table(spark, data_dir, "tracking")
    )
    return rows.selectExpr("row_order", *_STANDARDIZED_COLUMNS)


def game_situation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive field position, clock, score, quarter and down from the offense's point of view."""
    rows = cleaning.with_roles(read_table(spark, data_dir, "tracking"))
    return cleaning.with_game_situation(rows).selectExpr(
        "row_order", *_SITUATION_COLUMNS
    )


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each player's height and age, and flag jersey number ranges and position groups."""
    rows = cleaning.with_player_profile(read_table(spark, data_dir, "tracking"))
    return rows.selectExpr("row_order", *_PROFILE_COLUMNS)


def projected_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each player's displacement and position, using the same logic as the model features."""
    rows = cleaning.with_standardized_coordinates(
        read_table(spark, data_dir, "tracking")
    )
    return cleaning.with_projections(rows).selectExpr(
        "row_order", *_DISPLACEMENT_COLUMNS, *_POSITION_COLUMNS
    )


def true_heading_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project positions treating headings as degrees, and measure the default projection's error."""
    rows = cleaning.with_standardized_coordinates(
        read_table(spark, data_dir, "tracking")
    )
    default_df = cleaning.with_projections(rows)
    comparison_df = cleaning.with_projections(
        default_df.drop(*_DISPLACEMENT_COLUMNS), convert_degrees=True, prefix="true_"
    )
    drift_exprs = {
        f"drift_{seconds}": field.length(
            *(f"true_{axis}_{seconds} - {axis}_{seconds}" for axis in "xy")
        )
        for seconds in cleaning.POSITION_HORIZONS
    }
    return comparison_df.selectExpr(
        "row_order",
        *(f"true_{name}" for name in _POSITION_COLUMNS),
        *to_select_exprs(drift_exprs),
    )


def carrier_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's offset, distance and running lane gap relative to the ball carrier."""
    players = read_plays(spark, data_dir).map(cleaning.standardize)
    offsets_df = players.apply(pressure.with_carrier_offsets)
    return offsets_df.selectExpr("row_order", *PLAY_KEY, *_OFFSET_COLUMNS)
