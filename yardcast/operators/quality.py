"""Data quality reports: invalid plays, unparseable text and raw game condition values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from yardcast.functions import text
from yardcast.functions.sql import value_if
from yardcast.operators import cleaning
from yardcast.operators.examples import PLAY_STATUS_SQL
from yardcast.operators.features import CARRIER_ROWS_AGG, LABEL_AGG
from yardcast.operators.frames import extend, aggregate_by_key
from yardcast.operators.groups import SkewAwareGroups, lookup_join
from yardcast.schema import PLAY_KEY


def count_text_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows and distinct games for each combination of raw values in ``columns``."""
    return aggregate_by_key(
        rows, columns, {"row_count": "count(*)", "games": "count(DISTINCT game_id)"}
    )


def profile_plays(rows: DataFrame) -> DataFrame:
    """Compute each play's counts, label and validation status (``verdict``) for training."""
    play_aggs = {
        "row_count": "count(*)",
        "player_count": "count(DISTINCT player_id)",
        **CARRIER_ROWS_AGG,
        "offense_rows": "count_if(on_offense)",
        **LABEL_AGG,
    }
    return extend(
        aggregate_by_key(cleaning.with_roles(rows), PLAY_KEY, play_aggs),
        {"verdict": PLAY_STATUS_SQL},
    )


def with_shared_id_flag(plays: DataFrame) -> DataFrame:
    """Flag plays whose id also occurs in another game. One id may occur in every game."""
    play_id_groups = SkewAwareGroups.of(plays, ("play_id",))
    counts_df = play_id_groups.attach(plays, {"games_with_id": "count(*)"})
    return extend(counts_df, {"shared_play_id": "games_with_id > 1"}).drop(
        "games_with_id"
    )


def get_invalid_play_rows(rows: DataFrame, plays: DataFrame) -> DataFrame:
    """Return the player rows of plays whose ``verdict`` is not ``ok``, with that column added."""
    invalid_df = plays.filter("verdict <> 'ok'").select(*PLAY_KEY, "verdict")
    return lookup_join(rows, invalid_df, PLAY_KEY, "row_order").selectExpr(
        *rows.columns, "verdict"
    )


def find_unparseable_values(rows: DataFrame) -> DataFrame:
    """Return the raw values that cleaning turns into null, with affected row and play counts."""
    player_parse_exprs = {
        "player_height": text.parse_height_inches("player_height"),
        "player_birth_date": text.parse_month_first_date("player_birth_date"),
    }
    play_parse_exprs = {
        "game_clock": text.parse_clock_seconds("game_clock"),
        "time_handoff": text.parse_timestamp_date("time_handoff"),
        "stadium_type": "open_air",
        "wind_speed": "wind_mph",
    }
    columns = [*player_parse_exprs, *play_parse_exprs]

    def nullify_parseable(parse_exprs: dict[str, str]) -> dict[str, str]:
        return {
            name: value_if(f"{expr} IS NULL", name)
            for name, expr in parse_exprs.items()
        }

    # Nulling parseable player values lets a play's rows collapse, so play values are parsed once.
    masked_df = extend(rows, nullify_parseable(player_parse_exprs))
    grouped_df = aggregate_by_key(
        masked_df,
        [*PLAY_KEY, *columns],
        {"row_count": "count(*)", "first_row": "min(row_order)"},
    )
    parsed_df = extend(
        cleaning.with_wind(cleaning.with_venue(grouped_df)),
        nullify_parseable(play_parse_exprs),
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in columns)
    unpivoted_df = parsed_df.selectExpr(
        "*", f"stack({len(columns)}, {stack_args}) AS (column_name, raw_text)"
    )
    return aggregate_by_key(
        unpivoted_df.filter("raw_text IS NOT NULL"),
        ["column_name", "raw_text"],
        {
            "row_count": "sum(row_count)",
            "plays": f"count(DISTINCT {', '.join(PLAY_KEY)})",
            "first_row": "min(first_row)",
        },
    )
