"""Game-level dataset splits, and training data augmentation with jitter and mirroring.

An ensemble is trained in several rounds, numbered from 0. Each round has its own seed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from yardcast.functions.draws import uniform
from yardcast.functions.sql import SqlExpr, array_of, double_literal, quoted
from yardcast.operators import tiles
from yardcast.operators.frames import extend
from yardcast.operators.groups import lookup_join
from yardcast.operators.membership import semi_join
from yardcast.operators.numbering import add_sorted_row_numbers
from yardcast.schema import GAME_KEY, PLAY_KEY
from yardcast.sources.workspace import Workspace

ROUNDS = (0, 1, 2, 3, 4)
FIRST_ROUND_SEED = 2021
TRAIN_FRACTION = 0.8

OUTER_SEED = 2020
OUTER_TRAIN_FRACTION = 0.9

MIRRORED_PLAYS = 5000
HOLDOUT_LIST = "holdout"

# In a top-k query, each core sends at most this many keys to a single task.
MAX_TOP_PLAYS = 10_000


@dataclass(frozen=True)
class AugmentationConfig:
    """Data augmentation settings for the members of an ensemble."""

    # Whether each member's jitter is added on top of that of the preceding members.
    cumulative: bool = True
    # Whether tiles in the validation split are also jittered.
    jitter_validation: bool = True
    mirrored_plays: int = MIRRORED_PLAYS


def replicate_per_round(df: DataFrame, rounds: Sequence[int] = ROUNDS) -> DataFrame:
    """Replicate every row once per ``round_no``."""
    return df.selectExpr(f"explode({array_of(map(str, rounds))}) AS round_no", "*")


def with_round_split(
    df: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add the random ``draw`` and train/validation ``side`` for each game and ``round_no``.

    These are independent random splits, not folds: validation sets may overlap or be empty.
    """
    return _assign_split(df, f"{FIRST_ROUND_SEED} + round_no", train_fraction, "valid")


def with_outer_split(
    df: DataFrame, train_fraction: float = OUTER_TRAIN_FRACTION
) -> DataFrame:
    """Add the random ``draw`` and ``side`` that hold out some games as the final test set."""
    return _assign_split(df, OUTER_SEED, train_fraction, "test")


def get_listed_games(game_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the distinct game ids in the named list."""
    listed_df = game_lists.filter(
        f"list_name = {quoted(list_name)} AND game_id IS NOT NULL"
    )
    return listed_df.select("game_id").distinct()


def filter_by_games(rows: DataFrame, games: DataFrame) -> DataFrame:
    """Filter player rows to the given games, which must be distinct."""
    return semi_join(rows, games.select(*GAME_KEY), "row_order").selectExpr(
        *rows.columns
    )


def with_holdout_split(
    plays: DataFrame,
    game_lists: DataFrame,
    list_name: str = HOLDOUT_LIST,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Add each play's ``side``: ``valid`` if its game is on the list, else ``train``.

    If the list is too large to broadcast, rows are first counted per game. Pass the underlying
    player ``rows`` for that count to avoid computing the plays twice.
    """
    holdout_df = get_listed_games(game_lists, list_name).selectExpr(
        "game_id", "'valid' AS side"
    )
    game_counts_df = (plays if rows is None else rows).groupBy(*GAME_KEY).count()
    joined_df = lookup_join(
        plays, holdout_df, GAME_KEY, "play_id", "left", game_counts_df
    )
    return extend(joined_df, {"side": "coalesce(side, 'train')"})


def with_jitter(
    players: DataFrame, rounds: Sequence[int] = ROUNDS, cumulative: bool = True
) -> DataFrame:
    """Replicate standardized rows per ``round_no``, adding jittered ``x_moved`` and ``y_moved``.

    The noise is uniform in [-0.5, 0.5) yards on each axis. If ``cumulative``, it is added to the
    noise of all lower round numbers; otherwise it is applied to the original position.
    """
    jitter_exprs = {
        f"{axis}_moved": jittered(axis, f"{axis}_std", rounds, cumulative)
        for axis in "xy"
    }
    return extend(replicate_per_round(players, rounds), jitter_exprs)


def jittered(
    axis: str,
    position: SqlExpr,
    rounds: Sequence[int],
    cumulative: bool,
    row_id: SqlExpr = "row_order",
) -> SqlExpr:
    """Build the `with_jitter` position expression for one axis, by ``row_id`` and ``round_no``."""
    comparison_op = ">=" if cumulative else "="
    noise_terms = (
        f"if(round_no {comparison_op} {round_no},"
        f" {uniform(f'jitter {axis}', FIRST_ROUND_SEED + round_no, row_id)} - 0.5D, 0D)"
        for round_no in range(max(rounds) + 1)
    )
    return " + ".join((position, *noise_terms))


def get_first_play_keys(plays: DataFrame, limit: int = MIRRORED_PLAYS) -> DataFrame:
    """Return the first ``limit`` play keys in order, by top-k if small, else by parallel sort."""
    spark = plays.sparkSession
    keys_df = plays.select(*PLAY_KEY)
    if limit <= MAX_TOP_PLAYS:
        return (
            keys_df.coalesce(spark.sparkContext.defaultParallelism)
            .orderBy(*PLAY_KEY)
            .limit(limit)
        )
    numbered_df = add_sorted_row_numbers(
        keys_df, PLAY_KEY, "place", Workspace.open(spark)
    )
    return numbered_df.filter(f"place < {limit}").drop("place")


def with_mirrored_copies(
    examples: DataFrame, selected_keys: DataFrame, max_keys: int | None = None
) -> DataFrame:
    """Add ``is_mirrored``, and a copy with a flipped tile for each example in ``selected_keys``.

    Copies keep their label and all features, including angles. ``max_keys`` is an upper bound on
    the number of selected keys, which avoids recomputing them just to count them.
    """
    flags_df = selected_keys.selectExpr("*", "true AS is_chosen")
    explode_expr = (
        "explode(if(is_chosen, array(false, true), array(false))) AS is_mirrored"
    )
    flagged_df = lookup_join(
        examples, flags_df, selected_keys.columns, how="left", most_rows=max_keys
    )
    exploded_df = flagged_df.selectExpr("*", explode_expr)
    return tiles.mirror_packed_tiles(exploded_df.drop("is_chosen"), "is_mirrored")


def _assign_split(
    df: DataFrame, seed: SqlExpr | int, train_fraction: float, eval_split: str
) -> DataFrame:
    split_expr = f"if(draw < {double_literal(train_fraction)}, 'train', '{eval_split}')"
    return extend(df, {"draw": uniform("split", seed, "game_id"), "side": split_expr})
