"""Model inputs and training examples: each play's feature vector, packed tile and label."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from yardcast.functions.distributions import label_bin
from yardcast.functions.numeric import finite_or_null
from yardcast.functions.sql import SqlExpr, value_if
from yardcast.operators import cleaning, pressure, sampling, tiles
from yardcast.operators.features import (
    CARRIER_ROWS_AGG,
    FEATURE_VECTOR,
    FEATURES_SCHEMA,
    LABEL_AGG,
    round_to_half_precision,
    add_remaining_features,
    play_features,
)
from yardcast.operators.frames import extend, aggregate_by_key
from yardcast.operators.groups import SkewAwareGroups, align, per_play
from yardcast.operators.sampling import AugmentationConfig
from yardcast.schema import PLAY_KEY

INPUT_COLUMNS = ("features", "tile_index", "tile_values")

# Non-convolutional models use the tile max-pooled in square blocks of this many cells per side.
POOL_BLOCK_SIZE = 8
POOLED_SHAPE = tiles.MODEL_GRID.shape.pooled(POOL_BLOCK_SIZE)
FLAT_INPUT_SIZE = len(FEATURES_SCHEMA) + POOLED_SHAPE.size

# 'ok' if a play is a valid training example, otherwise the first validation check it fails.
PLAY_STATUS_SQL = f"""CASE
    WHEN carrier_rows = 0 THEN 'no_carrier'
    WHEN carrier_rows > 1 THEN 'many_carriers'
    WHEN yards IS NULL THEN 'no_label'
    WHEN {label_bin("yards")} IS NULL THEN 'label_out_of_range'
    ELSE 'ok'
END"""
IS_VALID_EXAMPLE = f"carrier_rows = 1 AND {label_bin('yards')} IS NOT NULL"
# True if any feature overflowed the precision it was rounded to.
HAS_FEATURE_OVERFLOW = f"exists(features, value -> {finite_or_null('value')} IS NULL)"


def with_label_bin(plays: DataFrame) -> DataFrame:
    """Add the ``label_bin`` of ``yards``, or null if the label is missing or out of range."""
    return extend(plays, {"label_bin": label_bin("yards")})


def filter_labelled_plays(plays: DataFrame) -> DataFrame:
    """Add ``label_bin`` and keep only the plays with a valid ``yards`` label."""
    return with_label_bin(plays).filter("label_bin IS NOT NULL")


def get_play_labels(rows: DataFrame) -> DataFrame:
    """Return each play's ``yards``, ``label_bin`` and ``carrier_rows`` count."""
    return with_label_bin(
        aggregate_by_key(rows, PLAY_KEY, {**LABEL_AGG, **CARRIER_ROWS_AGG})
    )


def get_valid_labels(rows: DataFrame) -> DataFrame:
    """Return the labels that are valid for scoring, whether or not the play has a carrier."""
    return filter_labelled_plays(aggregate_by_key(rows, PLAY_KEY, LABEL_AGG))


def find_invalid_plays(rows: DataFrame) -> DataFrame:
    """Return the plays that are not valid training examples, with the reason in ``verdict``."""
    with_status = extend(
        get_play_labels(rows).drop("label_bin"), {"verdict": PLAY_STATUS_SQL}
    )
    return with_status.filter("verdict <> 'ok'")


def build_model_inputs(
    rows: DataFrame,
    groups: SkewAwareGroups | None = None,
    block: int = 1,
    half: bool = False,
) -> DataFrame:
    """Build the ``features`` and packed tile of every play with exactly one carrier.

    ``yards`` is included if the input has it. The tile is max-pooled if ``block`` is greater
    than 1. ``half`` rounds the continuous features and tile values to float16; see
    `HAS_FEATURE_OVERFLOW`.
    """
    groups = groups or SkewAwareGroups.of(rows)
    label_agg = LABEL_AGG if "yards" in rows.columns else {}
    plays = add_remaining_features(
        _compute_tiles_and_pressure(rows, groups, block, half), rows, groups.key
    )
    return (round_to_half_precision(plays) if half else plays).selectExpr(
        *groups.key,
        *label_agg,
        f"{FEATURE_VECTOR} AS features",
        "tile_index",
        "tile_values",
    )


def flat_inputs(rows: DataFrame, groups: SkewAwareGroups | None = None) -> DataFrame:
    """Flatten `build_model_inputs` into one ``model_input`` array: features, then pooled tile."""
    flatten_exprs = {
        "model_input": f"concat(features, {tiles.dense_array_expr(POOLED_SHAPE, 'double')})"
    }
    return extend(
        build_model_inputs(rows, groups, POOL_BLOCK_SIZE), flatten_exprs
    ).drop(*INPUT_COLUMNS)


def build_labelled_features(
    rows: DataFrame, groups: SkewAwareGroups, half: bool = False
) -> DataFrame:
    """Build the ``label_bin`` and ``features`` of every play that is a valid training example.

    ``half`` rounds the continuous features to float16 and drops plays that overflow.
    """
    plays = with_label_bin(
        play_features(rows, groups, also=CARRIER_ROWS_AGG).filter(IS_VALID_EXAMPLE)
    )
    columns = (*groups.key, "label_bin", f"{FEATURE_VECTOR} AS features")
    if half:
        return (
            round_to_half_precision(plays)
            .selectExpr(*columns)
            .filter(f"NOT {HAS_FEATURE_OVERFLOW}")
        )
    return plays.selectExpr(*columns)


def build_training_examples(
    rows: DataFrame, groups: SkewAwareGroups | None = None, half: bool = False
) -> DataFrame:
    """Build the label, features and packed tile of every play with one carrier and a valid label.

    ``half`` rounds the inputs to float16 and drops plays that overflow.
    """
    plays = filter_labelled_plays(build_model_inputs(rows, groups, half=half))
    valid_plays = plays.filter(f"NOT {HAS_FEATURE_OVERFLOW}") if half else plays
    return valid_plays.selectExpr(*PLAY_KEY, "label_bin", *INPUT_COLUMNS)


def build_holdout_split_examples(
    rows: DataFrame,
    game_lists: DataFrame,
    groups: SkewAwareGroups | None = None,
    half: bool = False,
) -> DataFrame:
    """Run `build_training_examples` and assign each example's ``side`` from the holdout list."""
    with_split = sampling.with_holdout_split(
        build_training_examples(rows, groups, half), game_lists, rows=rows
    )
    return with_split.selectExpr(*PLAY_KEY, "side", "label_bin", *INPUT_COLUMNS)


@per_play
def jittered_tiles(
    rows: DataFrame,
    groups: SkewAwareGroups,
    rounds: Sequence[int],
    augmentation: AugmentationConfig = AugmentationConfig(),
    half: bool = False,
) -> DataFrame:
    """Build a jittered packed tile per play and ``round_no``, relative to the jittered carrier."""

    def position_expr(axis: str, base_position: SqlExpr, row_id: SqlExpr) -> SqlExpr:
        jittered_expr = f"({sampling.jittered(axis, base_position, rounds, augmentation.cumulative, row_id)})"
        return (
            jittered_expr
            if augmentation.jitter_validation
            else f"if(side = 'train', {jittered_expr}, {base_position})"
        )

    def offset_expr(axis: str) -> SqlExpr:
        carrier_position = position_expr(axis, f"carrier_{axis}", "carrier_row")
        return f"{position_expr(axis, f'{axis}_std', 'row_order')} - {carrier_position}"

    # Shuffle and sort once before replicating, with tasks sized for one copy per ``round_no``.
    scaled_groups = replace(groups, size=groups.size * len(rounds))
    carrier_row_agg = {"carrier_row": f"max({value_if('is_carrier', 'row_order')})"}
    with_carrier = tiles.with_carrier_offsets(
        cleaning.standardize(rows), scaled_groups, also=carrier_row_agg
    )
    players = sampling.with_round_split(
        sampling.replicate_per_round(with_carrier, rounds)
    )
    offsets = extend(players, {"dx": offset_expr("x"), "dy": offset_expr("y")})
    round_groups = groups.split_by("round_no")
    return tiles.pack(
        tiles.assign_cells(offsets, round_groups.key, half=half), round_groups.key
    )


def build_round_examples(
    plays: DataFrame,
    round_tiles: DataFrame,
    rounds: Sequence[int] = sampling.ROUNDS,
    augmentation: AugmentationConfig = AugmentationConfig(),
) -> DataFrame:
    """Build the examples for each ``round_no``: jittered, split by game, and with mirrored copies.

    ``round_tiles`` comes from `jittered_tiles` and ``plays`` from `build_labelled_features`, both
    on the same rows. ``plays`` is read several times, so pass a materialized table.
    """
    plays_with_tiles = align(plays, round_tiles, PLAY_KEY)

    def get_first_training_keys(round_no: int) -> DataFrame:
        round_expr = f"{round_no} AS round_no"
        with_split = sampling.with_round_split(plays.selectExpr(*PLAY_KEY, round_expr))
        first_keys = sampling.get_first_play_keys(
            with_split.filter("side = 'train'"), augmentation.mirrored_plays
        )
        return first_keys.selectExpr(round_expr, "*")

    keys_to_mirror = reduce(DataFrame.union, map(get_first_training_keys, rounds))
    with_split = sampling.with_round_split(plays_with_tiles).drop("draw")
    return sampling.with_mirrored_copies(
        with_split, keys_to_mirror, len(rounds) * augmentation.mirrored_plays
    )


@per_play
def _compute_tiles_and_pressure(
    rows: DataFrame, groups: SkewAwareGroups, block: int, half: bool
) -> DataFrame:
    """Build the tile and aggregate pressure per cell in the same pass, so both share one shuffle."""
    key = groups.key
    label_agg = LABEL_AGG if "yards" in rows.columns else {}
    offsets = extend(
        tiles.with_carrier_offsets(cleaning.standardize(rows), groups),
        pressure.THREAT_EXPRS,
    )
    cells = tiles.assign_cells(
        offsets, key, half=half, also=pressure.PRESSURE_AGGS | label_agg
    )
    merge_aggs = pressure.PRESSURE_MERGE_AGGS | label_agg
    if block > 1:
        cells = tiles.max_pool(cells, block, key, also=merge_aggs)
    return tiles.pack(cells, key, tiles.MODEL_GRID.shape.pooled(block), also=merge_aggs)
