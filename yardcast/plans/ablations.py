"""Ablation jobs that train variants of one model to measure each component's contribution."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from yardcast.functions.sql import array_of, to_select_exprs
from yardcast.models.learner import FIXED_EPOCHS, Recipe
from yardcast.models.training import train_models
from yardcast.operators import sampling
from yardcast.operators.examples import jittered_tiles, build_holdout_split_examples
from yardcast.operators.frames import extend, create_small_dataframe
from yardcast.operators.groups import SkewAwareGroups, align
from yardcast.schema import PLAY_KEY
from yardcast.sources.play_table import read_plays
from yardcast.sources.tables import read_table
from yardcast.sources.workspace import Workspace

VariantFlags = dict[str, bool]

_INPUT_VARIANTS = {
    "features": {"sees_features": True, "sees_tile": False},
    "tile": {"sees_features": False, "sees_tile": True},
    "both": {"sees_features": True, "sees_tile": True},
}
_AUGMENTATION_VARIANTS = [
    {"jittered": jittered, "mirrored": mirrored}
    for jittered, mirrored in product((False, True), repeat=2)
]

_ROW_COUNT_SCHEMA = {"train_rows": "bigint", "valid_rows": "bigint"}
_INPUT_REPORT_SCHEMA = {
    "inputs": "string",
    **_ROW_COUNT_SCHEMA,
    "valid_crps": "double",
    "skill": "double",
}
_AUGMENTATION_REPORT_SCHEMA = {
    "jittered": "boolean",
    "mirrored": "boolean",
    **_ROW_COUNT_SCHEMA,
    "train_crps": "double",
    "valid_crps": "double",
}


def input_ablation(
    spark: SparkSession,
    data_dir: str,
    epochs: int = FIXED_EPOCHS.max_epochs,
    shards: int = Recipe.shards,
) -> DataFrame:
    """Measure the contribution of the features and of the tile by masking the other input.

    ``skill`` is a model's relative CRPS reduction compared with the no-skill histogram baseline.
    """
    plays = read_plays(spark, data_dir)
    game_lists = read_table(spark, data_dir, "game_lists")
    split_df = plays.apply(
        lambda rows, groups: build_holdout_split_examples(rows, game_lists, groups)
    )
    variants = list(_INPUT_VARIANTS.values())
    mask_exprs = {
        "features": "if(sees_features, features, array_repeat(0D, size(features)))",
        "tile_index": "if(sees_tile, tile_index, array())",
        "tile_values": "if(sees_tile, tile_values, array())",
    }
    with Workspace.scratch(spark) as workspace:
        examples = workspace.save("examples", split_df)
        masked_df = extend(_replicate_per_variant(examples, variants), mask_exprs)
        results = _evaluate_variants(masked_df, variants, epochs, shards)
    baseline_crps = results[0].get("baseline_crps")
    report_rows = [{**results[0], "inputs": "none", "valid_crps": baseline_crps}]
    report_rows += [
        {**result, "inputs": inputs} for inputs, result in zip(_INPUT_VARIANTS, results)
    ]
    for row in report_rows:
        row["skill"] = 1 - row["valid_crps"] / baseline_crps if baseline_crps else None
    return create_small_dataframe(spark, report_rows, _INPUT_REPORT_SCHEMA)


def augmentation_ablation(
    spark: SparkSession,
    data_dir: str,
    epochs: int = FIXED_EPOCHS.max_epochs,
    shards: int = Recipe.shards,
) -> DataFrame:
    """Measure whether position jitter and mirroring improve scores on unaugmented holdout games."""
    plays = read_plays(spark, data_dir)
    game_lists = read_table(spark, data_dir, "game_lists")

    def build_examples_with_jitter(
        rows: DataFrame, groups: SkewAwareGroups
    ) -> DataFrame:
        jittered_df = jittered_tiles(rows, groups, rounds=[0]).selectExpr(
            *PLAY_KEY, "tile_index AS noisy_index", "tile_values AS noisy_values"
        )
        return align(
            build_holdout_split_examples(rows, game_lists, groups),
            jittered_df,
            PLAY_KEY,
        )

    tile_exprs = {
        "tile_index": "if(jittered AND side = 'train', noisy_index, tile_index)",
        "tile_values": "if(jittered AND side = 'train', noisy_values, tile_values)",
    }
    with Workspace.scratch(spark) as workspace:
        examples = workspace.save("examples", plays.apply(build_examples_with_jitter))
        variants_df = extend(
            _replicate_per_variant(examples, _AUGMENTATION_VARIANTS), tile_exprs
        )
        first_keys_df = sampling.get_first_play_keys(examples.filter("side = 'train'"))
        mirror_keys_df = _replicate_per_variant(
            first_keys_df, _AUGMENTATION_VARIANTS
        ).filter("mirrored")
        augmented_df = sampling.with_mirrored_copies(
            variants_df, mirror_keys_df.select("model_no", *PLAY_KEY)
        )
        results = _evaluate_variants(
            augmented_df, _AUGMENTATION_VARIANTS, epochs, shards
        )
    return create_small_dataframe(spark, results, _AUGMENTATION_REPORT_SCHEMA)


def _replicate_per_variant(
    df: DataFrame, variants: Sequence[VariantFlags]
) -> DataFrame:
    """Replicate every row once per variant, adding the variant's ``model_no`` and flags."""
    variants_expr = array_of(
        f"struct({', '.join(to_select_exprs({'model_no': model_no, **flags}))})"
        for model_no, flags in enumerate(variants)
    )
    return df.selectExpr(f"inline({variants_expr})", "*")


def _evaluate_variants(
    examples: DataFrame, variants: Sequence[VariantFlags], epochs: int, shards: int
) -> list[dict[str, Any]]:
    """Train each variant and return its flags, row counts and, given validation rows, scores."""
    recipe = replace(FIXED_EPOCHS, max_epochs=epochs, shards=shards)
    fits = train_models(examples, range(len(variants)), recipe)
    return [
        variants[fit.model_no] | (fit.summary() if fit.rows("valid") else fit.sizes())
        for fit in sorted(fits, key=lambda fit: fit.model_no)
    ]
