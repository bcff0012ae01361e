"""Jobs that split games and build augmented training sets."""

from pyspark.sql import DataFrame, SparkSession

from yardcast.models.repeated_holdout import save_round_examples
from yardcast.operators import cleaning, examples, sampling, tiles
from yardcast.operators.frames import aggregate_by_key
from yardcast.operators.groups import SkewAwareGroups
from yardcast.plans import ingestion
from yardcast.schema import GAME_KEY, PLAY_KEY
from yardcast.sources.play_table import read_plays
from yardcast.sources.tables import read_table
from yardcast.sources.workspace import Workspace

_GAME_SIZE_AGGREGATES = {"plays": "count(DISTINCT play_id)", "row_count": "count(*)"}


def assemble_examples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine the features, tile and label of every valid play, split by the holdout list.

    Writes ``examples`` partitioned by ``side``, and invalid plays with their verdict to
    ``left_out``.
    """
    workspace = Workspace.open(spark, out_dir)
    play_table = read_plays(spark, data_dir)
    game_lists_df = read_table(spark, data_dir, "game_lists")
    workspace.write(
        "left_out", play_table.apply(lambda df, _: examples.find_invalid_plays(df))
    )
    examples_df = play_table.apply(
        lambda df, groups: examples.build_holdout_split_examples(
            df, game_lists_df, groups
        )
    )
    return workspace.save("examples", examples_df, partition_by=["side"])


def bucketed_examples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the player rows by play, then assemble the examples from them without a shuffle.

    Writes the outputs of ``bucket_tracking`` and ``assemble_examples`` to the same directory.
    """
    workspace_dir = Workspace.open(spark, out_dir).root
    ingestion.bucket_tracking(spark, data_dir, workspace_dir, buckets)
    return assemble_examples(spark, workspace_dir, workspace_dir)


def round_training_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cumulative: bool = True,
    jitter_validation: bool = True,
    mirrored_plays: int = sampling.MIRRORED_PLAYS,
) -> DataFrame:
    """Build the examples for all five ensemble members: jittered, split by game and mirrored.

    Writes ``examples`` partitioned by ``round_no`` and ``side``, and their counts to
    ``side_sizes``. The result represents each tile by the indices of its presence flags.
    """
    workspace = Workspace.open(spark, out_dir)
    partition_cols = ["round_no", "side"]
    examples_df = save_round_examples(
        read_plays(spark, data_dir),
        workspace,
        augmentation=sampling.AugmentationConfig(
            cumulative, jitter_validation, mirrored_plays
        ),
        partition_by=partition_cols,
    )
    size_aggs = {"examples": "count(*)", "mirrored": "count_if(is_mirrored)"}
    workspace.write(
        "side_sizes", aggregate_by_key(examples_df, partition_cols, size_aggs)
    )
    occupied_expr = f"filter(tile_index, position -> position % {tiles.CHANNELS_PER_SIDE} = 0) AS occupied"
    return examples_df.selectExpr(
        "round_no", *PLAY_KEY, "is_mirrored", "side", "label_bin", occupied_expr
    )


def split_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split whole games about 80/20 into training and validation, once per ensemble member."""
    games_df = aggregate_by_key(
        read_table(spark, data_dir, "tracking"), GAME_KEY, _GAME_SIZE_AGGREGATES
    )
    return sampling.with_round_split(sampling.replicate_per_round(games_df)).drop(
        "row_count"
    )


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games and valid plays per round and split, without building any tiles."""
    plays_df = examples.get_play_labels(read_table(spark, data_dir, "tracking")).filter(
        examples.IS_VALID_EXAMPLE
    )
    games_df = sampling.replicate_per_round(
        aggregate_by_key(plays_df, GAME_KEY, {"plays": "count(*)"})
    )
    size_aggs = {"games": "count(*)", "plays": "sum(plays)"}
    return aggregate_by_key(
        sampling.with_round_split(games_df), ["round_no", "side"], size_aggs
    )


def outer_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 10% of the games as a test set, unused by training and early stopping."""
    games_df = aggregate_by_key(
        read_table(spark, data_dir, "tracking"), GAME_KEY, _GAME_SIZE_AGGREGATES
    )
    return sampling.with_outer_split(games_df)


def jitter_positions(
    spark: SparkSession, data_dir: str, cumulative: bool = True
) -> DataFrame:
    """Jitter player positions by up to half a yard in each of five rounds, for augmentation."""
    players_df = cleaning.with_standardized_coordinates(
        read_table(spark, data_dir, "tracking")
    )
    jittered_df = sampling.with_jitter(players_df, cumulative=cumulative)
    return jittered_df.selectExpr("round_no", "row_order", "x_moved", "y_moved")


def jittered_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's tile cell after one jitter round, relative to the jittered carrier."""
    tracking_df = read_table(spark, data_dir, "tracking")
    groups = SkewAwareGroups.of(tracking_df)
    jittered_df = sampling.with_jitter(cleaning.standardize(tracking_df), rounds=[0])
    cells_df = tiles.with_cell_coordinates(
        tiles.with_carrier_offsets(jittered_df, groups, "x_moved", "y_moved"), groups
    )
    return cells_df.selectExpr(
        "row_order", *PLAY_KEY, "x_moved", "y_moved", "ix", "iy", "drawn"
    )


def append_mirrored(
    spark: SparkSession, data_dir: str, mirrored_plays: int = sampling.MIRRORED_PLAYS
) -> DataFrame:
    """Augment the training split with mirrored copies of its first ``mirrored_plays`` plays."""
    play_table = read_plays(spark, data_dir)
    game_lists_df = read_table(spark, data_dir, "game_lists")
    examples_df = play_table.apply(
        lambda df, groups: examples.build_holdout_split_examples(
            df, game_lists_df, groups
        )
    )
    train_df = Workspace.open(spark).save(
        "examples", examples_df.filter("side = 'train'")
    )
    augmented_df = sampling.with_mirrored_copies(
        train_df, sampling.get_first_play_keys(train_df, mirrored_plays)
    )
    return augmented_df.selectExpr(
        *PLAY_KEY, "is_mirrored", "label_bin", *examples.INPUT_COLUMNS
    )
