"""Jobs that rasterize player positions onto a grid centered on the ball carrier."""

from pyspark.sql import DataFrame, SparkSession

from yardcast.operators import examples, tiles
from yardcast.operators.frames import repartition_for_compute
from yardcast.operators.tiles import TileGrid
from yardcast.schema import PLAY_KEY
from yardcast.session import overriding
from yardcast.sources.play_table import read_plays
from yardcast.sources.workspace import Workspace

_WIDE_GRID = TileGrid(reach_x=20, reach_y=15, cells_per_yard=1)
_COMPARISON_GRIDS = [TileGrid(cells_per_yard=cells) for cells in (1, 2, 4)]
_TENSOR_WRITE_OPTIONS = {
    # Readers decode thousands of rows per batch, up to a whole row group. At 54 kB per tensor,
    # default-sized row groups would need most of a gigabyte of memory in every read task.
    "parquet.block.row.count.limit": 128,
    # These statistics are updated for every element and are useless for filtering on a tensor.
    "parquet.column.statistics.enabled#tile.array": "false",
    "parquet.size.statistics.enabled": "false",
}
# Legacy two-level Parquet lists store elements directly; three-level lists wrap each in a group.
_LEGACY_PARQUET_SETTINGS = {"spark.sql.parquet.writeLegacyFormat": "true"}


def play_tiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reach_x: int = TileGrid.reach_x,
    reach_y: int = TileGrid.reach_y,
    cells_per_yard: int = TileGrid.cells_per_yard,
) -> DataFrame:
    """Rasterize each play into a sparse grid around the carrier, by default 41 x 41 x 8.

    Writes ``tiles``, and lists plays without exactly one carrier row in ``plays_without_tile``.
    """
    workspace = Workspace.open(spark, out_dir)
    play_table = read_plays(spark, data_dir)
    grid = TileGrid(reach_x, reach_y, cells_per_yard)
    cells_df = play_table.apply(tiles.draw_cells, grid=grid)
    labels_df = play_table.apply(lambda df, _: examples.get_play_labels(df))
    carrier_counts_df = labels_df.select(*PLAY_KEY, "carrier_rows")
    workspace.write("plays_without_tile", carrier_counts_df.filter("carrier_rows <> 1"))
    return workspace.save("tiles", tiles.to_sparse_entries(cells_df))


def dense_tiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export a dense tensor per play to ``tensors``, and return digests of the written tensors."""
    packed_df = read_plays(spark, data_dir).apply(tiles.draw_packed)
    tensors_df = repartition_for_compute(packed_df, PLAY_KEY).selectExpr(
        *PLAY_KEY, f"{tiles.dense_array_expr()} AS tile"
    )
    with overriding(spark, _LEGACY_PARQUET_SETTINGS):
        saved_df = Workspace.open(spark, out_dir).save(
            "tensors", tensors_df, **_TENSOR_WRITE_OPTIONS
        )
    return tiles.compute_tensor_digests(saved_df)


def wide_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tiles that extend 20 by 15 yards from the carrier, at one cell per yard."""
    return tiles.to_sparse_entries(
        read_plays(spark, data_dir).apply(tiles.draw_cells, grid=_WIDE_GRID)
    )


def mirrored_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flip every play's tile from one sideline to the other."""
    return tiles.to_sparse_entries(
        tiles.mirror_cells(read_plays(spark, data_dir).apply(tiles.draw_cells))
    )


def pooled_tiles(spark: SparkSession, data_dir: str, block: int = 2) -> DataFrame:
    """Max-pool each tile channel over square blocks, one yard wide by default."""
    blocks_df = read_plays(spark, data_dir).apply(tiles.draw_blocks, block=block)
    column_renames = {"ix": "block_x", "iy": "block_y", "cell_value": "block_value"}
    return tiles.to_sparse_entries(blocks_df).withColumnsRenamed(column_renames)


def half_precision_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round tile values to float16, for models trained at half precision."""
    return tiles.to_sparse_entries(
        read_plays(spark, data_dir).apply(tiles.draw_cells, half=True)
    )


def projected_tile_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four extra channels: offense and defense positions projected one and two seconds on."""
    return read_plays(spark, data_dir).apply(tiles.projected_entries)


def tile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare resolutions by players rasterized and lost to bounding box, crop and collisions."""
    return tiles.summarize_coverage(
        read_plays(spark, data_dir).apply(tiles.crowding, grids=_COMPARISON_GRIDS)
    )
