"""Tiles: raster images of the players around the ball carrier, kept sparse as long as possible.

A tile has up to four representations:

* *cells*: one row per play, side and occupied cell, with that side's four channel values;
* *entries*: one row per play, cell and channel with a nonzero value;
* *packed*: one row per play, with its entries in ``tile_index`` and ``tile_values``;
* *dense*: one zero-filled array per play.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from yardcast.functions.numeric import (
    finite_or_null,
    to_half_precision,
    round_two_decimals,
)
from yardcast.functions.sql import (
    NamedExprs,
    SqlExpr,
    array_of,
    double_literal,
    is_true,
    to_select_exprs,
    value_if,
)
from yardcast.operators import cleaning
from yardcast.operators.frames import extend, aggregate_by_key
from yardcast.operators.groups import SkewAwareGroups, per_play
from yardcast.schema import PLAY_KEY

# The measurements that follow the presence flag in each side's channels, with scaling divisors.
MEASUREMENT_DIVISORS = {"speed": 10, "accel": 15, "dis": 1.5}
CHANNELS_PER_SIDE = 1 + len(MEASUREMENT_DIVISORS)
NUM_CHANNELS = 2 * CHANNELS_PER_SIDE

ENTRY_SCHEMA = {"ix": "int", "iy": "int", "channel": "int", "cell_value": "double"}
DIGEST_AGGREGATES = {
    "nonzero": "int(count_if(value <> 0))",
    "value_sum": "sum(double(value))",
    "weighted_sum": "sum(place * double(value))",
}

_CELL_VALUES = ("1D", *MEASUREMENT_DIVISORS)
_CHANNEL_OFFSET = f"if(on_offense, 0, {CHANNELS_PER_SIDE})"


class TileShape(NamedTuple):
    """Tile dimensions in cells, along and across the field."""

    length: int
    width: int

    @property
    def size(self) -> int:
        """The number of values in a dense tile."""
        return self.length * self.width * NUM_CHANNELS

    def pooled(self, block: int) -> TileShape:
        """Return the shape after ``block`` by ``block`` pooling, excluding partial blocks."""
        return TileShape(self.length // block, self.width // block)


@dataclass(frozen=True)
class TileGrid:
    """A bounding box around the carrier, in yards, divided into cells and cropped at the rear."""

    reach_x: int = 15
    reach_y: int = 10
    cells_per_yard: int = 2
    rear_crop: int = 10

    def __post_init__(self) -> None:
        if min(self.reach_x, self.reach_y, self.cells_per_yard) < 1:
            raise ValueError(
                "a grid needs a positive reach and at least one cell per yard"
            )
        if not 0 <= self.rear_crop <= 2 * self.reach_x:
            raise ValueError("the crop must lie within the box")

    @property
    def origin(self) -> tuple[int, int]:
        """The coordinates of the carrier's cell."""
        scale = self.cells_per_yard
        return (self.reach_x - self.rear_crop) * scale, self.reach_y * scale

    @property
    def shape(self) -> TileShape:
        """The tile shape after cropping."""
        origin_x, origin_y = self.origin
        return TileShape(
            origin_x + self.reach_x * self.cells_per_yard + 1, 2 * origin_y + 1
        )

    def in_box(self, dx: SqlExpr = "dx", dy: SqlExpr = "dy") -> SqlExpr:
        """Return a predicate that tests whether an offset is inside the uncropped bounding box."""
        return f"(abs({dx}) <= {self.reach_x} AND abs({dy}) <= {self.reach_y})"

    def cell(self, dx: SqlExpr = "dx", dy: SqlExpr = "dy") -> dict[str, SqlExpr]:
        """Return expressions for an offset's ``ix`` and ``iy``; both are null outside the tile."""
        ix, iy = (
            f"int(ceil({self.cells_per_yard} * ({offset}))) + {origin_index}"
            for offset, origin_index in zip((dx, dy), self.origin)
        )
        in_bounds = value_if(self.in_box(dx, dy), f"{ix} >= 0")
        return {"ix": value_if(in_bounds, ix), "iy": value_if(in_bounds, iy)}


MODEL_GRID = TileGrid()


def with_carrier_offsets(
    players: DataFrame,
    groups: SkewAwareGroups,
    x: str = "x_std",
    y: str = "y_std",
    also: NamedExprs | None = None,
) -> DataFrame:
    """Filter to plays with exactly one carrier row, and add the carrier offsets ``dx`` and ``dy``.

    The rows must be standardized. ``also`` specifies additional per-play aggregates for each row.
    """
    carrier_aggs = {
        "carrier_rows": "count_if(is_carrier)",
        "carrier_x": f"max({value_if('is_carrier', x)})",
        "carrier_y": f"max({value_if('is_carrier', y)})",
        **(also or {}),
    }
    single_carrier_df = groups.attach(players, carrier_aggs).filter("carrier_rows = 1")
    return extend(
        single_carrier_df, {"dx": f"{x} - carrier_x", "dy": f"{y} - carrier_y"}
    )


def assign_cells(
    offsets_df: DataFrame,
    key_cols: Sequence[str],
    grid: TileGrid = MODEL_GRID,
    half: bool = False,
    also: NamedExprs | None = None,
) -> DataFrame:
    """Bin the output of `with_carrier_offsets` into cells, keeping the last row per side and cell.

    Players outside the tile share a cell with null coordinates, so plays with an empty tile are
    retained. ``half`` rounds measurements and results to 16-bit floats. ``also`` specifies
    additional per-cell aggregates.
    """
    last_value_aggs = {
        name: f"max_by({name}, row_order)" for name in MEASUREMENT_DIVISORS
    }
    scale_exprs = {
        name: f"coalesce({round_two_decimals(f'{finite_or_null(name)} / {double_literal(divisor)}')}, 0D)"
        for name, divisor in MEASUREMENT_DIVISORS.items()
    }
    float16_exprs = {name: to_half_precision(name) for name in MEASUREMENT_DIVISORS}
    binned_df = extend(offsets_df, grid.cell())
    cells = aggregate_by_key(
        binned_df,
        [*key_cols, "on_offense", "ix", "iy"],
        {**last_value_aggs, **(also or {})},
    )
    return reduce(
        extend,
        (float16_exprs, scale_exprs, float16_exprs) if half else (scale_exprs,),
        cells,
    )


@per_play
def draw_cells(
    rows: DataFrame,
    groups: SkewAwareGroups,
    grid: TileGrid = MODEL_GRID,
    half: bool = False,
) -> DataFrame:
    """Rasterize raw player rows into cells for every play with exactly one carrier."""
    return assign_cells(
        with_carrier_offsets(cleaning.standardize(rows), groups), groups.key, grid, half
    )


@per_play
def draw_blocks(rows: DataFrame, groups: SkewAwareGroups, block: int) -> DataFrame:
    """Rasterize raw player rows on the model grid and downsample the cells with `max_pool`."""
    return max_pool(draw_cells(rows, groups), block, groups.key)


@per_play
def draw_packed(rows: DataFrame, groups: SkewAwareGroups) -> DataFrame:
    """Rasterize raw player rows into a packed tile for every play with exactly one carrier."""
    return pack(draw_cells(rows, groups), groups.key)


def with_cell_coordinates(
    offsets_df: DataFrame, groups: SkewAwareGroups, grid: TileGrid = MODEL_GRID
) -> DataFrame:
    """Add each row's ``ix`` and ``iy``, and a ``drawn`` flag for the last row per side and cell."""
    cell_index = f"coalesce(ix * {grid.shape.width} + iy, -1)"
    binned_df = extend(offsets_df, {**grid.cell(), "cell_no": cell_index})
    candidates_df = groups.split_by("on_offense", "cell_no").attach(
        binned_df, {"winner": "max(row_order)"}
    )
    flagged_df = extend(
        candidates_df, {"drawn": is_true("cell_no >= 0 AND row_order = winner")}
    )
    return flagged_df.drop("cell_no", "winner")


def mirror_cells(cells: DataFrame, shape: TileShape = MODEL_GRID.shape) -> DataFrame:
    """Flip cells or entries along the y axis, from sideline to sideline.

    This differs from rasterizing mirrored positions, because cell coordinates are rounded up.
    """
    return extend(cells, {"iy": f"{shape.width - 1} - iy"})


def max_pool(
    cells: DataFrame,
    block: int,
    key_cols: Sequence[str] = PLAY_KEY,
    shape: TileShape = MODEL_GRID.shape,
    also: NamedExprs | None = None,
) -> DataFrame:
    """Max-pool each channel over square blocks of cells; empty cells count as 0.

    Partial blocks at the edges fall outside the pooled tile. ``also`` specifies additional
    aggregates over each block's cells.
    """
    length, width = shape.pooled(block)
    in_full_block = f"ix < {length * block} AND iy < {width * block}"
    block_coords = {
        axis: value_if(in_full_block, f"int({axis} div {block})")
        for axis in ("ix", "iy")
    }
    blocks_df = extend(cells, block_coords)
    max_aggs = {
        name: f"if(count(*) = {block * block}, max({name}), greatest(max({name}), 0D))"
        for name in MEASUREMENT_DIVISORS
    }
    return aggregate_by_key(
        blocks_df, [*key_cols, "on_offense", "ix", "iy"], {**max_aggs, **(also or {})}
    )


def to_sparse_entries(
    cells: DataFrame, key_cols: Sequence[str] = PLAY_KEY
) -> DataFrame:
    """Explode cells into one row per cell and channel with a nonzero value."""
    exploded_df = cells.filter("ix IS NOT NULL").selectExpr(
        "*", f"posexplode({array_of(_CELL_VALUES)}) AS (reading, cell_value)"
    )
    return exploded_df.filter("cell_value <> 0").selectExpr(
        *key_cols, "ix", "iy", f"{_CHANNEL_OFFSET} + reading AS channel", "cell_value"
    )


def pack(
    cells: DataFrame,
    key_cols: Sequence[str] = PLAY_KEY,
    shape: TileShape = MODEL_GRID.shape,
    also: NamedExprs | None = None,
) -> DataFrame:
    """Pack cells into one row per play, with arrays of ascending flat indices and their values.

    Array length is bounded by the grid size, regardless of how many rows a play has. ``also``
    specifies additional aggregates over each play's cells.
    """
    indices_expr = array_of(
        f"if({value} = 0, -1, start + {channel})"
        for channel, value in enumerate(_CELL_VALUES)
    )
    indexed_df = extend(
        cells,
        {
            "start": f"(ix * {shape.width} + iy) * {NUM_CHANNELS} + {_CHANNEL_OFFSET}",
            "positions": f"array_remove({indices_expr}, -1)",
            "readings": f"array_remove({array_of(_CELL_VALUES)}, 0D)",
        },
    )
    cell_struct = value_if("start IS NOT NULL", "struct(start, positions, readings)")
    plays = aggregate_by_key(
        indexed_df,
        key_cols,
        {**(also or {}), "cells": f"sort_array(collect_list({cell_struct}))"},
    )
    tile_exprs = {
        "tile_index": "flatten(cells.positions)",
        "tile_values": "flatten(cells.readings)",
    }
    return plays.selectExpr("* EXCEPT (cells)", *to_select_exprs(tile_exprs))


def mirror_packed_tiles(
    plays: DataFrame, condition: SqlExpr, shape: TileShape = MODEL_GRID.shape
) -> DataFrame:
    """Flip the packed tiles of the rows that match ``condition``."""
    iy = f"int(position div {NUM_CHANNELS}) % {shape.width}"
    mirrored_index = f"position + ({shape.width - 1} - 2 * ({iy})) * {NUM_CHANNELS}"
    mirrored_entries = f"""sort_array(zip_with(
        tile_index, tile_values, (position, value) -> struct({mirrored_index} AS position, value)))"""
    return extend(
        plays,
        {
            "flipped": value_if(condition, mirrored_entries),
            "tile_index": "coalesce(flipped.position, tile_index)",
            "tile_values": "coalesce(flipped.value, tile_values)",
        },
    ).drop("flipped")


def dense_array_expr(
    shape: TileShape = MODEL_GRID.shape, element_type: str = "float"
) -> SqlExpr:
    """Build the expression that expands a packed tile into a dense, zero-filled array.

    The array is assembled from the runs of zeros between values, rather than element by element.
    Its element type is non-nullable.
    """
    zeros = f"array_repeat({element_type}(0), position - coalesce(get(tile_index, n - 1), -1) - 1)"
    value = f"array(coalesce({element_type}(tile_values[n]), {element_type}(0)))"
    runs = f"flatten(transform(tile_index, (position, n) -> array({zeros}, {value})))"
    trailing_zeros = f"array_repeat({element_type}(0), {shape.size - 1} - coalesce(array_max(tile_index), -1))"
    return f"flatten(concat({runs}, array({trailing_zeros})))"


def compute_tensor_digests(tensors: DataFrame) -> DataFrame:
    """Replace each dense ``tile`` with its length, nonzero count, sum and index-weighted sum.

    The remaining columns must uniquely identify each tile.
    """
    key_cols = [name for name in tensors.columns if name != "tile"]
    with_length_df = extend(tensors, {"tile_length": "size(tile)"})
    exploded_df = with_length_df.selectExpr(
        *key_cols, "tile_length", "posexplode_outer(tile) AS (place, value)"
    )
    # Keep the first element even if it is zero, so an all-zero tile still produces a row.
    filtered_df = exploded_df.filter("value <> 0 OR place = 0")
    return aggregate_by_key(filtered_df, [*key_cols, "tile_length"], DIGEST_AGGREGATES)


@per_play
def projected_entries(
    rows: DataFrame,
    groups: SkewAwareGroups,
    grid: TileGrid = MODEL_GRID,
    convert_degrees: bool = False,
) -> DataFrame:
    """Build extra channels marking projected blocker and defender positions at each horizon.

    Offsets are relative to the carrier's current position.
    """
    non_carriers_df = with_carrier_offsets(cleaning.standardize(rows), groups).filter(
        "NOT is_carrier"
    )
    projections_expr = array_of(
        f"struct({NUM_CHANNELS + 2 * horizon_index} + if(on_offense, 0, 1) AS channel,"
        f" x_{seconds} - carrier_x AS dx, y_{seconds} - carrier_y AS dy)"
        for horizon_index, seconds in enumerate(cleaning.POSITION_HORIZONS)
    )
    projected_df = cleaning.with_projections(
        non_carriers_df, convert_degrees
    ).selectExpr(*groups.key, f"inline({projections_expr})")
    binned_df = extend(projected_df, grid.cell()).filter("ix IS NOT NULL")
    return binned_df.selectExpr(
        *groups.key, "ix", "iy", "channel", "1D AS cell_value"
    ).distinct()


@per_play
def crowding(
    rows: DataFrame, groups: SkewAwareGroups, grids: Sequence[TileGrid]
) -> DataFrame:
    """Count ``players`` per play, resolution, side and cell, including those outside the tile."""
    grid_cells_expr = array_of(
        f"struct({grid.cells_per_yard} AS cells_per_yard,"
        f" {value_if('dx IS NOT NULL AND dy IS NOT NULL', grid.in_box())} AS in_box,"
        f" {grid.cell()['ix']} AS ix, {grid.cell()['iy']} AS iy)"
        for grid in grids
    )
    binned_df = with_carrier_offsets(cleaning.standardize(rows), groups).selectExpr(
        *groups.key, "on_offense", f"inline({grid_cells_expr})"
    )
    return aggregate_by_key(binned_df, binned_df.columns, {"players": "count(*)"})


def summarize_coverage(cells: DataFrame) -> DataFrame:
    """Summarize `crowding` output per resolution and side: players drawn, and dropped by cause."""
    return aggregate_by_key(
        cells,
        ["cells_per_yard", "on_offense"],
        {
            "unplaced": "sum(if(in_box IS NULL, players, 0))",
            "outside_box": "sum(if(NOT in_box, players, 0))",
            "cropped": "sum(if(in_box AND ix IS NULL, players, 0))",
            "overwritten": "sum(if(ix IS NOT NULL, players - 1, 0))",
            "drawn": "count(ix)",
        },
    )
