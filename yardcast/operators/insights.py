"""Analysis of rushing yards by defender pressure, ball carrier and player location."""

from pyspark.sql import DataFrame

from yardcast.functions.numeric import finite_or_null
from yardcast.functions.sql import value_if
from yardcast.operators import cleaning, tiles
from yardcast.operators.examples import IS_VALID_EXAMPLE, filter_labelled_plays
from yardcast.operators.features import CARRIER_ROWS_AGG, LABEL_AGG
from yardcast.operators.frames import extend, aggregate_by_key
from yardcast.operators.groups import SkewAwareGroups, align, lookup_join
from yardcast.operators.pressure import defender_pressure


def labelled_pressure(
    rows: DataFrame, groups: SkewAwareGroups | None = None
) -> DataFrame:
    """Return the pressure features and yards gained for every play with a valid label."""
    return filter_labelled_plays(defender_pressure(rows, groups, LABEL_AGG))


def gains_by_pressure(plays: DataFrame) -> DataFrame:
    """Aggregate `labelled_pressure` yards by the number of defenders within two yards of the carrier."""
    gain_aggs = {
        "plays": "count(*)",
        "total_yards": "sum(yards)",
        "mean_yards": "avg(yards)",
        "stopped": "count_if(yards <= 0)",
    }
    return aggregate_by_key(plays, ["within_2"], gain_aggs)


def carries(rows: DataFrame, groups: SkewAwareGroups | None = None) -> DataFrame:
    """Return one row per valid play with its game, carrier, carrier speed, pressure and yards."""
    carrier_aggs = {
        "rusher_id": f"max({value_if('is_carrier', 'rusher_id')})",
        "speed": f"max({value_if('is_carrier', finite_or_null('speed'))})",
    }
    plays = defender_pressure(
        rows, groups, LABEL_AGG | CARRIER_ROWS_AGG | carrier_aggs
    ).filter(IS_VALID_EXAMPLE)
    return plays.select("game_id", "rusher_id", "speed", "within_2", "yards")


def compute_rusher_ratings(plays: DataFrame) -> DataFrame:
    """Compute each carrier's rushing statistics and pressure-adjusted baseline, ``par_yards``.

    The baseline is the total yards expected if each carry gained the average for its pressure level.
    ``plays`` comes from `carries` and is read several times, so pass a materialized table.
    """
    baseline = aggregate_by_key(plays, ["within_2"], {"par": "avg(yards)"})
    carry_counts = aggregate_by_key(
        plays, ["rusher_id", "within_2"], {"runs": "count(*)"}
    )
    with_baseline = lookup_join(
        carry_counts, baseline, ["within_2"], slice_by="rusher_id"
    )
    # The exact median stores one count per distinct gain, so at most 199 for any carrier.
    rusher_aggs = {
        "carries": "count(*)",
        "games": "count(DISTINCT game_id)",
        "total_yards": "sum(yards)",
        "median_yards": "median(yards)",
        "mean_speed": "avg(speed)",
    }
    return align(
        aggregate_by_key(plays, ["rusher_id"], rusher_aggs),
        aggregate_by_key(
            with_baseline, ["rusher_id"], {"par_yards": "sum(runs * par)"}
        ),
        ["rusher_id"],
    )


def occupied_cells(rows: DataFrame, groups: SkewAwareGroups | None = None) -> DataFrame:
    """Return the grid cells each team occupies in each valid play, with the yards gained."""
    groups = groups or SkewAwareGroups.of(rows)
    offsets = tiles.with_carrier_offsets(
        cleaning.standardize(rows), groups, also=LABEL_AGG
    ).filter(IS_VALID_EXAMPLE)
    return tiles.assign_cells(offsets, [*groups.key, "yards"], also=CARRIER_ROWS_AGG)


def compute_cell_occupancy(cells: DataFrame) -> DataFrame:
    """Aggregate `occupied_cells` into occupancy rate, mean yards and mean speed per team and cell."""
    occupancy_aggs = {
        "plays": "count(*)",
        "carriers": "sum(carrier_rows)",
        "mean_yards": "avg(yards)",
        "mean_speed": "avg(speed)",
    }
    # Every play has one carrier, on or off the tile, so the carrier total equals the play count.
    # The unpartitioned window processes only one row per team and cell.
    heatmap = extend(
        aggregate_by_key(cells, ["on_offense", "ix", "iy"], occupancy_aggs),
        {"share": "plays / sum(carriers) OVER ()"},
    )
    return heatmap.filter("ix IS NOT NULL").select(
        "on_offense", "ix", "iy", "plays", "share", "mean_yards", "mean_speed"
    )
