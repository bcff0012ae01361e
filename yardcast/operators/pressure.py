"""Player offsets from the ball carrier and defensive pressure metrics."""

from dataclasses import replace

from pyspark.sql import DataFrame

from yardcast.functions import field
from yardcast.functions.sql import NamedExprs, array_of, indicator, value_if
from yardcast.operators import cleaning
from yardcast.operators.frames import extend, aggregate_by_key
from yardcast.operators.groups import SkewAwareGroups, per_play

# Distance assigned to players who pose no threat; longer than any field.
SENTINEL_DISTANCE = 200
# The running lane extends this many yards to either side of the carrier.
LANE_HALF_WIDTH = 2
# Defenders are counted within these distances of the carrier.
PRESSURE_RADII = (1, 2)

# Threat metrics derived from a row's offset to the carrier. The lane is defined by exclusion,
# so a defender with a null lateral position still counts as in the lane.
THREAT_EXPRS = {
    "carrier_dist": f"if(on_offense, {SENTINEL_DISTANCE}, {field.length('dx', 'dy')})",
    "lane_gap": f"if(on_offense OR dx < 0 OR abs(dy) > {LANE_HALF_WIDTH}, {SENTINEL_DISTANCE}, dx)",
    "in_front": indicator(f"lane_gap > 0 AND lane_gap < {SENTINEL_DISTANCE}"),
}

# Aggregates of the threat columns, and the expressions that merge a play's partial aggregates.
LANE_PRESSURE_AGGS = {
    "in_lane": "count_if(in_front = 1)",
    "nearest_gap": "min(lane_gap)",
}
PRESSURE_AGGS = {
    **{
        f"within_{radius}": f"count_if(carrier_dist <= {radius})"
        for radius in PRESSURE_RADII
    },
    **LANE_PRESSURE_AGGS,
}
PRESSURE_MERGE_AGGS = {
    name: f"min({name})" if name == "nearest_gap" else f"sum({name})"
    for name in PRESSURE_AGGS
}


def with_carrier_offsets(
    players: DataFrame, groups: SkewAwareGroups, x: str = "x_std", y: str = "y_std"
) -> DataFrame:
    """Add the carrier offset, carrier distance and lane gap to each standardized row.

    If a play has multiple carrier rows, each is measured against itself, and all other rows
    against the maximum carrier coordinates.
    """
    return with_anchor_offsets(groups.attach(players, anchor_aggregates(x, y)), x, y)


def anchor_aggregates(x: str = "x_std", y: str = "y_std") -> NamedExprs:
    """Return the aggregates for a play's anchor, the reference point for its offsets."""
    carrier_x = value_if("is_carrier", x)
    carrier_y = value_if("is_carrier", y)
    return {"anchor_x": f"max({carrier_x})", "anchor_y": f"max({carrier_y})"}


def with_anchor_offsets(
    anchored_df: DataFrame, x: str = "x_std", y: str = "y_std"
) -> DataFrame:
    """Replace the `anchor_aggregates` columns with carrier offsets and `THREAT_EXPRS` columns."""
    carrier_x = value_if("is_carrier", x)
    carrier_y = value_if("is_carrier", y)
    return extend(
        anchored_df,
        {
            "carrier_x": f"coalesce({carrier_x}, anchor_x)",
            "carrier_y": f"coalesce({carrier_y}, anchor_y)",
            "dx": f"{x} - carrier_x",
            "dy": f"{y} - carrier_y",
            **THREAT_EXPRS,
        },
    ).drop("anchor_x", "anchor_y")


def clean_rows(rows: DataFrame, groups: SkewAwareGroups | None = None) -> DataFrame:
    """Add all cleaned columns to raw player rows, labelled or not, keeping the input columns."""

    def compute_offsets(
        subset_df: DataFrame, play_groups: SkewAwareGroups
    ) -> DataFrame:
        players = cleaning.standardize(play_groups.gather(subset_df))
        return with_carrier_offsets(
            players, replace(play_groups, gathered=play_groups.small)
        )

    # The shuffle and the join copy entire rows, so run them while the rows are still narrow.
    offsets_df = (groups or SkewAwareGroups.of(rows)).apply(rows, compute_offsets)
    joined_df = cleaning.join_parsed_conditions(offsets_df, rows)
    enriched_df = cleaning.with_player_profile(cleaning.with_game_situation(joined_df))
    reordered_df = extend(
        enriched_df, {name: name for name in cleaning.CONDITION_COLUMNS}
    )
    return cleaning.with_projections(reordered_df)


@per_play
def defender_pressure(
    rows: DataFrame, groups: SkewAwareGroups, also: NamedExprs | None = None
) -> DataFrame:
    """Compute per-play counts of nearby and in-lane defenders, and the smallest lane gap.

    ``also`` specifies additional per-play aggregates to compute in the same pass.
    """
    offsets_df = with_carrier_offsets(cleaning.standardize(rows), groups)
    return aggregate_by_key(offsets_df, groups.key, {**PRESSURE_AGGS, **(also or {})})


@per_play
def projected_pressure(
    rows: DataFrame, groups: SkewAwareGroups, convert_degrees: bool = False
) -> DataFrame:
    """Compute pressure per play and horizon, with players projected along their headings."""
    players = cleaning.with_projections(
        groups.gather(cleaning.standardize(rows)), convert_degrees
    )
    projections_expr = array_of(
        f"struct({seconds} AS horizon, x_{seconds} AS x_ahead, y_{seconds} AS y_ahead)"
        for seconds in cleaning.POSITION_HORIZONS
    )
    projected_df = players.selectExpr("*", f"inline({projections_expr})")
    horizon_groups = groups.split_by("horizon")
    offsets_df = with_carrier_offsets(
        projected_df, horizon_groups, "x_ahead", "y_ahead"
    )
    return aggregate_by_key(
        offsets_df,
        horizon_groups.key,
        {"nearest_dist": "min(carrier_dist)"} | LANE_PRESSURE_AGGS,
    )
