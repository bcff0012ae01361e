"""Incremental feature aggregation for plays whose rows arrive across multiple micro-batches.

Forty features are max aggregates and can be merged directly. The other four measure defenders
relative to the play's anchor (the maximum coordinates of its carrier rows) and can be merged only
while the anchor is unchanged. Defender positions are stored so that these can be recomputed if it
moves. Anchor coordinates never decrease, so a defender too far behind or below the anchor can
never become relevant again and is not stored.
"""

from pyspark.sql import DataFrame

from yardcast.functions.sql import is_true, value_if
from yardcast.operators import cleaning
from yardcast.operators.features import (
    FEATURES_SCHEMA,
    MAX_AGG_FEATURES,
    aggregate_max_features,
    finalize_features,
)
from yardcast.operators.frames import extend, aggregate_by_key
from yardcast.operators.groups import align, lookup_join
from yardcast.operators.pressure import (
    PRESSURE_MERGE_AGGS,
    SENTINEL_DISTANCE,
    LANE_HALF_WIDTH,
    PRESSURE_AGGS,
    PRESSURE_RADII,
    anchor_aggregates,
    with_anchor_offsets,
)
from yardcast.schema import PLAY_KEY, key_schema
from yardcast.sources.workspace import Workspace
from yardcast.streaming.sinks import SegmentedStateStore, KeyedTable

_ANCHOR_AGGREGATES = anchor_aggregates()
_MAX_FEATURE_RANGE = max(*PRESSURE_RADII, LANE_HALF_WIDTH)
# Wherever the anchor moves, these rows get `SENTINEL_DISTANCE` as their gap in the carrier's lane
# and count toward no pressure radius.
_IS_IRRELEVANT_PLAYER = is_true(
    f"on_offense OR dx < -{_MAX_FEATURE_RANGE} OR dy < -{_MAX_FEATURE_RANGE}"
)

_POSITION_SCHEMA = {
    **key_schema((*PLAY_KEY, "row_order")),
    **dict.fromkeys(("x_std", "y_std"), "double"),
    **dict.fromkeys(("on_offense", "is_carrier"), "boolean"),
}
_TOTALS_SCHEMA = {
    **key_schema(PLAY_KEY),
    **FEATURES_SCHEMA,
    **dict.fromkeys(_ANCHOR_AGGREGATES, "double"),
    "row_count": "bigint",
    "has_bystander": "boolean",
}


class PlayTotals:
    """Maintains unscaled running aggregates per play and the positions of relevant defenders."""

    def __init__(self, out: Workspace):
        self.totals = KeyedTable(out, "play_totals", _TOTALS_SCHEMA, PLAY_KEY)
        self.defenders = SegmentedStateStore(
            out, "defenders", _POSITION_SCHEMA, (*PLAY_KEY, "row_order")
        )

    def add(self, players_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge in new player rows and return the features and ``row_count`` of affected plays."""
        positions_df = cleaning.standardize(players_df).selectExpr(*_POSITION_SCHEMA)
        with Workspace.scratch(self.totals.out.spark) as scratch:
            plays_df = scratch.save(
                "plays", self._carry_forward(players_df, positions_df, batch_id)
            )
            anchors_df = plays_df.select(*PLAY_KEY, *_ANCHOR_AGGREGATES)
            num_plays = plays_df.count()

            def add_offsets(df: DataFrame) -> DataFrame:
                joined_df = lookup_join(
                    df, anchors_df, PLAY_KEY, "row_order", most_rows=num_plays
                )
                return with_anchor_offsets(joined_df)

            self.defenders.append(
                add_offsets(positions_df).filter(f"NOT {_IS_IRRELEVANT_PLAYER}"),
                batch_id,
            )
            stale_df = self.defenders.recall(
                plays_df.filter("has_moved"), batch_id, PLAY_KEY, "row_order"
            )
            pressure_aggs = {
                **PRESSURE_AGGS,
                "has_bystander": f"max({_IS_IRRELEVANT_PLAYER})",
            }
            pressure_df = aggregate_by_key(
                add_offsets(positions_df.unionByName(stale_df)), PLAY_KEY, pressure_aggs
            )

            combined_df = plays_df.unionByName(pressure_df, allowMissingColumns=True)
            max_aggs = {
                name: f"max({name})" for name in _TOTALS_SCHEMA if name not in PLAY_KEY
            }
            totals_df = aggregate_by_key(
                combined_df, PLAY_KEY, max_aggs | PRESSURE_MERGE_AGGS
            )
            return finalize_features(self.totals.merge(totals_df, batch_id), PLAY_KEY)

    def _carry_forward(
        self, players_df: DataFrame, positions_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Merge batch and stored totals per play, resetting pressure where the anchor moved."""
        anchors_df = aggregate_by_key(
            positions_df, PLAY_KEY, {**_ANCHOR_AGGREGATES, "row_count": "count(*)"}
        )
        batch_totals_df = align(
            aggregate_max_features(players_df, PLAY_KEY), anchors_df, PLAY_KEY
        )
        old_anchor_exprs = {
            "old_x": "anchor_x",
            "old_y": "anchor_y",
            "is_known": "true",
        }
        previous_df = extend(self.totals.before(players_df, batch_id), old_anchor_exprs)

        max_columns = (
            *MAX_AGG_FEATURES,
            *PRESSURE_AGGS,
            *_ANCHOR_AGGREGATES,
            *old_anchor_exprs,
            "has_bystander",
        )
        merge_aggs = {name: f"max({name})" for name in max_columns} | {
            "row_count": "sum(row_count)"
        }
        plays_df = aggregate_by_key(
            previous_df.unionByName(batch_totals_df, allowMissingColumns=True),
            PLAY_KEY,
            merge_aggs,
        )
        anchor_moved = is_true(
            "is_known AND NOT (anchor_x <=> old_x AND anchor_y <=> old_y)"
        )
        reset_values = dict.fromkeys(PRESSURE_AGGS, "0") | {
            "nearest_gap": value_if("has_bystander", str(SENTINEL_DISTANCE))
        }
        pressure_exprs = {
            name: f"if(has_moved, {value}, {name})"
            for name, value in reset_values.items()
        }
        return extend(extend(plays_df, {"has_moved": anchor_moved}), pressure_exprs)
