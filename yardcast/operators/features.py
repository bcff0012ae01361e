"""Feature engineering for the 44 play-level model features."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from yardcast.functions import field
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
    to_select_exprs,
    value_if,
)
from yardcast.operators import cleaning
from yardcast.operators.frames import extend, aggregate_by_key
from yardcast.operators.groups import SkewAwareGroups, align
from yardcast.operators.pressure import SENTINEL_DISTANCE, defender_pressure
from yardcast.schema import PLAY_SCHEMA, PLAYER_SCHEMA


class FeatureScale(NamedTuple):
    """Parameters for scaling a feature as ``(value - offset) / divisor``, without clipping."""

    offset: float
    divisor: float


# The continuous features in model order, with the fixed scaling that saved models expect.
FEATURE_SCALES = {
    "quarter_clock": FeatureScale(0, 900),
    "game_time": FeatureScale(0, 4200),
    "yards_to_touchdown": FeatureScale(0, 1),
    "carrier_to_touchdown": FeatureScale(0, 1),
    "carrier_to_yard_line": FeatureScale(-1, 15),
    "carrier_to_sideline": FeatureScale(0, field.FIELD_WIDTH / 2),
    "distance": FeatureScale(1, 40),
    "temperature": FeatureScale(0, 100),
    "humidity": FeatureScale(0, 100),
    "wind_mph": FeatureScale(0, 25),
    "offense_score": FeatureScale(0, 60),
    "offense_lead": FeatureScale(0, 60),
    "carrier_speed": FeatureScale(0, 10),
    "carrier_accel": FeatureScale(0, 15),
    "carrier_dis": FeatureScale(0, 1.5),
    "carrier_orientation": FeatureScale(0, 360),
    "carrier_dir": FeatureScale(1, 360),
    "carrier_height": FeatureScale(60, 85),
    "carrier_weight": FeatureScale(150, 400),
    "carrier_age": FeatureScale(18, 45),
    "carrier_forward_1": FeatureScale(0, 1),
    "carrier_forward_2": FeatureScale(0, 1),
    "carrier_forward_3": FeatureScale(0, 1),
}
INDICATOR_FEATURES = (
    *(f"carrier_{group}" for group in cleaning.POSITION_GROUPS),
    "is_home",
    *(f"quarter_{quarter}" for quarter in cleaning.QUARTERS),
    *(f"down_{down}" for down in cleaning.DOWNS),
    "grass",
    "precipitation",
    "open_air",
)
# Features aggregated with max over a play's rows. The other four measure defender pressure.
MAX_AGG_FEATURES = (*FEATURE_SCALES, *INDICATOR_FEATURES)

# All features in model order, with their types.
FEATURES_SCHEMA = {
    **dict.fromkeys(FEATURE_SCALES, "double"),
    **dict.fromkeys(INDICATOR_FEATURES, "int"),
    "within_1": "bigint",
    "within_2": "bigint",
    "in_lane": "bigint",
    "nearest_gap": "double",
}
FEATURE_VECTOR = array_of(f"double({name})" for name in FEATURES_SCHEMA)

LABEL_AGG = {"yards": "max(yards)"}
CARRIER_ROWS_AGG = {"carrier_rows": "count_if(player_id = rusher_id)"}


def compute_carrier_features(
    rows: DataFrame, key: tuple[str, ...], convert_degrees: bool = False
) -> DataFrame:
    """Compute each play's unscaled carrier features: position, motion, physique and displacement."""
    feature_rows = _deduplicate_feature_rows(rows, key)
    return aggregate_by_key(feature_rows, key, _carrier_aggregates(convert_degrees))


def play_features(
    rows: DataFrame,
    groups: SkewAwareGroups | None = None,
    also: NamedExprs | None = None,
    convert_degrees: bool = False,
) -> DataFrame:
    """Aggregate raw player rows into scaled, rounded and zero-filled features per play.

    ``yards`` is included if the input has it. Conflicting values within a play resolve to their
    maximum. ``also`` specifies extra per-play aggregates to compute in the same pass.
    """
    groups = groups or SkewAwareGroups.of(rows)
    extra_aggs = {**(LABEL_AGG if "yards" in rows.columns else {}), **(also or {})}
    pressure = defender_pressure(rows, groups, extra_aggs)
    return add_remaining_features(pressure, rows, groups.key, convert_degrees)


def add_remaining_features(
    plays: DataFrame,
    rows: DataFrame,
    key: tuple[str, ...],
    convert_degrees: bool = False,
) -> DataFrame:
    """Add the remaining features to plays that have pressure features, keeping other columns."""
    return finalize_features(
        align(aggregate_max_features(rows, key, convert_degrees), plays, key), key
    )


def aggregate_max_features(
    rows: DataFrame, key: tuple[str, ...], convert_degrees: bool = False
) -> DataFrame:
    """Compute each play's unscaled `MAX_AGG_FEATURES`. Partial results can be merged with max."""
    aggregates = {
        name: f"max({finite_or_null(f'double({name})')})" for name in FEATURE_SCALES
    }
    aggregates |= {name: f"max({name})" for name in INDICATOR_FEATURES}
    aggregates |= _carrier_aggregates(convert_degrees)
    return aggregate_by_key(_deduplicate_feature_rows(rows, key), key, aggregates)


def finalize_features(plays: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Scale and round the continuous features and zero-fill all features, keeping other columns."""
    feature_exprs = {
        name: f"coalesce({_scale_feature(name)}, 0)" for name in FEATURES_SCHEMA
    }
    passthrough_columns = [
        name for name in plays.columns if name not in (*key, *FEATURES_SCHEMA)
    ]
    return plays.selectExpr(*key, *to_select_exprs(feature_exprs), *passthrough_columns)


def round_to_half_precision(features: DataFrame) -> DataFrame:
    """Round the continuous features to float16, matching how compact training sets store them."""
    return extend(features, {name: to_half_precision(name) for name in FEATURE_SCALES})


def unpivot_features(features: DataFrame) -> DataFrame:
    """Unpivot to one (``feature``, ``value``) row per play and feature."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in FEATURES_SCHEMA)
    return features.selectExpr(
        f"stack({len(FEATURES_SCHEMA)}, {stack_args}) AS (feature, value)"
    )


def _deduplicate_feature_rows(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Deduplicate and clean each play's rows, usually from 22 to two, preserving the feature maxima.

    Only the carrier's player-level columns are needed. Nulling them for all other players makes
    those rows identical, so they are deduplicated before the shuffle and the expensive string
    parsing runs only on the remaining rows.
    """
    masked_player_exprs = {
        name: value_if("player_id = rusher_id", name) for name in PLAYER_SCHEMA
    }
    deduplicated = rows.selectExpr(
        *dict.fromkeys((*key, *PLAY_SCHEMA)), *to_select_exprs(masked_player_exprs)
    ).distinct()
    return cleaning.with_row_features(cleaning.standardize(deduplicated))


def _carrier_aggregates(convert_degrees: bool) -> dict[str, SqlExpr]:
    aggregates = {
        "carrier_to_touchdown": _carrier_value_agg("100 - x_std"),
        "carrier_to_yard_line": _carrier_value_agg(
            "yards_from_own_goal - x_std", floor=-SENTINEL_DISTANCE
        ),
        "carrier_to_sideline": _carrier_value_agg(field.sideline_distance("y_std")),
        "carrier_speed": _carrier_value_agg(finite_or_null("speed")),
        "carrier_accel": _carrier_value_agg(finite_or_null("accel")),
        "carrier_dis": _carrier_value_agg(finite_or_null("dis")),
        "carrier_orientation": _carrier_value_agg("orientation_std"),
        "carrier_dir": _carrier_value_agg("dir_std"),
        "carrier_height": _carrier_value_agg("double(height_inches)"),
        "carrier_weight": _carrier_value_agg("double(player_weight)"),
        "carrier_age": _carrier_value_agg("age"),
    }
    for seconds in cleaning.DISPLACEMENT_HORIZONS:
        forward_displacement, _ = field.displacement_xy(
            f"displacement_{seconds}", "dir_std", convert_degrees
        )
        aggregates[f"carrier_forward_{seconds}"] = _carrier_value_agg(
            forward_displacement, floor=-SENTINEL_DISTANCE
        )
    for group in cleaning.POSITION_GROUPS:
        aggregates[f"carrier_{group}"] = _carrier_value_agg(f"pos_{group}")
    return aggregates


def _carrier_value_agg(value: SqlExpr, floor: int = 0) -> SqlExpr:
    """Build an aggregate expression that selects the carrier's value.

    Non-carrier rows contribute ``floor``, which acts as a lower bound and as the default for nulls.
    """
    return f"max(if(is_carrier, {value}, {floor}))"


def _scale_feature(name: str) -> SqlExpr:
    if name not in FEATURE_SCALES:
        return name
    offset, divisor = FEATURE_SCALES[name]
    return round_two_decimals(
        f"({name} - {double_literal(offset)}) / {double_literal(divisor)}"
    )
