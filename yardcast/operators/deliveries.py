"""Transformations for play feed deliveries: messages that each contain one complete play."""

from pyspark.sql import DataFrame

from yardcast.functions.sql import SqlExpr, is_true
from yardcast.operators.groups import SkewAwareGroups
from yardcast.schema import DELIVERY_KEY, PLAY_SCHEMA

# A delivery's players come from a single row, so group sizes need not be counted.
DELIVERY_GROUPS = SkewAwareGroups(DELIVERY_KEY)

HAS_PLAYERS = is_true("exists(players, player -> player IS NOT NULL)")
HAS_ONE_CARRIER = is_true(
    "size(filter(players, player -> player.player_id = player.rusher_id)) = 1"
)


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate by delivery key. Duplicates merge before the shuffle, which later steps reuse."""
    return feed.dropDuplicates(list(DELIVERY_KEY))


def find_invalid_deliveries(deliveries: DataFrame, is_valid: SqlExpr) -> DataFrame:
    """Return the deliveries that fail ``is_valid`` (a predicate above), adding a ``reason``."""
    reason = f"if({HAS_PLAYERS}, 'not_one_carrier', 'no_players') AS reason"
    return deliveries.filter(f"NOT {is_valid}").selectExpr("*", reason)


def explode_players(deliveries: DataFrame) -> DataFrame:
    """Return one unlabeled tracking row per non-null player, with its index as ``row_order``."""
    exploded = deliveries.selectExpr("*", "posexplode(players) AS (row_order, player)")
    return exploded.filter("player IS NOT NULL").selectExpr(
        "delivery_id", "bigint(row_order) AS row_order", *PLAY_SCHEMA, "player.*"
    )
