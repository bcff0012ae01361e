"""Consumers of the play feed, where each message (a delivery) contains one complete play."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame

from yardcast.functions.sql import SqlExpr
from yardcast.models.scoring import Ensemble
from yardcast.operators import tiles
from yardcast.operators.deliveries import (
    DELIVERY_GROUPS,
    HAS_ONE_CARRIER,
    HAS_PLAYERS,
    deduplicate_deliveries,
    explode_players,
    find_invalid_deliveries,
)
from yardcast.operators.features import FEATURES_SCHEMA, play_features
from yardcast.operators.frames import cached, extend, aggregate_by_key
from yardcast.schema import DELIVERY_KEY, PLAY_KEY, TABLE_SCHEMAS, Schema, key_schema
from yardcast.sources.submission import CDF_COLUMNS, write_submission
from yardcast.sources.workspace import Workspace
from yardcast.streaming.consumer import MicroBatchConsumer
from yardcast.streaming.sinks import BatchLog, KeyedTable, SeenIds


class DeliveryConsumer(MicroBatchConsumer):
    """Processes each delivery exactly once, no matter how often or how late duplicates arrive.

    Deliveries that fail the ``usable`` predicate are quarantined in the ``set_aside`` table, with
    their full payload and the rejection reason.
    """

    usable: SqlExpr
    # Schema of the output columns that follow the delivery key.
    columns: Schema

    def __init__(self, out: Workspace):
        super().__init__(out)
        self.table = BatchLog(
            out, self.name, {**key_schema(DELIVERY_KEY), **self.columns}
        )
        self.set_aside = BatchLog(
            out, "set_aside", {**TABLE_SCHEMAS["play_feed"], "reason": "string"}
        )
        self.seen = SeenIds(out, "delivery_id")

    @abstractmethod
    def derive(self, players_df: DataFrame) -> DataFrame:
        """Transform the deliveries' player rows into output rows."""

    def store(self, output_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's output rows."""
        self.table.append(output_df, batch_id)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            self.seen.unseen(deduplicate_deliveries(batch_df), batch_id)
        ) as new_df:
            self.seen.append(new_df, batch_id)
            self.set_aside.append(
                find_invalid_deliveries(new_df, self.usable), batch_id
            )
            self.store(
                self.derive(explode_players(new_df.filter(self.usable))), batch_id
            )

    def result(self) -> DataFrame:
        return self.table.read()


class FeatureConsumer(DeliveryConsumer):
    """Writes the features of every delivery that has players."""

    name = "features"
    usable = HAS_PLAYERS
    columns = FEATURES_SCHEMA

    def derive(self, players_df: DataFrame) -> DataFrame:
        return play_features(players_df, DELIVERY_GROUPS)


class CurrentFeatureConsumer(FeatureConsumer):
    """Also upserts each play's latest features, by highest delivery id, into ``current``.

    Each batch aggregates only its own deliveries and never reads a play's history.
    """

    name = "feature_versions"

    def __init__(self, out: Workspace):
        super().__init__(out)
        schema = {
            **key_schema((*PLAY_KEY, "delivery_id")),
            "versions": "bigint",
            **FEATURES_SCHEMA,
        }
        self.current = KeyedTable(
            out,
            "current_features",
            schema,
            PLAY_KEY,
            newest_by="delivery_id",
            sums=["versions"],
        )

    def store(self, output_df: DataFrame, batch_id: int) -> None:
        super().store(output_df, batch_id)
        versions_df = self.table.read(batch_id)
        latest_expr = (
            f"max_by(struct(delivery_id, {', '.join(FEATURES_SCHEMA)}), delivery_id)"
        )
        plays_df = aggregate_by_key(
            versions_df, PLAY_KEY, {"versions": "count(*)", "newest": latest_expr}
        )
        self.current.merge(
            plays_df.selectExpr(*PLAY_KEY, "versions", "newest.*"), batch_id
        )

    def result(self) -> DataFrame:
        return self.current.read()


class TileConsumer(DeliveryConsumer):
    """Writes the tile of every delivery that has exactly one carrier."""

    name = "tiles"
    usable = HAS_ONE_CARRIER
    columns = tiles.ENTRY_SCHEMA

    def derive(self, players_df: DataFrame) -> DataFrame:
        return tiles.to_sparse_entries(
            tiles.draw_cells(players_df, DELIVERY_GROUPS), DELIVERY_KEY
        )


class ForecastConsumer(DeliveryConsumer):
    """Writes the ensemble's predicted CDF for every delivery that has exactly one carrier."""

    name = "forecasts"
    usable = HAS_ONE_CARRIER
    columns = {"members": "int", "cdf": "array<double>"}

    def __init__(
        self, out: Workspace, ensemble: Ensemble, header: Sequence[str] = CDF_COLUMNS
    ):
        super().__init__(out)
        out.claim(self.name, {"ensemble": ensemble.digest})
        self._ensemble, self._header = ensemble, header

    def derive(self, players_df: DataFrame) -> DataFrame:
        inputs = self._ensemble.inputs(players_df, DELIVERY_GROUPS)
        num_members = len(self._ensemble.names)
        return extend(
            self._ensemble.forecast(inputs, "cdf"), {"members": str(num_members)}
        )

    def finish(self) -> None:
        """Write a submission containing all forecasts so far."""
        write_submission(self.result(), self.out, DELIVERY_KEY, self._header)
