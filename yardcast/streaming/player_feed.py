"""Reassembles plays from a feed that sends one message per player."""

from pyspark.sql import DataFrame

from yardcast.operators.features import FEATURES_SCHEMA
from yardcast.operators.frames import cached
from yardcast.schema import PLAY_KEY, TABLE_SCHEMAS, key_schema
from yardcast.sources.workspace import Workspace
from yardcast.streaming.consumer import MicroBatchConsumer
from yardcast.streaming.play_totals import PlayTotals
from yardcast.streaming.sinks import BatchLog, KeyedTable, SeenIds

MAX_DELAY_MINUTES = 10


class PlayAssembler(MicroBatchConsumer):
    """Keeps each play's features up to date with the player rows received so far.

    A row is late if the delay between ``sent_at`` and ``arrived_at`` exceeds ``max_delay_minutes``.
    Unlike a watermark, this does not depend on which rows arrived before it.
    """

    name = "plays"

    def __init__(self, out: Workspace, max_delay_minutes: int = MAX_DELAY_MINUTES):
        super().__init__(out)
        schema = {**key_schema(PLAY_KEY), "row_count": "bigint", **FEATURES_SCHEMA}
        self.features = KeyedTable(out, "features", schema, PLAY_KEY)
        self.plays = PlayTotals(out)
        self.late = BatchLog(out, "late_rows", TABLE_SCHEMAS["player_feed"])
        self.seen = SeenIds(out, "row_order")
        delay_micros = "unix_micros(arrived_at) - unix_micros(sent_at)"
        self._is_late = f"({delay_micros} > {max_delay_minutes * 60 * 10**6})"

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Rows sharing an id are exact duplicates, so `distinct` deduplicates before the shuffle.
        with cached(self.seen.unseen(batch_df.distinct(), batch_id)) as new_df:
            self.seen.append(new_df, batch_id)
            self.late.append(new_df.filter(self._is_late), batch_id)
            on_time_df = new_df.filter(f"NOT {self._is_late}")
            self.features.merge(self.plays.add(on_time_df, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.features.read()
