"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame

from yardcast.operators.frames import cached, aggregate_by_key
from yardcast.schema import TRACKING_SCHEMA
from yardcast.sources import csv_exports
from yardcast.sources.workspace import Workspace
from yardcast.streaming.consumer import MicroBatchConsumer
from yardcast.streaming.sinks import BatchLog


class CsvLoader(MicroBatchConsumer):
    """Appends valid lines to a typed table, quarantines malformed ones, and counts both."""

    name = "csv_lines"

    def __init__(self, out: Workspace):
        super().__init__(out)
        counts_schema = {
            "file_name": "string",
            **dict.fromkeys(csv_exports.ACCOUNT_COUNTS, "bigint"),
        }
        self.tracking = BatchLog(out, "tracking", TRACKING_SCHEMA)
        self.quarantine = BatchLog(out, "quarantine", csv_exports.REJECTED)
        self._counts = BatchLog(out, "line_counts", counts_schema)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(csv_exports.parse_lines(batch_df)) as parsed_df:
            self.tracking.append(csv_exports.accepted_rows(parsed_df), batch_id)
            self.quarantine.append(csv_exports.rejected_lines(parsed_df), batch_id)
            self._counts.append(csv_exports.file_accounts(parsed_df), batch_id)

    def result(self) -> DataFrame:
        """Return each file's line counts by outcome, summed over all micro-batches so far."""
        sum_aggs = {name: f"sum({name})" for name in csv_exports.ACCOUNT_COUNTS}
        return aggregate_by_key(self._counts.read(), ["file_name"], sum_aggs)
