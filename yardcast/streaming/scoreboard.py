"""Incremental scoring of submitted forecasts and their revisions."""

from pyspark.sql import DataFrame

from yardcast.operators.evaluation import with_scores
from yardcast.operators.forecasts import get_latest_valid_forecasts
from yardcast.operators.frames import extend, aggregate_by_key
from yardcast.operators.groups import align
from yardcast.schema import PLAY_KEY, key_schema
from yardcast.sources.workspace import Workspace
from yardcast.streaming.consumer import MicroBatchConsumer
from yardcast.streaming.sinks import KeyedTable, build_id_range_filter

# Scores are fixed-point decimals, so subtracting one from a total leaves no rounding error.
_SCORE = "decimal(26, 24)"
_TOTAL = "decimal(38, 24)"

_GAME_SCORE_KEY_SCHEMA = {"game_id": "bigint", "forecaster": "string"}
_PLAY_SCORE_KEY_SCHEMA = {**key_schema(PLAY_KEY), "forecaster": "string"}


class Scoreboard(MicroBatchConsumer):
    """Maintains each forecaster's mean score per game, using their latest valid forecast per play.

    Each forecast is scored once, on arrival. A batch looks up only the scores that it replaces and
    applies the deltas to the game totals, so it never rescans the rest of a game.
    """

    name = "scores"

    def __init__(self, out: Workspace, labels: DataFrame):
        super().__init__(out)
        totals_schema = {"plays": "bigint", "total": _TOTAL}
        scores_schema = {
            **_PLAY_SCORE_KEY_SCHEMA,
            "forecast_id": "bigint",
            "score": _SCORE,
        }
        self._games = KeyedTable(
            out,
            "game_scores",
            _GAME_SCORE_KEY_SCHEMA | totals_schema,
            [*_GAME_SCORE_KEY_SCHEMA],
            sums=[*totals_schema],
        )
        self._scores = KeyedTable(
            out,
            "forecast_scores",
            scores_schema,
            [*_PLAY_SCORE_KEY_SCHEMA],
            "forecast_id",
        )
        self._labels = labels

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        labels_df = self._labels
        for column in PLAY_KEY:
            labels_df = labels_df.filter(build_id_range_filter(batch_df, column))
        scored_df = with_scores(get_latest_valid_forecasts(batch_df), labels_df)
        new_scores_df = self._scores.merge(
            extend(scored_df, {"score": f"CAST(score AS {_SCORE})"}), batch_id
        )

        previous_df = self._scores.before(new_scores_df, batch_id)
        old_scores_df = previous_df.selectExpr(
            *_PLAY_SCORE_KEY_SCHEMA, "struct(forecast_id, score) AS old"
        )
        joined_df = align(
            new_scores_df, old_scores_df, [*_PLAY_SCORE_KEY_SCHEMA], "left"
        )
        updates_df = joined_df.filter("old IS NULL OR forecast_id > old.forecast_id")
        delta_aggs = {
            "plays": "count_if(old IS NULL)",
            "total": "sum(score - coalesce(old.score, 0))",
        }
        game_deltas_df = aggregate_by_key(
            updates_df, [*_GAME_SCORE_KEY_SCHEMA], delta_aggs
        )
        self._games.merge(
            extend(game_deltas_df, {"total": f"CAST(total AS {_TOTAL})"}), batch_id
        )

    def result(self) -> DataFrame:
        mean_expr = "double(total) / plays AS crps"
        return self._games.read().selectExpr(
            "forecaster", "game_id", "plays", mean_expr
        )
