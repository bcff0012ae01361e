-- Each play's features as one list, in model order.
SELECT game_id, play_id, [*COLUMNS(* EXCLUDE (game_id, play_id, yards))]::DOUBLE[] AS features
FROM {{play_features}}
