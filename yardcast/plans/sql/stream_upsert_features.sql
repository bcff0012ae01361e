SELECT game_id, play_id, delivery_id, count(*) OVER play AS versions,
    * EXCLUDE (game_id, play_id, delivery_id)
FROM {{stream_features}}
WINDOW play AS (PARTITION BY game_id, play_id)
QUALIFY delivery_id = max(delivery_id) OVER play
