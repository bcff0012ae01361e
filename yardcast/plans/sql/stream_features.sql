WITH tracking AS {{delivered_rows}}
SELECT ids.*, features.* EXCLUDE (game_id, play_id, yards)
FROM (SELECT DISTINCT delivery_id, game_id, play_id FROM play_feed) AS ids
JOIN {{play_features}} AS features ON features.play_id = ids.delivery_id
