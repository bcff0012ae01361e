WITH tracking AS {{delivered_rows}}
SELECT ids.*, ix, iy, channel, cell_value
FROM (SELECT DISTINCT delivery_id, game_id, play_id FROM play_feed) AS ids
JOIN {{play_tiles}} AS tiles ON tiles.play_id = ids.delivery_id
