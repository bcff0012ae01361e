SELECT
    game_id,
    play_id,
    41 * 41 * 8 AS tile_length,
    count(cell_value)::INT AS nonzero,
    coalesce(sum(cell_value::FLOAT::DOUBLE), 0) AS value_sum,
    coalesce(sum(((ix * 41 + iy) * 8 + channel) * cell_value::FLOAT::DOUBLE), 0) AS weighted_sum
FROM {{single_carrier_plays}}
LEFT JOIN {{play_tiles}} USING (game_id, play_id)
GROUP BY game_id, play_id
