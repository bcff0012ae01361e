WITH packed AS (
    SELECT game_id, play_id,
        list((ix * 41 + iy) * 8 + channel ORDER BY ix, iy, channel) AS tile_index,
        list(cell_value ORDER BY ix, iy, channel) AS tile_values
    FROM {{play_tiles}}
    GROUP BY game_id, play_id
)
SELECT game_id, play_id, side, 99 + yards AS label_bin, features,
    coalesce(tile_index, []) AS tile_index, coalesce(tile_values, []) AS tile_values
FROM {{usable_plays}}
JOIN {{feature_vectors}} USING (game_id, play_id)
LEFT JOIN packed USING (game_id, play_id)
