WITH training AS (
    SELECT * FROM {{assemble_examples}} WHERE side = 'train'
), flipped AS (
    SELECT game_id, play_id,
        list((ix * 41 + iy) * 8 + channel ORDER BY ix, iy, channel) AS flipped_index,
        list(cell_value ORDER BY ix, iy, channel) AS flipped_values
    FROM {{mirrored_tiles}}
    GROUP BY game_id, play_id
)
SELECT game_id, play_id, false AS is_mirrored, label_bin, features, tile_index, tile_values
FROM training
UNION ALL
SELECT game_id, play_id, true, label_bin, features,
    coalesce(flipped_index, []), coalesce(flipped_values, [])
FROM (SELECT * FROM training ORDER BY game_id, play_id LIMIT 5000)
LEFT JOIN flipped USING (game_id, play_id)
