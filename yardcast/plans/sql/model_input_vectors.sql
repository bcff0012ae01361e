WITH blocks AS (
    SELECT game_id, play_id, (ix // 8 * 5 + iy // 8) * 8 + channel AS place,
        if(count(*) < 64, greatest(max(cell_value), 0), max(cell_value)) AS block_value
    FROM {{play_tiles}}
    WHERE ix < 40 AND iy < 40
    GROUP BY ALL
), grids AS (
    SELECT game_id, play_id, map_from_entries(list((place, block_value))) AS grid
    FROM blocks
    GROUP BY ALL
)
SELECT game_id, play_id,
    features || [coalesce(grid[place::INT], 0) FOR place IN range(200)] AS model_input
FROM {{single_carrier_plays}}
JOIN {{feature_vectors}} USING (game_id, play_id)
LEFT JOIN grids USING (game_id, play_id)
