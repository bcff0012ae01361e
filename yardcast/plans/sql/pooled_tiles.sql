SELECT
    game_id,
    play_id,
    ix // 2 AS block_x,
    iy // 2 AS block_y,
    channel,
    if(count(*) < 4, greatest(max(cell_value), 0), max(cell_value)) AS block_value
FROM {{play_tiles}}
WHERE ix < 40 AND iy < 40
GROUP BY ALL
HAVING block_value <> 0
