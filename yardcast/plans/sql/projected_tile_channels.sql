WITH ahead AS (
    SELECT game_id, play_id,
        unnest([8, 10]) + if(on_offense, 0, 1) AS channel,
        unnest([x_1, x_2]) - carrier_x AS dx,
        unnest([y_1, y_2]) - carrier_y AS dy
    FROM {{rows_around_carrier}}
    JOIN {{projected_positions}} USING (row_order)
    WHERE NOT is_carrier
)
SELECT DISTINCT game_id, play_id,
    ceil(2 * dx)::INT + 10 AS ix, ceil(2 * dy)::INT + 20 AS iy, channel, 1::DOUBLE AS cell_value
FROM ahead
WHERE dx > -5.5 AND dx <= 15 AND dy BETWEEN -10 AND 10
