WITH drawn AS (
    SELECT *, ceil(dx)::INT + 10 AS ix, ceil(dy)::INT + 15 AS iy
    FROM {{rows_around_carrier}}
    WHERE dx > -11 AND dx <= 20 AND dy BETWEEN -15 AND 15
    QUALIFY row_order = max(row_order) OVER (PARTITION BY game_id, play_id, on_offense, ix, iy)
), channels AS (
    SELECT game_id, play_id, ix, iy,
        unnest([0, 1, 2, 3]) + if(on_offense, 0, 4) AS channel,
        unnest([1, speed / 10, accel / 15, dis / 1.5]) AS scaled
    FROM drawn
)
SELECT * EXCLUDE (scaled), round_even(scaled * 100, 0) / 100 AS cell_value
FROM channels
WHERE cell_value <> 0
