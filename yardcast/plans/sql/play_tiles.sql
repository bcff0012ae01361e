WITH channels AS (
    SELECT game_id, play_id, ix, iy,
        unnest([0, 1, 2, 3]) + if(on_offense, 0, 4) AS channel,
        unnest([1, speed / 10, accel / 15, dis / 1.5]) AS scaled
    FROM {{drawn_rows}}
)
SELECT * EXCLUDE (scaled), round_even(scaled * 100, 0) / 100 AS cell_value
FROM channels
WHERE cell_value <> 0
