-- A remainder keeps the sign of the dividend here, so negative ones are lifted by 360.
WITH turned AS (
    SELECT
        *,
        (play_direction = 'left') IS TRUE AS to_left,
        (orientation + 90) % 360 AS quarter_turn,
        CASE WHEN season = 2017 THEN quarter_turn + if(quarter_turn < 0, 360, 0)
            ELSE orientation END AS facing,
        (facing + 180) % 360 AS facing_back,
        (dir + 180) % 360 AS dir_back
    FROM {{finite_readings}}
)
SELECT
    row_order,
    to_left,
    if(to_left, 120 - x, x) - 10 AS x_std,
    if(to_left, 160 / 3 - y, y) AS y_std,
    if(to_left, dir_back + if(dir_back < 0, 360, 0), dir) AS dir_std,
    if(to_left, facing_back + if(facing_back < 0, 360, 0), facing) AS orientation_std
FROM turned
