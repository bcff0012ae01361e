WITH examples AS {{usable_plays}}, cells AS (
    SELECT game_id, play_id, yards, channel < 4 AS on_offense, ix, iy,
        coalesce(max(cell_value) FILTER (channel % 4 = 1), 0) AS speed
    FROM {{play_tiles}}
    JOIN examples USING (game_id, play_id)
    GROUP BY ALL
)
SELECT
    on_offense, ix, iy,
    count(*) AS plays,
    count(*) / (SELECT count(*) FROM examples) AS share,
    avg(yards) AS mean_yards,
    avg(speed) AS mean_speed
FROM cells
GROUP BY on_offense, ix, iy
