WITH moved AS (
    SELECT game_id, play_id, is_carrier, on_offense,
        unnest([1, 2]) AS horizon, unnest([x_1, x_2]) AS x, unnest([y_1, y_2]) AS y
    FROM {{standard_rows}}
    JOIN {{projected_positions}} USING (row_order)
), offsets AS (
    SELECT
        *,
        x - coalesce(if(is_carrier, x, NULL), max(x) FILTER (is_carrier) OVER moment) AS dx,
        y - coalesce(if(is_carrier, y, NULL), max(y) FILTER (is_carrier) OVER moment) AS dy
    FROM moved
    WINDOW moment AS (PARTITION BY game_id, play_id, horizon)
), gaps AS (
    SELECT *, if(on_offense OR dx < 0 OR abs(dy) > 2, 200, dx) AS gap FROM offsets
)
SELECT
    game_id,
    play_id,
    horizon,
    min(if(on_offense, 200, sqrt(dx * dx + dy * dy))) AS nearest_dist,
    count(*) FILTER (gap > 0 AND gap < 200) AS in_lane,
    min(gap) AS nearest_gap
FROM gaps
GROUP BY ALL
