WITH anchored AS (
    SELECT
        *,
        coalesce(if(is_carrier, x_std, NULL), max(x_std) FILTER (is_carrier) OVER play)
            AS carrier_x,
        coalesce(if(is_carrier, y_std, NULL), max(y_std) FILTER (is_carrier) OVER play)
            AS carrier_y
    FROM {{standard_rows}}
    WINDOW play AS (PARTITION BY game_id, play_id)
)
SELECT
    row_order, game_id, play_id, carrier_x, carrier_y,
    x_std - carrier_x AS dx,
    y_std - carrier_y AS dy,
    if(on_offense, 200, sqrt(dx * dx + dy * dy)) AS carrier_dist,
    CASE WHEN on_offense THEN 200 WHEN dx < 0 THEN 200 WHEN abs(dy) > 2 THEN 200 ELSE dx END
        AS lane_gap,
    if(lane_gap > 0 AND lane_gap < 200, 1, 0) AS in_front
FROM anchored
