-- Each play's mean forecast, one row for each bin.
WITH means AS (
    SELECT game_id, play_id, gain, count(*)::INT AS members, sum(chance) / count(*) AS chance
    FROM {{counted_forecasts}}
    GROUP BY game_id, play_id, gain
)
SELECT *, least(sum(chance) OVER (PARTITION BY game_id, play_id ORDER BY gain), 1) AS forecast
FROM means
