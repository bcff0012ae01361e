WITH sides AS (
    SELECT *, if(EXISTS (
        SELECT * FROM game_lists WHERE game_id = scored.game_id AND list_name = scored.forecaster
    ), 'valid', 'train') AS side
    FROM {{scored_forecasts}} AS scored
)
SELECT
    forecaster,
    side,
    count(DISTINCT game_id) AS games,
    count(*) AS plays,
    avg(score) AS crps,
    avg(avg(score)) OVER (PARTITION BY side) AS side_mean_crps
FROM sides
GROUP BY forecaster, side
