-- Each forecaster's newest valid forecast of each play, one row for each bin.
WITH newest AS (
    SELECT *
    FROM stored_forecasts
    WHERE len(pmf) = 199 AND len([chance FOR chance IN pmf IF chance BETWEEN 0 AND 1]) = 199
    QUALIFY row_number() OVER (
        PARTITION BY game_id, play_id, forecaster ORDER BY forecast_id DESC
    ) = 1
)
SELECT game_id, play_id, forecaster,
    unnest(range(-99, 100))::INT AS gain, unnest(pmf)::DOUBLE AS chance
FROM newest
