SELECT
    turf,
    game_weather,
    if(lower(turf) IN ('grass', 'natural grass', 'natural', 'naturall grass'), 1, 0) AS grass,
    if(game_weather IS NULL OR regexp_matches(lower(game_weather), 'rain|shower|snow'), 1, 0)
        AS precipitation,
    count(*) AS row_count,
    count(DISTINCT game_id) AS games
FROM tracking
GROUP BY turf, game_weather
