-- The bins of the counted forecasts of labelled plays, with the forecast and the true cdf.
SELECT
    *,
    least(sum(chance) OVER (PARTITION BY game_id, play_id, forecaster ORDER BY gain), 1)
        AS forecast,
    if(yards <= gain, 1, 0) AS observed
FROM {{counted_forecasts}}
JOIN {{usable_labels}} USING (game_id, play_id)
