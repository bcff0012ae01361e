SELECT game_id, play_id, members,
    list(chance ORDER BY gain) AS pmf, list(forecast ORDER BY gain) AS cdf
FROM {{ensemble_bins}}
GROUP BY game_id, play_id, members
