-- The score of every counted forecast of a labelled play.
SELECT game_id, play_id, forecaster, avg((forecast - observed) ** 2) AS score
FROM {{scored_bins}}
GROUP BY ALL
