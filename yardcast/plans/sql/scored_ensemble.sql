-- The score and summary of the mean forecast of every labelled play.
SELECT
    game_id, play_id, yards, season, down, members,
    first(gain ORDER BY chance DESC, gain) AS modal_yards,
    sum(gain * chance) AS expected_yards,
    avg((forecast - if(yards <= gain, 1, 0)) ** 2) AS score
FROM {{ensemble_bins}}
JOIN {{usable_labels}} USING (game_id, play_id)
GROUP BY game_id, play_id, yards, season, down, members
