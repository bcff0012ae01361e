SELECT
    game_id,
    play_id,
    first(gain ORDER BY chance DESC, gain) AS modal_yards,
    max(chance) AS modal_chance,
    sum(gain * chance) AS expected_yards,
    min(gain) FILTER (forecast >= 0.1::DOUBLE - 1e-12) AS p10_yards,
    min(gain) FILTER (forecast >= 0.5::DOUBLE - 1e-12) AS p50_yards,
    min(gain) FILTER (forecast >= 0.9::DOUBLE - 1e-12) AS p90_yards
FROM {{ensemble_bins}}
GROUP BY game_id, play_id
